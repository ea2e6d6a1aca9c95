"""Running totals over a whole table in order, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import saved


def running_total(df: DataFrame, order: Sequence[Column], amount: Column, name: str, path: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows up to and including this one.

    Rows are range-partitioned by ``order``, which should leave no ties, and
    saved in the new folder ``path``.  Each part adds up its own rows and
    gets the total of the parts before it.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("_at"), amount.alias("_amount"))
    ordered = saved(ordered, path).withColumn("_part", F.shiftright("_at", 33))
    # One row per part.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.sum("_amount").alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_amount").over(own) + F.col("_before")
    return ordered.join(parts, "_part").select(*df.columns, total.alias(name))
