"""Peer-group statistics attached to every row of the group.

The group statistics are computed with one ``groupBy().agg()`` and attached
with an equi-join on the group key, rather than with a window over the
whole group: the aggregation combines map-side, and the join lets AQE
broadcast the (usually small) statistics table or split a hot group.
Rows with a NULL in any key column join no group and get NULL statistics,
as grouping tools that drop missing keys do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stat(stat: str, c: Column, accuracy: int) -> Column:
    if stat == "mean":
        return F.avg(c)
    if stat == "approx_median":
        return F.percentile_approx(c, 0.5, accuracy).cast("double")
    if stat == "std":
        return F.stddev_samp(c)
    if stat == "sum":
        return F.coalesce(F.sum(c), F.lit(0))
    if stat == "count":
        return F.count(c)
    raise ValueError(f"unsupported cohort statistic {stat!r}")


def exact_medians(rows: DataFrame, keys: Sequence[str], measures: Sequence[Column], brackets: DataFrame) -> DataFrame:
    """``keys, medians``: the exact median (mean of the middle two) of each measure, by its number.

    ``brackets`` has for each group an array ``near`` with, per measure, the
    number ``n`` of values and two of them, ``low`` and ``high``, between
    which the middle ones lie.  Values below are only counted, and equal ones
    are counted together before they are shuffled, so no task ever holds a
    group or all copies of one value.
    """
    keys = list(keys)
    own = rows.select(*keys, F.array(*[c.cast("double") for c in measures]).alias("_values")).join(brackets.select(*keys, "near"), keys)
    value, low = F.col("_value"), F.col("_near.low")
    counted = (own.select(*keys, "near", F.posexplode("_values").alias("_measure", "_value"))
               .withColumn("_near", F.col("near")[F.col("_measure")]).where(value <= F.col("_near.high"))
               .groupBy(*keys, "_measure", F.col("_near.n").alias("_n"), F.when(value >= low, value).alias("_value")).agg(F.count("*").alias("_rows")))
    up_to = F.sum("_rows").over(Window.partitionBy(*keys, "_measure").orderBy(F.asc_nulls_first("_value")))
    ranked = counted.withColumn("_up_to", up_to)
    holds = lambda rank: (F.col("_up_to") >= rank) & (F.col("_up_to") - F.col("_rows") < rank)
    first, second = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = ranked.where(holds(first) | holds(second)).groupBy(*keys, "_measure").agg(F.avg("_value").alias("_median"))
    return middle.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_measure", "_median"))).alias("medians"))


def cohort_stats(df: DataFrame, keys: Sequence[str],
                 spec: Mapping[str, tuple[str | Column, str]],
                 accuracy: int = 10000) -> DataFrame:
    """Statistics per group: ``{output_name: (value column, stat)}``.

    ``stat`` is ``mean``, ``median`` (exact, mean of the middle two),
    ``approx_median`` (``percentile_approx`` with the given accuracy),
    ``std`` (sample), ``sum`` or ``count``.  Groups with a NULL key are
    dropped.

    One aggregation computes all other statistics and, for each median, two
    close values around it; :func:`exact_medians` then counts its way to the
    middle.
    """
    keys = list(keys)
    rows = df.dropna(subset=keys)
    value = {name: F.col(v) if isinstance(v, str) else v for name, (v, _) in spec.items()}
    medians = [name for name, (_, stat) in spec.items() if stat == "median"]
    out = [_stat(stat, value[name], accuracy).alias(name) for name, (_, stat) in spec.items() if stat != "median"]
    if not medians:
        return rows.groupBy(*keys).agg(*out)
    # A value found for a share of the rows is off by n / accuracy ranks at most.
    shares = F.array(F.lit(max(0.0, 0.5 - 3 / accuracy)), F.lit(min(1.0, 0.5 + 3 / accuracy)))
    near = []
    for name in medians:
        found = F.percentile_approx(value[name].cast("double"), shares, accuracy)
        near.append(F.struct(F.count(value[name]).alias("n"), found[0].alias("low"), found[1].alias("high")))
    stats = rows.groupBy(*keys).agg(*out, F.array(*near).alias("near"))
    exact = exact_medians(rows, keys, [value[name] for name in medians], stats)
    return stats.join(exact, keys, "left").select(*keys, *[
        F.col("medians")[medians.index(name)].alias(name) if name in medians else F.col(name) for name in spec])


def attach_cohort_stats(df: DataFrame, keys: Sequence[str],
                        spec: Mapping[str, tuple[str | Column, str]],
                        accuracy: int = 10000) -> DataFrame:
    """``df`` with its group's statistics added as columns (left join)."""
    stats = cohort_stats(df, keys, spec, accuracy)
    return df.join(stats, on=list(keys), how="left")
