"""User functions over all rows of each entity.

Two forms:

* :func:`apply_per_entity` hands each entity's rows to a pandas function in
  one piece (``groupBy().applyInPandas``).  Only for entities whose row count
  is known to be bounded.
* :func:`apply_per_entity_combined` is the scalable form: a partial function
  runs on row batches where the data lies (many entities per call), and a
  second function combines the partial rows into one row per entity.  A hot
  entity is spread over every partition holding its rows, and only small
  partial rows are shuffled to the combine step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ledgerline.session import ship_package


def apply_per_entity(df: DataFrame, key: str, func: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: StructType | str) -> DataFrame:
    """``func(rows of one entity) -> one-row frame`` for every entity."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInPandas(func, schema=schema)


def apply_per_entity_combined(df: DataFrame, key: str,
                              partial: Callable[[pd.DataFrame], pd.DataFrame],
                              partial_schema: StructType | str,
                              combine: Callable[[pd.DataFrame], pd.DataFrame] | Sequence[Column],
                              schema: StructType | str | None = None) -> DataFrame:
    """Run ``partial`` on row batches, then ``combine`` per entity.

    ``partial`` receives a batch of rows of many entities (an Arrow batch of
    one input partition) and returns one partial row per entity present, in
    ``partial_schema`` (which must contain ``key``) -- typically a pandas
    ``groupby`` aggregation.  It runs where the data is, with no shuffle, so
    a hot entity is naturally split over all partitions holding its rows.
    ``combine`` then merges all partial rows of one entity into its final
    row; only the partial rows are shuffled.  It is either a list of Spark
    aggregate expressions over the partial columns (JVM-side, combined
    map-side: the fast path) or a pandas function returning a frame in
    ``schema``.
    """
    ship_package(df.sparkSession)

    def per_batch(batches):
        for pdf in batches:
            if len(pdf):
                yield partial(pdf)

    parts = df.mapInPandas(per_batch, schema=partial_schema)
    if callable(combine):
        return parts.groupBy(key).applyInPandas(combine, schema=schema)
    return parts.groupBy(key).agg(*combine)
