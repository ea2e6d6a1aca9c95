"""Ordered picks per group: first/last value, latest row, top-k rows.

Spark has no row index, so every pick takes an explicit total order.  The
helpers are written so that a hot key (one applicant or loan holding a large
share of all rows) never lands whole in one task:

* first / last values and latest rows are ``max_by``/``min_by`` aggregates,
  which Spark combines map-side before the shuffle;
* top-k rows use ``row_number() <= k``, which Catalyst turns into a partial
  ``WindowGroupLimit`` below the exchange, so at most k rows per key and map
  partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class By:
    """One ordering term: column, direction, where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    def sort_expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def rank_key(order: Sequence[By]) -> Column:
    """A struct that is *smallest* for the first row of ``order``.

    NULL placement is encoded with explicit flags so that struct comparison
    gives exactly the ``ORDER BY`` semantics; use it with ``min_by``/``max_by``
    or ``min``/``max``.
    """
    fields = []
    for i, term in enumerate(order):
        c = F.col(term.column)
        null_flag = c.isNull() if term.nulls_last else c.isNotNull()
        fields.append(null_flag.alias(f"n{i}"))
        fields.append((-c if term.descending else c).alias(f"v{i}"))
    return F.struct(*fields)


def first_value(value: str | Column, order: Sequence[By], skip_nulls: bool = True) -> Column:
    """Aggregate: ``value`` on the first row of ``order`` (skipping NULL values)."""
    v = F.col(value) if isinstance(value, str) else value
    key = rank_key(order)
    if skip_nulls:
        key = F.when(v.isNotNull(), key)
    return F.min_by(v, key)


def last_value(value: str | Column, order: Sequence[By], skip_nulls: bool = True) -> Column:
    """Aggregate: ``value`` on the last row of ``order`` (skipping NULL values)."""
    v = F.col(value) if isinstance(value, str) else value
    key = rank_key(order)
    if skip_nulls:
        key = F.when(v.isNotNull(), key)
    return F.max_by(v, key)


def first_row(df: DataFrame, keys: Sequence[str], order: Sequence[By],
              columns: Sequence[str]) -> DataFrame:
    """One row per key: ``columns`` of the first row of ``order``.

    Uses a single ``min_by`` over a struct of the wanted columns, so the pick
    is combined map-side like any other aggregate.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), rank_key(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c)
                                                         for c in columns])


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[By], k: int,
          position: str = "position") -> DataFrame:
    """The first ``k`` rows of each key under ``order``, numbered from 0.

    ``order`` should be total (end with tie-breakers) so the result does not
    depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*[t.sort_expr() for t in order])
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= k)
              .withColumn(position, F.col("_rn") - 1)
              .drop("_rn"))
