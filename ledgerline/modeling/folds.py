"""Shuffled and stratified k-fold assignment.

Rows are put in a seeded pseudo-random sequence -- ordered by hash bucket,
then by a seeded hash of the id, then by the id -- and the fold is the
position in that sequence modulo k.  Positions are computed without a
single-partition window: each hash bucket numbers its own rows, and a small
table of bucket sizes (``strata x buckets`` rows: at least 1024 buckets,
at most about 2M rows per bucket, so a few thousand rows even for billions
of ids; it is broadcast) gives each bucket's offset.

Stratified folds put each class in its own contiguous run of the sequence,
so every fold holds floor or ceil of 1/k of each class and of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 737851
DEFAULT_FOLDS = 5
# One count for every table size, so that more rows never move an id to
# another fold; a bucket of 30 billion ids still holds only two million.
DEFAULT_BUCKETS = 16_384


def assign_folds(df: DataFrame, key: str, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED,
                 stratify_by: str | None = None, buckets: int = DEFAULT_BUCKETS,
                 fold_col: str = "fold") -> DataFrame:
    """``key, fold`` (plus ``stratify_by`` when given) for every row of ``df``.

    The assignment depends only on the ids, the seed, the bucket count and
    (when stratified) the labels -- not on file order or partitioning.
    """
    strata = [stratify_by] if stratify_by else []
    h = F.xxhash64(F.lit(seed), F.col(key))
    base = df.select(key, *strata).withColumns({"_h": h, "_b": F.pmod(h, F.lit(buckets))})
    sizes = base.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*strata, "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    within = Window.partitionBy(*strata, "_b").orderBy("_h", key)
    ranked = base.withColumn("_r", F.row_number().over(within))
    placed = ranked.join(F.broadcast(offsets.select(*strata, "_b", "_off")), on=[*strata, "_b"])
    position = F.col("_off") + F.col("_r") - 1
    return placed.select(key, *strata, F.pmod(position, F.lit(k)).cast("int").alias(fold_col))
