"""ROC AUC per group, exact, with ties counting half.

AUC is the share of (positive, negative) pairs in which the positive has the
higher score.  The count is exact and never ranks a whole group in one task:

1. rows become one row per (group, distinct score) with positive and
   negative counts -- an aggregation combined map-side;
2. each group's scores are cut into ``buckets`` ranges at approximate
   quantiles (``percentile_approx``, merged map-side), so a bucket holds
   about 1/buckets of the group's distinct scores;
3. pairs across buckets come from per-bucket totals and a running sum over
   at most ``buckets`` rows per group; pairs inside a bucket (ties
   included) from a running sum over that bucket's distinct scores only.

The quantile cuts only decide how the work is split; the count itself does
not depend on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def auc_by_group(df: DataFrame, group_cols: Sequence[str], score: str, label: str,
                 score_decimals: int | None = None, buckets: int = DEFAULT_BUCKETS
                 ) -> DataFrame:
    """``group_cols..., rows, positives, auc`` for rows with non-null score and label.

    ``auc`` is NULL when a group holds only one class.  ``score_decimals``
    rounds scores first (an approximation, off by default).
    """
    groups = list(group_cols)
    s = F.col(score).cast("double")
    if score_decimals is not None:
        s = F.round(s, score_decimals)
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        *groups, s.alias("_s"), (F.col(label).cast("int") == 1).cast("long").alias("_pos"))
    by_score = base.groupBy(*groups, "_s").agg(
        F.sum("_pos").alias("_p"), (F.count(F.lit(1)) - F.sum("_pos")).alias("_n"))

    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    cuts = by_score.groupBy(*groups).agg(F.percentile_approx("_s", probs, 10 * buckets)
                                         .alias("_cuts"))
    bucket = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_s")))
    scored = by_score.join(cuts, on=groups, how="left") if groups else by_score.crossJoin(cuts)
    scored = scored.withColumn("_b", bucket).drop("_cuts")

    in_bucket = (Window.partitionBy(*groups, "_b").orderBy("_s")
                 .rowsBetween(Window.unboundedPreceding, -1))
    within = scored.withColumn("_n_below", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    per_bucket = within.groupBy(*groups, "_b").agg(
        F.sum("_p").alias("_P"), F.sum("_n").alias("_N"),
        F.sum(F.col("_p") * (F.col("_n_below") + F.col("_n") / 2.0)).alias("_inside"))
    earlier = (Window.partitionBy(*groups).orderBy("_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.withColumn("_N_before", F.coalesce(F.sum("_N").over(earlier),
                                                               F.lit(0)))
    agg = per_bucket.groupBy(*groups).agg(
        F.sum("_P").alias("positives"), F.sum("_N").alias("_negatives"),
        F.sum(F.col("_inside") + F.col("_P") * F.col("_N_before")).alias("_pairs"))
    auc = F.when((F.col("positives") > 0) & (F.col("_negatives") > 0),
                 F.col("_pairs") / (F.col("positives") * F.col("_negatives")))
    return agg.select(*groups, (F.col("positives") + F.col("_negatives")).cast("long")
                      .alias("rows"), F.col("positives").cast("long"), auc.alias("auc"))


def auc(df: DataFrame, score: str, label: str) -> float | None:
    """Pooled AUC of a whole DataFrame, as a number on the driver."""
    row = auc_by_group(df.withColumn("_all", F.lit(1)), ["_all"], score, label).first()
    return None if row is None else row["auc"]
