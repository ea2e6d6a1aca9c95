"""Reports for credit decisions: score bands, expected loss, drift of predictors, delinquency by age of a loan, roll rates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.positions import running_total

KEY, LABEL = "SK_ID_CURR", "TARGET"
# Smallest share of a bin in the stability index.
LEAST_SHARE = 1e-4


def score_bands(scores: DataFrame, path: str, bands: int = 10) -> DataFrame:
    """Default rate, captured defaults and separation over equal bands of ``PREDICTIONS``, 1 the riskiest.

    ``scores`` has ``SK_ID_CURR, PREDICTIONS, TARGET``; ties go by id.  The
    first bands have one row more if the rows do not divide evenly.
    """
    placed = running_total(scores.select(KEY, "PREDICTIONS", LABEL), [F.desc("PREDICTIONS"), F.asc(KEY)], F.lit(1), "place", path)
    total = scores.count()
    size, more = divmod(total, bands)
    at, wide = F.col("place") - 1, more * (size + 1)
    band = F.when(at < wide, F.floor(at / (size + 1))).otherwise(more + F.floor((at - wide) / max(size, 1))) + 1
    per_band = placed.groupBy(band.cast("int").alias("band")).agg(
        F.count("*").alias("rows"), F.sum((F.col(LABEL) == 1).cast("long")).alias("defaults"),
        F.min("PREDICTIONS").alias("min_score"), F.max("PREDICTIONS").alias("max_score"), F.avg("PREDICTIONS").alias("mean_score"))
    so_far, everything = Window.orderBy("band"), Window.partitionBy()
    share = lambda c: F.try_divide(F.sum(c).over(so_far), F.sum(c).over(everything))
    captured = per_band.select("*", share(F.col("defaults")).alias("default_capture"), share(F.col("rows") - F.col("defaults")).alias("repaid_capture"))
    return captured.select("band", "rows", "defaults", (F.col("defaults") / F.col("rows")).alias("default_rate"), "min_score", "max_score", "mean_score",
                           "default_capture", "repaid_capture", (F.col("default_capture") - F.col("repaid_capture")).alias("separation"))


def feature_drift(matrix: DataFrame, features: Sequence[str], categorical: Sequence[str], path: str) -> DataFrame:
    """``feature, base_missing, new_missing, psi``: how far new applications (no TARGET) differ from labelled ones.

    Numeric values fall into bins between the exact deciles of the labelled
    applications, categories into one bin each, missing values into their
    own.  Values are compared in single precision.
    """
    stacked = ", ".join(f"'{f}', cast(`{f}` as float)" for f in features)
    values = matrix.selectExpr(f"{LABEL} is not null as base", f"stack({len(features)}, {stacked}) as (feature, value)")
    value = F.when(F.abs("value") < 1e-9, F.lit(0.0).cast("float")).otherwise(F.col("value"))
    counts = values.groupBy("feature", value.alias("value")).agg(F.count_if("base").alias("base"), F.count_if(~F.col("base")).alias("new"))
    summed = running_total(counts, [F.asc("feature"), F.asc("value")], F.col("base"), "up_to", path)
    # Missing values stand first among those of a feature.
    totals = summed.groupBy("feature").agg(
        F.sum("base").alias("base_rows"), F.sum("new").alias("new_rows"), F.min(F.col("up_to") - F.col("base")).alias("start"),
        F.sum(F.when(F.col("value").isNull(), F.col("base")).otherwise(0)).alias("base_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("new")).otherwise(0)).alias("new_null"))
    known = F.col("base_rows") - F.col("base_null")
    below = F.col("up_to") - F.col("base") - F.col("start") - F.col("base_null")
    # Deciles that lie below a value; those above the last one have nine.
    decile = F.least(F.lit(9), F.coalesce(F.floor(F.try_divide(10 * below, known)), F.lit(0))).cast("float")
    kind = F.when(F.col("value").isNull(), None).when(F.col("feature").isin(*categorical), F.col("value")).otherwise(decile)
    bins = summed.join(totals, "feature").groupBy("feature", "base_rows", "new_rows", "base_null", "new_null", kind.alias("bin")).agg(
        F.sum("base").alias("base"), F.sum("new").alias("new"))
    p, q = (F.greatest(F.try_divide(c, f"{c}_rows"), F.lit(LEAST_SHARE)) for c in ("base", "new"))
    both = (F.col("base_rows") > 0) & (F.col("new_rows") > 0)
    return bins.groupBy("feature", "base_rows", "new_rows", "base_null", "new_null").agg(F.sum((p - q) * F.log(p / q)).alias("psi")).select(
        "feature", *[F.when(both, F.col(f"{c}_null") / F.col(f"{c}_rows")).alias(f"{c}_missing") for c in ("base", "new")],
        F.when(both, F.greatest("psi", F.lit(0.0))).alias("psi"))


def delinquency_curve(previous: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Loans on the books and loans ever late, by contract type, yield group and months since the first snapshot.

    A loan counts from its first month to its last, gaps included, and as
    late from its first late month on.  Each loan adds one where such a
    stretch begins and takes it away after its end; running sums over the
    months of a group do the rest.
    """
    month = F.col("MONTHS_BALANCE")
    loans = snapshots.where(month.isNotNull()).groupBy("SK_ID_PREV").agg(
        F.min(month).alias("first"), F.max(month).alias("last"), F.collect_set(month).alias("months"),
        F.min(F.when(F.col("SK_DPD") > 0, month)).alias("late"), F.min(F.when(F.col("SK_DPD") > 15, month)).alias("late_15"))
    group = ["NAME_CONTRACT_TYPE", "NAME_YIELD_GROUP"]
    change = lambda at, loans=0, late=0, late_15=0, reported=0: (
        f"named_struct('month_on_book', cast({at} - first as bigint), 'loans', {loans}, 'late_loans', {late}, 'late_15_loans', {late_15}, 'reported', {reported})")
    end = change("last + 1", -1, "if(late is null, 0, -1)", "if(late_15 is null, 0, -1)")
    changes = f"""concat(transform(months, m -> {change('m', reported=1)}), array({change('first', 1)}, {end}),
        if(late is null, array(), array({change('late', late=1)})), if(late_15 is null, array(), array({change('late_15', late_15=1)})))"""
    events = loans.join(previous.select("SK_ID_PREV", *group), "SK_ID_PREV").select(*group, F.inline(F.expr(changes)))
    counts = ["loans", "late_loans", "late_15_loans"]
    per_month = events.groupBy(*group, "month_on_book").agg(*[F.sum(c).alias(c) for c in (*counts, "reported")])
    so_far = Window.partitionBy(*group).orderBy("month_on_book")
    summed = per_month.select(*group, "month_on_book", "reported", *[F.sum(c).over(so_far).alias(c) for c in counts]).where("reported > 0")
    return summed.select(*group, "month_on_book", *counts, (F.col("late_loans") / F.col("loans")).alias("late_share"),
                         (F.col("late_15_loans") / F.col("loans")).alias("late_15_share"))


def roll_rates(loans: DataFrame, months: DataFrame) -> DataFrame:
    """Moves of external loans between arrears statuses from one month to the next, per credit type.

    Only steps between two reported months that follow each other count; a
    repeated month counts once.  ``share`` is the part of all moves with the
    same credit type and first status.
    """
    reported = months.where("MONTHS_BALANCE is not null").groupBy("SK_ID_BUREAU").agg(
        F.sort_array(F.collect_set(F.struct(F.col("MONTHS_BALANCE").alias("month"), F.col("STATUS").alias("status")))).alias("m"))
    steps = F.expr("""filter(transform(sequence(1, size(m) - 1), i -> struct(m[i].month - m[i - 1].month as gap,
        m[i - 1].status as from_status, m[i].status as to_status)), s -> s.gap = 1)""")
    types = loans.groupBy("SK_ID_BUREAU").agg(F.first("CREDIT_TYPE").alias("CREDIT_TYPE"))
    moves = (reported.where("size(m) > 1").join(types, "SK_ID_BUREAU", "left").select("CREDIT_TYPE", F.inline(steps))
             .groupBy("CREDIT_TYPE", "from_status", "to_status").agg(F.count("*").alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("CREDIT_TYPE", "from_status")))


def default_probabilities(scores: DataFrame) -> tuple[list[float], list[float]]:
    """Scores at which the calibrated probability of default may change, ascending, and the probability from each on.

    The probability is the non-decreasing function of ``PREDICTIONS`` with
    the least squared error against ``TARGET``.  It has at most about
    n^(2/3) steps for n rows, since no two of them share a default rate.
    """
    per_score = scores.groupBy("PREDICTIONS").agg(F.avg(LABEL).alias("rate"), F.count("*").cast("double").alias("rows"))
    if per_score.isEmpty():
        return [], []
    fitted = IsotonicRegression(featuresCol="PREDICTIONS", labelCol="rate", weightCol="rows").fit(per_score)
    return fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()


def expected_loss(applications: DataFrame, labelled: DataFrame, new: DataFrame) -> DataFrame:
    """Defaults, exposure and expected loss per population, contract type and income type.

    ``labelled`` has ``SK_ID_CURR, PREDICTIONS, TARGET``, ``new`` has
    ``SK_ID_CURR, PREDICTIONS``.  Scores below all labelled ones get the
    lowest probability.  A missing credit amount counts as 0, and nothing of
    a defaulted loan is recovered.
    """
    scores, rates = default_probabilities(labelled)

    @F.pandas_udf("double")
    def probability(score: pd.Series) -> pd.Series:
        return pd.Series(np.array(rates)[np.maximum(np.searchsorted(scores, score, side="right") - 1, 0)] if rates else np.nan, score.index)

    both = labelled.select(KEY, "PREDICTIONS", F.col(LABEL).alias("label"), F.lit("labelled").alias("population")).unionByName(
        new.select(KEY, "PREDICTIONS", F.lit(None).cast("int").alias("label"), F.lit("new").alias("population")))
    amount = F.coalesce("AMT_CREDIT", F.lit(0.0))
    segment = ["NAME_CONTRACT_TYPE", "NAME_INCOME_TYPE"]
    return (both.withColumn("pd", probability("PREDICTIONS")).join(applications.select(KEY, *segment, "AMT_CREDIT"), KEY)
            .groupBy("population", *segment).agg(
                F.count("*").alias("applications"), F.sum("label").alias("defaults"), F.sum(amount).alias("exposure"),
                F.avg("pd").alias("mean_pd"), F.sum(F.col("pd") * amount).alias("expected_loss")))
