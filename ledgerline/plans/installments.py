"""Instalment payments of earlier loans (the largest table).

Row measures: shortfall against the instalment (all partial payments of an
instalment summed), overpayment, days late and early, threshold flags.
Per applicant: the payment recipe over all rows and over loans with an
instalment due in the last 18 / 36 months; payment trends over the newest
12 / 24 / 60 / 120 payments; and statistics of the loan holding the newest
instalment.

Hot applicants are expected: every per-applicant result is an aggregate
(combined map-side) or a top-k whose limit runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.picks import By, rank_key, top_k
from ledgerline.operators.recipes import Segment, segmented

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
INSTALMENT = "NUM_INSTALMENT_NUMBER"
DAYS_PER_MONTH = 30
RECENT_MONTHS = [18, 36]
TREND_PERIODS = [12, 24, 60, 120]
SIGNIFICANT_SHARE = 0.05

INSTALLMENTS_RECIPE = {
    "SK_ID_PREV": ["size", "nunique"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["min", "max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DPD": ["max", "mean", "var"],
    "DBD": ["max", "mean", "var"],
    "PAYMENT_DIFFERENCE": ["mean"],
    "PAYMENT_RATIO": ["mean"],
    "LATE_PAYMENT": ["mean", "sum"],
    "SIGNIFICANT_LATE_PAYMENT": ["mean", "sum"],
    "LATE_PAYMENT_RATIO": ["mean"],
    "DPD_7": ["mean"],
    "DPD_15": ["mean"],
    "PAID_OVER": ["mean"],
}

INSTALLMENTS_TIME_RECIPE = {
    "SK_ID_PREV": ["size"],
    "DAYS_ENTRY_PAYMENT": ["min", "max", "mean"],
    "AMT_INSTALMENT": ["min", "max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DPD": ["max", "mean", "var"],
    "DBD": ["max", "mean", "var"],
    "PAYMENT_DIFFERENCE": ["mean"],
    "PAYMENT_RATIO": ["mean"],
    "LATE_PAYMENT": ["mean"],
    "SIGNIFICANT_LATE_PAYMENT": ["mean"],
    "LATE_PAYMENT_RATIO": ["mean"],
    "DPD_7": ["mean"],
    "DPD_15": ["mean"],
}

# Newest-first order of an applicant's payments; the trailing terms only
# make the order total for split payments.
NEWEST_FIRST = [By("DAYS_INSTALMENT", descending=True), By(LOAN, descending=True),
                By("DAYS_ENTRY_PAYMENT", descending=True), By("AMT_PAYMENT", descending=True),
                By("AMT_INSTALMENT", descending=True), By(INSTALMENT, descending=True)]


def grouped_payments(payments: DataFrame) -> DataFrame:
    """Total paid per loan and instalment number (all partial payments)."""
    return payments.groupBy(LOAN, INSTALMENT).agg(
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT_GROUPED"))


def days_past_due() -> Column:
    """Days between the due day and the payment, 0 for a payment on time."""
    return X.positive_part(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"))


def payment_behaviour(payments: DataFrame, corrected: bool = False) -> DataFrame:
    """Row measures of every payment row (repeats kept).

    ``LATE_PAYMENT`` flags payments made *before* the due day by default
    (the established definition under that name); ``corrected=True`` flags days past due.
    The per-instalment total comes from an aggregate joined on (loan,
    instalment number); AQE broadcasts it when it is small.
    """
    df = payments.join(grouped_payments(payments), on=[LOAN, INSTALMENT], how="left")
    dbd = X.positive_part(F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT"))
    df = df.withColumns({
        "PAYMENT_DIFFERENCE": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT_GROUPED"),
        "PAYMENT_RATIO": X.safe_div("AMT_INSTALMENT", "AMT_PAYMENT_GROUPED"),
        "PAID_OVER_AMOUNT": F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT"),
        "DPD": days_past_due(),
        "DBD": dbd,
    })
    late = F.col("DPD") > 0 if corrected else F.col("DBD") > 0
    df = df.withColumns({
        "PAID_OVER": X.flag(F.col("PAID_OVER_AMOUNT") > 0),
        "LATE_PAYMENT": X.flag(late),
        "DPD_7": X.flag(F.col("DPD") > 7),
        "DPD_15": X.flag(F.col("DPD") > 15),
    })
    df = df.withColumn("LATE_PAYMENT_RATIO",
                       X.value_if("LATE_PAYMENT", X.safe_div("AMT_PAYMENT", "AMT_INSTALMENT")))
    return df.withColumn("SIGNIFICANT_LATE_PAYMENT",
                         X.flag(F.col("LATE_PAYMENT_RATIO") > SIGNIFICANT_SHARE))


def recent_loan_flags(payments: DataFrame, months=RECENT_MONTHS) -> DataFrame:
    """Per loan: 1/0 flags ``RECENT_{m}M`` for an instalment due in the last m months."""
    newest_due = F.max("DAYS_INSTALMENT")
    return payments.groupBy(LOAN).agg(*[
        X.flag(newest_due >= -DAYS_PER_MONTH * m).alias(f"RECENT_{m}M") for m in months])


def with_recent_flags(rows: DataFrame, payments: DataFrame, months=RECENT_MONTHS) -> DataFrame:
    return rows.join(recent_loan_flags(payments, months), on=LOAN, how="left")


def overall_segment() -> Segment:
    return Segment("INS_", INSTALLMENTS_RECIPE)


def recent_segments(months=RECENT_MONTHS) -> list[Segment]:
    return [Segment(f"INS_{m}M_", INSTALLMENTS_TIME_RECIPE, F.col(f"RECENT_{m}M") == 1)
            for m in months]


def overall_aggregates(payments: DataFrame, corrected: bool = False) -> DataFrame:
    return segmented(payment_behaviour(payments, corrected), KEY, [overall_segment()])


def recent_loan_aggregates(payments: DataFrame, corrected: bool = False) -> DataFrame:
    rows = with_recent_flags(payment_behaviour(payments, corrected), payments)
    return segmented(rows, KEY, [overall_segment(), *recent_segments()]).select(
        KEY, *[c for seg in recent_segments() for c in _segment_names(seg)])


def _segment_names(seg: Segment) -> list[str]:
    return [f"{seg.prefix}{c}_{s.upper()}" for c, stats in seg.recipe.items() for s in stats]


def _trend(y: str, position: str, period: int) -> F.Column:
    """Least-squares slope of ``y`` on position over the first ``period`` rows.

    One row gives 0; any NULL ``y`` among the rows gives NULL.
    """
    inside = F.col(position) < period
    n_rows = F.count(F.when(inside, 1))
    n_values = F.count(F.when(inside, F.col(y)))
    slope = F.regr_slope(F.when(inside, F.col(y)), F.when(inside, F.col(position)))
    return (F.when(n_values < n_rows, F.lit(None).cast("double"))
            .when(n_rows == 1, F.lit(0.0))
            .otherwise(slope))


def payment_trends(behaviour: DataFrame, periods=TREND_PERIODS) -> DataFrame:
    """``{k}_TREND_DPD`` and ``{k}_TREND_PAID_OVER_AMOUNT`` per applicant.

    Positions count from the newest payment, so a positive slope means the
    value falls over time.  Only the newest ``max(periods)`` rows of each
    applicant are kept, and that limit is applied before the shuffle.
    """
    newest = top_k(behaviour.select(KEY, *[t.column for t in NEWEST_FIRST], "DPD",
                                    "PAID_OVER_AMOUNT"),
                   [KEY], NEWEST_FIRST, max(periods))
    exprs = []
    for k in periods:
        for y in ("DPD", "PAID_OVER_AMOUNT"):
            exprs.append(_trend(y, "position", k).alias(f"{k}_TREND_{y}"))
    return newest.groupBy(KEY).agg(*exprs)


LAST_LOAN_STATS = [
    ("DPD", ["sum", "mean", "max", "std"]),
    ("LATE_PAYMENT", ["count", "mean"]),
    ("PAID_OVER_AMOUNT", ["sum", "mean", "max", "min", "std"]),
    ("PAID_OVER", ["count", "mean"]),
]


def last_loan_profile(behaviour: DataFrame) -> DataFrame:
    """``LAST_LOAN_*`` statistics over the loan holding the newest instalment.

    Both steps are aggregates: statistics per (applicant, loan), and per
    applicant the loan of its newest row (greatest due day, NULL last, then
    greatest loan id).  Joining the two small tables picks the loan.
    """
    stat_fns = {"sum": lambda c: F.coalesce(F.sum(c), F.lit(0.0)), "mean": F.avg, "max": F.max,
                "min": F.min, "std": F.stddev_samp, "count": F.count}
    per_loan = behaviour.groupBy(KEY, LOAN).agg(*[
        stat_fns[s](F.col(c)).cast("long" if s == "count" else "double").alias(
            f"LAST_LOAN_{c}_{s}")
        for c, stats in LAST_LOAN_STATS for s in stats])
    newest_key = rank_key([By("DAYS_INSTALMENT", descending=True), By(LOAN, descending=True)])
    last_loan = behaviour.groupBy(KEY).agg(F.min_by(F.col(LOAN), newest_key).alias(LOAN))
    return last_loan.join(per_loan, on=[KEY, LOAN], how="inner").drop(LOAN)


DPD_DISTRIBUTION = {"DPD": ["sum", "mean", "max", "min", "std", "count", "skew", "kurt", "iqr",
                            "median"]}


def dpd_distribution(payments: DataFrame) -> DataFrame:
    """Full distribution of days past due per applicant (``DPD_<stat>``).

    Skewness and kurtosis are population moments; they, and the
    interquartile range, are NULL when any of the applicant's values is
    NULL.  Median and quartiles are exact; their buffers hold the distinct
    day counts of a group, which are bounded by the day range.
    """
    df = payments.select(KEY, days_past_due().alias("DPD"))
    return segmented(df, KEY, [Segment("", DPD_DISTRIBUTION, suffix_case="lower")])


def installments_features(payments: DataFrame, corrected: bool = False) -> DataFrame:
    """The instalment block: one row per applicant with payments.

    The overall and recent-loan recipes share one aggregation; trends and
    the last-loan profile are joined to it.
    """
    behaviour = payment_behaviour(payments, corrected)
    rows = with_recent_flags(behaviour, payments)
    block = segmented(rows, KEY, [overall_segment(), *recent_segments()])
    return (block.join(payment_trends(behaviour), on=KEY, how="left")
            .join(last_loan_profile(behaviour), on=KEY, how="left"))
