"""External bureau loans and their monthly status history.

Per loan: measures (duration, end-date gap, credit over debt, ...), the
summary of its monthly statuses, and the averages of loans with the same
history length.  Per applicant: the general recipe, active and closed loans,
five credit types and four look-back windows -- all segments of one
aggregation -- plus the latest reported maximum overdue amount and
debt-over-credit ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.encoders import indicator, indicator_name
from ledgerline.operators.picks import By, last_value
from ledgerline.operators.recipes import Segment, segmented, trailing_segments

KEY = "SK_ID_CURR"
LOAN = "SK_ID_BUREAU"

# Monthly status codes: 0 no arrears, 1-5 growing arrears buckets, C closed,
# X unknown.
STATUS_CODES = ["0", "1", "2", "3", "4", "5", "C", "X"]
ARREARS_CODES = ["1", "2", "3", "4", "5"]

CREDIT_ACTIVE_VALUES = ["Active", "Closed", "Sold"]
CREDIT_TYPE_VALUES = ["Consumer credit", "Credit card", "Car loan", "Mortgage", "Microloan"]

# Credit types with their own segment; the prefix is the type's first word.
SEGMENT_CREDIT_TYPES = ["Consumer credit", "Credit card", "Mortgage", "Car loan", "Microloan"]
LOOKBACK_MONTHS = [6, 12, 24, 36]
DAYS_PER_MONTH = 30

# Measures averaged over loans with the same number of monthly records.
LOAN_LENGTH_MEASURES = [
    "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
    "DEBT_PERCENTAGE", "DEBT_CREDIT_DIFF", "STATUS_0", "STATUS_12345",
]

# Aggregation recipes (column -> statistics).
BUREAU_RECIPE = {
    "SK_ID_BUREAU": ["nunique"],
    "DAYS_CREDIT": ["min", "max", "mean"],
    "DAYS_CREDIT_ENDDATE": ["min", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean", "sum"],
    "AMT_ANNUITY": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean", "sum"],
    "MONTHS_BALANCE_MEAN": ["mean", "var"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
    "STATUS_0": ["mean"],
    "STATUS_1": ["mean"],
    "STATUS_12345": ["mean"],
    "STATUS_C": ["mean"],
    "STATUS_X": ["mean"],
    "CREDIT_ACTIVE_Active": ["mean"],
    "CREDIT_ACTIVE_Closed": ["mean"],
    "CREDIT_ACTIVE_Sold": ["mean"],
    "CREDIT_TYPE_Consumer_credit": ["mean"],
    "CREDIT_TYPE_Credit_card": ["mean"],
    "CREDIT_TYPE_Car_loan": ["mean"],
    "CREDIT_TYPE_Mortgage": ["mean"],
    "CREDIT_TYPE_Microloan": ["mean"],
    "LL_AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "LL_DEBT_CREDIT_DIFF": ["mean"],
    "LL_STATUS_12345": ["mean"],
}

BUREAU_ACTIVE_RECIPE = {
    "DAYS_CREDIT": ["max", "mean"],
    "DAYS_CREDIT_ENDDATE": ["min", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM": ["max", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean"],
    "DAYS_CREDIT_UPDATE": ["min", "mean"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean"],
    "MONTHS_BALANCE_MEAN": ["mean", "var"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

BUREAU_CLOSED_RECIPE = {
    "DAYS_CREDIT": ["max", "var"],
    "DAYS_CREDIT_ENDDATE": ["max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "sum"],
    "DAYS_CREDIT_UPDATE": ["max"],
    "ENDDATE_DIF": ["mean"],
    "STATUS_12345": ["mean"],
}

BUREAU_LOAN_TYPE_RECIPE = {
    "DAYS_CREDIT": ["mean", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean", "max"],
    "AMT_CREDIT_SUM": ["mean", "max"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "max"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
}

BUREAU_TIME_RECIPE = {
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "DEBT_PERCENTAGE": ["mean"],
    "DEBT_CREDIT_DIFF": ["mean"],
    "STATUS_0": ["mean"],
    "STATUS_12345": ["mean"],
}

# Unique per row of the bureau table (its key, as the table guarantees), so
# its distinct count is a plain count.
UNIQUE_COLUMNS = frozenset({LOAN})


def balance_summary(bureau_balance: DataFrame) -> DataFrame:
    """One row per loan of the monthly table: status shares and month range.

    A saved summary is returned as it is, so callers can pass either table.

    ``STATUS_s`` is the share of the loan's rows whose status is exactly
    ``s``; NULL and unknown statuses count only in the denominator.  Repeated
    rows count as delivered.
    """
    if "STATUS" not in bureau_balance.columns:
        return bureau_balance
    status = F.col("STATUS")
    shares = [F.avg(F.when(status == s, 1.0).otherwise(0.0)).alias(f"STATUS_{s}")
              for s in STATUS_CODES]
    return bureau_balance.groupBy(LOAN).agg(
        *shares,
        F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
        F.avg("MONTHS_BALANCE").alias("MONTHS_BALANCE_MEAN"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
    )


def loan_measures(bureau: DataFrame, summary: DataFrame) -> DataFrame:
    """Bureau rows with derived measures, their status summary and indicators.

    The summary is left-joined by loan id; loans without monthly rows get
    NULL summary columns (``STATUS_12345`` included).
    """
    measures = {
        "CREDIT_DURATION": F.col("DAYS_CREDIT_ENDDATE") - F.col("DAYS_CREDIT"),
        "ENDDATE_DIF": F.col("DAYS_CREDIT_ENDDATE") - F.col("DAYS_ENDDATE_FACT"),
        "DEBT_PERCENTAGE": X.safe_div("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT"),
        "DEBT_CREDIT_DIFF": F.col("AMT_CREDIT_SUM") - F.col("AMT_CREDIT_SUM_DEBT"),
        "CREDIT_TO_ANNUITY_RATIO": X.safe_div("AMT_CREDIT_SUM", "AMT_ANNUITY"),
    }
    onehot = {indicator_name("CREDIT_ACTIVE", v): indicator("CREDIT_ACTIVE", v)
              for v in CREDIT_ACTIVE_VALUES}
    onehot.update({indicator_name("CREDIT_TYPE", v): indicator("CREDIT_TYPE", v)
                   for v in CREDIT_TYPE_VALUES})
    arrears = None
    for s in ARREARS_CODES:
        arrears = F.col(f"STATUS_{s}") if arrears is None else arrears + F.col(f"STATUS_{s}")
    return (bureau.withColumns({**measures, **onehot})
            .join(summary, on=LOAN, how="left")
            .withColumn("STATUS_12345", arrears))


def loan_length_peers(loans: DataFrame) -> DataFrame:
    """``LL_*``: mean of each measure over loans with the same history length."""
    return (loans.where(F.col("MONTHS_BALANCE_SIZE").isNotNull())
            .groupBy("MONTHS_BALANCE_SIZE")
            .agg(*[F.avg(c).alias(f"LL_{c}") for c in LOAN_LENGTH_MEASURES]))


def with_loan_length_peers(loans: DataFrame) -> DataFrame:
    """Each loan with its history-length group's ``LL_*`` means.

    The peer table has one row per distinct history length, so AQE
    broadcasts it at run time.
    """
    return loans.join(loan_length_peers(loans), on="MONTHS_BALANCE_SIZE", how="left")


def prepared_loans(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    return with_loan_length_peers(loan_measures(bureau, balance_summary(bureau_balance)))


def type_prefix(credit_type: str) -> str:
    return "BUREAU_" + credit_type.split(" ")[0].upper() + "_"


def overall_segment() -> Segment:
    return Segment("BUREAU_", BUREAU_RECIPE, None, unique_columns=UNIQUE_COLUMNS)


def active_segment() -> Segment:
    return Segment("BUREAU_ACTIVE_", BUREAU_ACTIVE_RECIPE, F.col("CREDIT_ACTIVE") == "Active")


def closed_segment() -> Segment:
    return Segment("BUREAU_CLOSED_", BUREAU_CLOSED_RECIPE, F.col("CREDIT_ACTIVE") == "Closed")


def type_segments() -> list[Segment]:
    return [Segment(type_prefix(t), BUREAU_LOAN_TYPE_RECIPE, F.col("CREDIT_TYPE") == t)
            for t in SEGMENT_CREDIT_TYPES]


def time_segments() -> list[Segment]:
    return trailing_segments("BUREAU_LAST{m}M_", "DAYS_CREDIT", LOOKBACK_MONTHS,
                             DAYS_PER_MONTH, BUREAU_TIME_RECIPE)


def last_loan_max_overdue(name: str = "AMT_CREDIT_MAX_OVERDUE"):
    """Aggregate: maximum overdue on the latest loan that reports one.

    Latest is the greatest ``DAYS_CREDIT`` (NULL counts as latest), ties
    going to the greater loan id.
    """
    return last_value("AMT_CREDIT_MAX_OVERDUE",
                      [By("DAYS_CREDIT", nulls_last=True), By(LOAN)]).alias(name)


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame,
                    corrected: bool = False) -> DataFrame:
    """The bureau block: one row per applicant with bureau loans.

    Every segment, the latest overdue amount and the sums behind the two
    debt-over-credit ratios come out of a single aggregation.  The latest
    overdue column keeps the name ``AMT_CREDIT_MAX_OVERDUE`` by default
    (the established feature name); ``corrected=True`` names it
    ``BUREAU_LAST_LOAN_MAX_OVERDUE``.
    """
    loans = prepared_loans(bureau, bureau_balance)
    segments = [overall_segment(), active_segment(), closed_segment(), *type_segments(),
                *time_segments()]
    name = "BUREAU_LAST_LOAN_MAX_OVERDUE" if corrected else "AMT_CREDIT_MAX_OVERDUE"
    block = segmented(loans, KEY, segments, extra=[last_loan_max_overdue(name)])
    return block.withColumns({
        "BUREAU_DEBT_OVER_CREDIT": X.safe_div("BUREAU_AMT_CREDIT_SUM_DEBT_SUM",
                                              "BUREAU_AMT_CREDIT_SUM_SUM"),
        "BUREAU_ACTIVE_DEBT_OVER_CREDIT": X.safe_div("BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM",
                                                     "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM"),
    })


EXPOSURE_RECIPE = {"AMT_CREDIT_SUM": ["sum"], "AMT_CREDIT_SUM_DEBT": ["sum"]}


def credit_exposure(applications: DataFrame, bureau: DataFrame) -> DataFrame:
    """Outstanding external credit per application (all, active, last 12 months).

    The per-applicant block is left-joined to every application, so
    applications without bureau loans keep a row with NULL sums.
    """
    segments = [Segment("BUREAU_", EXPOSURE_RECIPE),
                Segment("BUREAU_ACTIVE_", EXPOSURE_RECIPE, F.col("CREDIT_ACTIVE") == "Active"),
                *trailing_segments("BUREAU_LAST{m}M_", "DAYS_CREDIT", [12], DAYS_PER_MONTH,
                                   EXPOSURE_RECIPE)]
    block = segmented(bureau, KEY, segments)
    out = applications.select(KEY).join(block, on=KEY, how="left")
    return out.withColumns({
        "BUREAU_DEBT_OVER_CREDIT": X.safe_div("BUREAU_AMT_CREDIT_SUM_DEBT_SUM",
                                              "BUREAU_AMT_CREDIT_SUM_SUM"),
        "BUREAU_ACTIVE_DEBT_OVER_CREDIT": X.safe_div("BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM",
                                                     "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM"),
    })
