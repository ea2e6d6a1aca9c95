"""Features across tables, and checks of the links between them.

* history-to-current ratios: the applicant's history (bureau, approved prior
  applications, payments) against the terms of the current application;
* peer statistics of applications with exactly the same credit/annuity
  ratio (``CTAR_*``);
* distinct loans per applicant in every history table;
* orphan child rows per table link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.cohorts import cohort_stats

KEY = "SK_ID_CURR"

# Output -> (numerator, denominator).  The CURRENT_TO_* names put the history
# over the current value; the established names are kept.
HISTORY_RATIOS = {
    "BUREAU_INCOME_CREDIT_RATIO": ("BUREAU_AMT_CREDIT_SUM_MEAN", "AMT_INCOME_TOTAL"),
    "BUREAU_ACTIVE_CREDIT_TO_INCOME_RATIO": ("BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM",
                                             "AMT_INCOME_TOTAL"),
    "CURRENT_TO_APPROVED_CREDIT_MIN_RATIO": ("APPROVED_AMT_CREDIT_MIN", "AMT_CREDIT"),
    "CURRENT_TO_APPROVED_CREDIT_MAX_RATIO": ("APPROVED_AMT_CREDIT_MAX", "AMT_CREDIT"),
    "CURRENT_TO_APPROVED_CREDIT_MEAN_RATIO": ("APPROVED_AMT_CREDIT_MEAN", "AMT_CREDIT"),
    "CURRENT_TO_APPROVED_ANNUITY_MAX_RATIO": ("APPROVED_AMT_ANNUITY_MAX", "AMT_ANNUITY"),
    "CURRENT_TO_APPROVED_ANNUITY_MEAN_RATIO": ("APPROVED_AMT_ANNUITY_MEAN", "AMT_ANNUITY"),
    "PAYMENT_MIN_TO_ANNUITY_RATIO": ("INS_AMT_PAYMENT_MIN", "AMT_ANNUITY"),
    "PAYMENT_MAX_TO_ANNUITY_RATIO": ("INS_AMT_PAYMENT_MAX", "AMT_ANNUITY"),
    "PAYMENT_MEAN_TO_ANNUITY_RATIO": ("INS_AMT_PAYMENT_MEAN", "AMT_ANNUITY"),
    "CURRENT_TO_BUREAU_ANNUITY_MEAN_RATIO": ("BUREAU_AMT_ANNUITY_MEAN", "AMT_ANNUITY"),
    "CTA_CREDIT_TO_ANNUITY_MAX_RATIO": ("APPROVED_CREDIT_TO_ANNUITY_RATIO_MAX",
                                        "CREDIT_TO_ANNUITY_RATIO"),
    "CTA_CREDIT_TO_ANNUITY_MEAN_RATIO": ("APPROVED_CREDIT_TO_ANNUITY_RATIO_MEAN",
                                         "CREDIT_TO_ANNUITY_RATIO"),
    "DAYS_DECISION_MEAN_TO_BIRTH": ("APPROVED_DAYS_DECISION_MEAN", "DAYS_BIRTH"),
    "DAYS_CREDIT_MEAN_TO_BIRTH": ("BUREAU_DAYS_CREDIT_MEAN", "DAYS_BIRTH"),
    "DAYS_DECISION_MEAN_TO_EMPLOYED": ("APPROVED_DAYS_DECISION_MEAN", "DAYS_EMPLOYED"),
    "DAYS_CREDIT_MEAN_TO_EMPLOYED": ("BUREAU_DAYS_CREDIT_MEAN", "DAYS_EMPLOYED"),
    "HOUR_APPR_RATIO": ("HOUR_APPR_PROCESS_START", "PREV_HOUR_APPR_PROCESS_START_MEAN"),
}

# Measures whose mean, median and spread are taken over applications with
# the same credit/annuity ratio.
RATIO_PEER_MEASURES = [
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "BUREAU_ACTIVE_DAYS_CREDIT_MEAN",
    "APPROVED_CNT_PAYMENT_MEAN", "EXT_SOURCES_PROD", "CREDIT_TO_GOODS_RATIO",
    "INS_DAYS_ENTRY_PAYMENT_MAX", "EMPLOYED_TO_BIRTH_RATIO", "EXT_SOURCES_MEAN",
    "DAYS_REGISTRATION", "DAYS_EMPLOYED", "DAYS_BIRTH",
]


def with_history_ratios(df: DataFrame) -> DataFrame:
    """Add the history-to-current ratios and ``HOUR_APPR_DIFFERENCE``."""
    cols = X.ratios(HISTORY_RATIOS)
    cols["HOUR_APPR_DIFFERENCE"] = (F.col("HOUR_APPR_PROCESS_START")
                                    - F.col("PREV_HOUR_APPR_PROCESS_START_MEAN"))
    return df.withColumns(cols)


def ratio_peer_spec(measures=RATIO_PEER_MEASURES) -> dict:
    """``CTAR_{X}_{MEAN,MEDIAN,STD}`` of every measure."""
    return {f"CTAR_{m}_{suffix}": (m, stat) for m in measures
            for suffix, stat in (("MEAN", "mean"), ("MEDIAN", "median"), ("STD", "std"))}


def with_ratio_peer_stats(df: DataFrame, measures=RATIO_PEER_MEASURES) -> DataFrame:
    """Add statistics over applications with the same exact credit/annuity ratio.

    Each application first finds its statistics by the ratio alone and then
    takes them over by its id, so that ``df``, which may have hundreds of
    columns and is joined by id already, is not exchanged and sorted once more.
    """
    ratio = "CREDIT_TO_ANNUITY_RATIO"
    stats = cohort_stats(df, [ratio], ratio_peer_spec(measures))
    found = df.select(KEY, ratio).distinct().join(stats, ratio).withColumnsRenamed({KEY: "_id", ratio: "_ratio"})
    # Two comparisons, as an equality would become a second key to exchange by.
    same = (F.col(KEY) == F.col("_id")) & (F.col(ratio) <= F.col("_ratio")) & (F.col(ratio) >= F.col("_ratio"))
    return df.join(found, same, "left").drop("_id", "_ratio")


LOAN_SOURCES = [
    ("bureau_loans", "bureau", "SK_ID_BUREAU"),
    ("prior_applications", "previous_application", "SK_ID_PREV"),
    ("pos_loans", "pos_cash_balance", "SK_ID_PREV"),
    ("payment_loans", "installments_payments", "SK_ID_PREV"),
    ("card_loans", "credit_card_balance", "SK_ID_PREV"),
]


def loan_counts(applications: DataFrame, tables) -> DataFrame:
    """Distinct loan ids per applicant in each history table (NULL when none)."""
    out = applications.select(KEY)
    for name, table, loan in LOAN_SOURCES:
        counts = tables.get(table).groupBy(KEY).agg(F.countDistinct(loan).alias(name))
        out = out.join(counts, on=KEY, how="left")
    return out


# (child table, parent table, link column); "applications" is train + test.
LINKS = [
    ("bureau", "applications", "SK_ID_CURR"),
    ("bureau_balance", "bureau", "SK_ID_BUREAU"),
    ("previous_application", "applications", "SK_ID_CURR"),
    ("pos_cash_balance", "previous_application", "SK_ID_PREV"),
    ("installments_payments", "previous_application", "SK_ID_PREV"),
    ("credit_card_balance", "previous_application", "SK_ID_PREV"),
]


def orphan_rows(tables) -> DataFrame:
    """Per link: child rows and those whose parent id is missing (NULL counts)."""
    def parent_keys(parent: str, column: str) -> DataFrame:
        if parent == "applications":
            keys = tables.application_train.select(column).unionByName(
                tables.application_test.select(column))
        else:
            keys = tables.get(parent).select(column)
        return keys.where(F.col(column).isNotNull()).distinct().withColumn("_found", F.lit(1))

    parts = []
    for child, parent, column in LINKS:
        # Rows per id first: a hot id collapses map-side before the join.
        per_id = tables.get(child).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
        joined = per_id.join(parent_keys(parent, column), on=column, how="left")
        parts.append(joined.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
            .alias("orphan_rows"),
        ).select(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
                 "rows", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
