"""Monthly snapshots of earlier cash and consumer loans.

Per applicant: the snapshot recipe with lateness and contract-status shares;
per loan completion and remaining instalments, summed per applicant (the
established definition, despite the ``_MEAN`` names); and the mean number of late
months of the applicant's three most recent loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.encoders import indicator, indicator_name
from ledgerline.operators.picks import By, first_value, last_value, top_k
from ledgerline.operators.recipes import Segment, segmented

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"

# Contract statuses whose shares are kept in the block.
STATUS_VALUES = ["Active", "Completed", "Signed", "Approved", "Returned to the store", "Demand"]
RECENT_LOANS = 3

POS_CASH_RECIPE = {
    "SK_ID_PREV": ["nunique"],
    "MONTHS_BALANCE": ["min", "max", "size"],
    "SK_DPD": ["max", "mean", "sum", "var"],
    "SK_DPD_DEF": ["max", "mean", "sum"],
    "LATE_PAYMENT": ["mean"],
}

# Order of a loan's snapshots: by month; a month's conflicting snapshots by
# greater remaining, then greater total instalments.
SNAPSHOT_ORDER = [By("MONTHS_BALANCE"), By("CNT_INSTALMENT_FUTURE", descending=True),
                  By("CNT_INSTALMENT", descending=True)]


def with_flags(pos: DataFrame) -> DataFrame:
    """``LATE_PAYMENT`` and the contract-status indicators."""
    status = {indicator_name("NAME_CONTRACT_STATUS", v): indicator("NAME_CONTRACT_STATUS", v)
              for v in STATUS_VALUES}
    return pos.withColumns({"LATE_PAYMENT": X.flag(F.col("SK_DPD") > 0), **status})


def monthly_aggregates(pos: DataFrame) -> DataFrame:
    """``POS_*`` recipe plus status shares, one row per applicant."""
    df = with_flags(pos)
    recipe = dict(POS_CASH_RECIPE)
    recipe.update({indicator_name("NAME_CONTRACT_STATUS", v): ["mean"] for v in STATUS_VALUES})
    return segmented(df, KEY, [Segment("POS_", recipe)])


def loan_completion_by_loan(pos: DataFrame) -> DataFrame:
    """One row per loan: owner, completed share, completed-early flag, remaining.

    First and last are taken in snapshot order skipping NULL values; the
    owner is the smallest applicant id among the loan's rows.  All picks are
    aggregates, combined map-side.
    """
    completed = F.when(F.col("NAME_CONTRACT_STATUS") == "Completed", 1.0).otherwise(0.0)
    per_loan = pos.groupBy(LOAN).agg(
        F.min(KEY).alias(KEY),
        F.avg(completed).alias("COMPLETED_SHARE"),
        first_value("CNT_INSTALMENT", SNAPSHOT_ORDER).alias("FIRST_INSTALMENT"),
        last_value("CNT_INSTALMENT", SNAPSHOT_ORDER).alias("LAST_INSTALMENT"),
        last_value("CNT_INSTALMENT_FUTURE", SNAPSHOT_ORDER).alias("REMAINING"),
    )
    return per_loan.withColumns({
        "COMPLETED_BEFORE": X.flag(((F.col("FIRST_INSTALMENT") - F.col("LAST_INSTALMENT")) > 0)
                                   & (F.col("COMPLETED_SHARE") > 0)),
        "REMAINING_RATIO": X.safe_div("REMAINING", "LAST_INSTALMENT"),
    })


def loan_completion(pos: DataFrame) -> DataFrame:
    """Per applicant: sums over its loans of the completion measures."""
    per_loan = loan_completion_by_loan(pos)
    return per_loan.groupBy(KEY).agg(
        F.coalesce(F.sum("COMPLETED_SHARE"), F.lit(0.0)).alias("POS_LOAN_COMPLETED_MEAN"),
        F.coalesce(F.sum("COMPLETED_BEFORE"), F.lit(0)).cast("long").alias(
            "POS_COMPLETED_BEFORE_MEAN"),
        F.coalesce(F.sum("REMAINING"), F.lit(0.0)).alias("POS_REMAINING_INSTALMENTS"),
        F.coalesce(F.sum("REMAINING_RATIO"), F.lit(0.0)).alias("POS_REMAINING_INSTALMENTS_RATIO"),
    )


def recent_loan_lateness(pos: DataFrame, corrected: bool = False) -> DataFrame:
    """``LATE_PAYMENT_SUM``: mean late-month count over the three most recent loans.

    Recent means the highest loan ids by default (the established
    definition, which matches newest loans on id-ordered data); ``corrected=True`` ranks loans by their newest month, ties by id.
    """
    per_loan = pos.groupBy(LOAN).agg(
        F.min(KEY).alias(KEY),
        F.count(F.when(F.col("SK_DPD") > 0, 1)).alias("LATE_MONTHS"),
        F.max("MONTHS_BALANCE").alias("NEWEST_MONTH"),
    )
    order = ([By("NEWEST_MONTH", descending=True), By(LOAN, descending=True)] if corrected
             else [By(LOAN, descending=True)])
    recent = top_k(per_loan, [KEY], order, RECENT_LOANS)
    return recent.groupBy(KEY).agg(F.avg("LATE_MONTHS").alias("LATE_PAYMENT_SUM"))


def pos_cash_features(pos: DataFrame, corrected: bool = False) -> DataFrame:
    """The POS block: one row per applicant with snapshots."""
    return (monthly_aggregates(pos)
            .join(loan_completion(pos), on=KEY, how="left")
            .join(recent_loan_lateness(pos, corrected), on=KEY, how="left"))
