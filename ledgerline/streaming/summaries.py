"""Two incremental summaries: latest loan snapshot and payment totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.picks import By, rank_key
from ledgerline.streaming.incremental import incremental_summary

SNAPSHOT_COLUMNS = ["SK_ID_CURR", "MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE",
                    "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF"]

# Which snapshot of a loan is current: newest month; within a month the
# greater days past due, tolerance days past due, remaining and total
# instalments, then the status name, then the applicant id.
LATEST_FIRST = [By("MONTHS_BALANCE", descending=True), By("SK_DPD", descending=True),
                By("SK_DPD_DEF", descending=True), By("CNT_INSTALMENT_FUTURE", descending=True),
                By("CNT_INSTALMENT", descending=True), By("NAME_CONTRACT_STATUS"),
                By("SK_ID_CURR")]


def latest_loan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each cash/consumer loan's current snapshot, kept up to date from a stream.

    The state per loan is a ``min_by`` over a total order, so late rows for
    older months and exact repeats change nothing, whatever the batching.
    """
    pick = F.min_by(F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS]), rank_key(LATEST_FIRST))
    state = incremental_summary(spark, folder, "pos_cash_balance", "SK_ID_PREV",
                                [pick.alias("snap")], "pos_latest_status")
    return state.select("SK_ID_PREV", *[F.col(f"snap.{c}").alias(c) for c in SNAPSHOT_COLUMNS])


def payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running payment totals per applicant, kept up to date from a stream."""
    aggregates = [
        F.count(F.lit(1)).alias("payment_rows"),
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("instalment_total"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("payment_total"),
        F.count(F.when(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"), 1)).alias(
            "late_rows"),
        F.max("DAYS_ENTRY_PAYMENT").alias("last_payment_day"),
    ]
    return incremental_summary(spark, folder, "installments_payments", "SK_ID_CURR",
                               aggregates, "payment_totals")
