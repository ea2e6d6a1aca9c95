"""Training examples from past decisions, with only what was known before each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.installments import days_past_due

APPLICANT, LOAN = "SK_ID_CURR", "SK_ID_PREV"


def daily(table: DataFrame, day: str, **totals: Column) -> DataFrame:
    """One row per applicant and day: the facts that became known on it."""
    known = table.where(F.col(day).isNotNull())
    return known.groupBy(APPLICANT, F.col(day).cast("double").alias("day")).agg(*[c.alias(name) for name, c in totals.items()])


def past_decisions(previous: DataFrame, payments: DataFrame, bureau: DataFrame) -> DataFrame:
    """Every approved earlier application with its applicant's history up to the day before, and ``late_15``.

    The label tells whether any payment of the loan came more than 15 days
    late; it is null for a loan without payments.  All three histories are
    first summed by applicant and day, so that the running sums of even the
    busiest applicant cover no more rows than there are days.
    """
    paid = payments.withColumn("dpd", days_past_due())
    facts = (
        daily(previous, "DAYS_DECISION", earlier_applications=F.count("*"), earlier_refusals=F.count_if(F.col("NAME_CONTRACT_STATUS") == "Refused"))
        .unionByName(daily(bureau, "DAYS_CREDIT", external_loans=F.count("*"), external_credit=F.sum("AMT_CREDIT_SUM")), allowMissingColumns=True)
        .unionByName(daily(paid, "DAYS_ENTRY_PAYMENT", payments=F.count("*"), dpd_rows=F.count("dpd"), dpd_sum=F.sum("dpd"), max_dpd=F.max("dpd")),
                     allowMissingColumns=True))
    sums = [c for c in facts.columns if c not in (APPLICANT, "day", "max_dpd")]
    per_day = facts.groupBy(APPLICANT, "day").agg(*[F.sum(c).alias(c) for c in sums], F.max("max_dpd").alias("max_dpd"))
    before = Window.partitionBy(APPLICANT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = per_day.select(APPLICANT, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums], F.max("max_dpd").over(before).alias("max_dpd"))

    approved = previous.where("NAME_CONTRACT_STATUS = 'Approved' and DAYS_DECISION is not null").select(
        LOAN, APPLICANT, "DAYS_DECISION", "AMT_CREDIT", "AMT_ANNUITY", F.col("DAYS_DECISION").cast("double").alias("day"))
    label = paid.groupBy(LOAN).agg(F.coalesce(F.max((F.col("dpd") > 15).cast("int")), F.lit(0)).alias("late_15"))
    return approved.join(known, [APPLICANT, "day"]).join(label, LOAN, "left").withColumn("mean_dpd", F.try_divide("dpd_sum", "dpd_rows"))
