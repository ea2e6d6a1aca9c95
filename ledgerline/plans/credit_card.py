"""Monthly balances of earlier revolving (card) loans.

Row measures: share of the limit used, payment against the minimum, ATM
drawings against the limit and a late flag.  Per applicant: the card
recipe, the mean and maximum balance of each card's newest month, and the
time recipe over the whole history of cards active in the last 12, 24 and
48 months -- the recipe and the windows in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.recipes import Segment, segmented

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
RECENT_MONTHS = [12, 24, 48]

CREDIT_CARD_RECIPE = {
    "MONTHS_BALANCE": ["min"],
    "AMT_BALANCE": ["max"],
    "AMT_CREDIT_LIMIT_ACTUAL": ["max"],
    "AMT_DRAWINGS_ATM_CURRENT": ["max", "sum"],
    "AMT_DRAWINGS_CURRENT": ["max", "sum"],
    "AMT_DRAWINGS_POS_CURRENT": ["max", "sum"],
    "AMT_INST_MIN_REGULARITY": ["max", "mean"],
    "AMT_PAYMENT_TOTAL_CURRENT": ["max", "mean", "sum", "var"],
    "AMT_TOTAL_RECEIVABLE": ["max", "mean"],
    "CNT_DRAWINGS_ATM_CURRENT": ["max", "mean", "sum"],
    "CNT_DRAWINGS_CURRENT": ["max", "mean", "sum"],
    "CNT_DRAWINGS_POS_CURRENT": ["mean"],
    "SK_DPD": ["mean", "max", "sum"],
    "SK_DPD_DEF": ["max", "sum"],
    "LIMIT_USE": ["max", "mean"],
    "PAYMENT_DIV_MIN": ["min", "mean"],
    "LATE_PAYMENT": ["max", "sum"],
}

CREDIT_CARD_TIME_RECIPE = {
    "CNT_DRAWINGS_ATM_CURRENT": ["mean"],
    "SK_DPD": ["max", "sum"],
    "AMT_BALANCE": ["mean", "max"],
    "LIMIT_USE": ["max", "mean"],
}


def utilisation(cards: DataFrame) -> DataFrame:
    """Row measures; ``AMT_RECIVABLE`` is renamed ``AMT_RECEIVABLE``."""
    return cards.withColumnsRenamed({"AMT_RECIVABLE": "AMT_RECEIVABLE"}).withColumns({
        "LIMIT_USE": X.safe_div("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"),
        "PAYMENT_DIV_MIN": X.safe_div("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY"),
        "LATE_PAYMENT": X.flag(F.col("SK_DPD") > 0),
        "DRAWING_LIMIT_RATIO": X.safe_div("AMT_DRAWINGS_ATM_CURRENT", "AMT_CREDIT_LIMIT_ACTUAL"),
    })


def card_summary(cards: DataFrame, months=RECENT_MONTHS) -> DataFrame:
    """One row per card: owner and balance of its newest month, recency flags.

    Rows equal in card and month are copies, so the newest month's row is
    unique up to copies; ``max_by`` picks it map-side.
    """
    newest = F.max("MONTHS_BALANCE")
    return cards.groupBy(LOAN).agg(
        F.max_by(F.struct(F.col(KEY).alias("owner"), F.col("AMT_BALANCE").alias("balance")),
                 F.col("MONTHS_BALANCE")).alias("_last"),
        *[X.flag(newest >= -m).alias(f"RECENT_{m}M") for m in months])


def last_month_balance(cards: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """``CC_LAST_AMT_BALANCE_{MEAN,MAX}`` over the newest month of each card."""
    summary = card_summary(cards) if summary is None else summary
    return (summary.select(F.col("_last.owner").alias(KEY), F.col("_last.balance").alias("b"))
            .groupBy(KEY).agg(F.avg("b").alias("CC_LAST_AMT_BALANCE_MEAN"),
                              F.max("b").alias("CC_LAST_AMT_BALANCE_MAX")))


def recent_segments(months=RECENT_MONTHS) -> list[Segment]:
    return [Segment(f"CC_{m}M_", CREDIT_CARD_TIME_RECIPE, F.col(f"RECENT_{m}M") == 1)
            for m in months]


def recent_card_windows(cards: DataFrame) -> DataFrame:
    rows = utilisation(cards)
    flags = card_summary(cards).drop("_last")
    return segmented(rows.join(flags, on=LOAN, how="left"), KEY, recent_segments())


def credit_card_features(cards: DataFrame) -> DataFrame:
    """The card block: one row per applicant with card months."""
    rows = utilisation(cards)
    summary = card_summary(cards)
    joined = rows.join(summary.drop("_last"), on=LOAN, how="left")
    block = segmented(joined, KEY, [Segment("CC_", CREDIT_CARD_RECIPE), *recent_segments()])
    return block.join(last_month_balance(cards, summary), on=KEY, how="left")
