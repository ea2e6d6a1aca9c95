"""Earlier applications at this lender.

Per prior application: requested versus granted credit, annuity ratio, down
payment share, simple interest and the repayment-date gap.  Per applicant:
the general recipe with category shares, still-open approved loans with
their repayment so far, approved and refused applications, consumer and
cash loans, the last 6/12/24 months of decisions, and loans paid late.

By default approved and open loans keep the 365243 "no date" sentinel as
a value in their day statistics (the established definition of those
features); the other segments see NULL there.  This module reproduces that by giving those
segments the raw day columns; ``corrected=True`` clears them everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.encoders import (fit_vocabularies, indicator, indicator_name,
                                           unique_names)
from ledgerline.operators.recipes import Segment, group, segmented, trailing_segments

KEY = "SK_ID_CURR"
LOAN = "SK_ID_PREV"
SENTINEL_DAYS = 365243.0

SENTINEL_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                        "DAYS_LAST_DUE", "DAYS_TERMINATION"]

# Categorical columns whose value shares enter the general recipe.
SHARE_COLUMNS = ["NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE", "CHANNEL_TYPE",
                 "NAME_TYPE_SUITE", "NAME_YIELD_GROUP", "PRODUCT_COMBINATION",
                 "NAME_PRODUCT_TYPE", "NAME_CLIENT_TYPE"]

CONTRACT_TYPES = ["Consumer loans", "Cash loans", "Revolving loans"]
# Contract types with their own segment; the prefix is the type's first word.
SEGMENT_CONTRACT_TYPES = ["Consumer loans", "Cash loans"]
LOOKBACK_MONTHS = [6, 12, 24]
DAYS_PER_MONTH = 30

PREVIOUS_RECIPE = {
    "SK_ID_PREV": ["nunique"],
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "DAYS_TERMINATION": ["max"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "APPLICATION_CREDIT_DIFF": ["min", "max", "mean"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean", "var"],
    "DOWN_PAYMENT_TO_CREDIT": ["mean"],
}

PREVIOUS_ACTIVE_RECIPE = {
    "SK_ID_PREV": ["nunique"],
    "SIMPLE_INTERESTS": ["mean"],
    "AMT_ANNUITY": ["max", "sum"],
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["sum"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["min", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "AMT_PAYMENT": ["sum"],
    "INSTALMENT_PAYMENT_DIFF": ["mean", "max"],
    "REMAINING_DEBT": ["max", "mean", "sum"],
    "REPAYMENT_RATIO": ["mean"],
}

PREVIOUS_APPROVED_RECIPE = {
    "SK_ID_PREV": ["nunique"],
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "AMT_DOWN_PAYMENT": ["max"],
    "AMT_GOODS_PRICE": ["max"],
    "HOUR_APPR_PROCESS_START": ["min", "max"],
    "DAYS_DECISION": ["min", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "DAYS_TERMINATION": ["mean"],
    "CREDIT_TO_ANNUITY_RATIO": ["mean", "max"],
    "APPLICATION_CREDIT_DIFF": ["max"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "DAYS_FIRST_DRAWING": ["max", "mean"],
    "DAYS_FIRST_DUE": ["min", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "DAYS_LAST_DUE": ["max", "mean"],
    "DAYS_LAST_DUE_DIFF": ["min", "max", "mean"],
    "SIMPLE_INTERESTS": ["min", "max", "mean"],
}

PREVIOUS_REFUSED_RECIPE = {
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["min", "max"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min", "max", "mean", "var"],
    "APPLICATION_CREDIT_RATIO": ["min", "mean"],
    "NAME_CONTRACT_TYPE_Consumer_loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash_loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving_loans": ["mean"],
}

PREVIOUS_LATE_PAYMENTS_RECIPE = {
    "DAYS_DECISION": ["min", "max", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min"],
    "NAME_CONTRACT_TYPE_Consumer_loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash_loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving_loans": ["mean"],
}

PREVIOUS_LOAN_TYPE_RECIPE = {
    "AMT_CREDIT": ["sum"],
    "AMT_ANNUITY": ["mean", "max"],
    "SIMPLE_INTERESTS": ["min", "mean", "max", "var"],
    "APPLICATION_CREDIT_DIFF": ["min", "var"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "DAYS_DECISION": ["max"],
    "DAYS_LAST_DUE_1ST_VERSION": ["max", "mean"],
    "CNT_PAYMENT": ["mean"],
}

PREVIOUS_TIME_RECIPE = {
    "AMT_CREDIT": ["sum"],
    "AMT_ANNUITY": ["mean", "max"],
    "SIMPLE_INTERESTS": ["mean", "max"],
    "DAYS_DECISION": ["min", "mean"],
    "DAYS_LAST_DUE_1ST_VERSION": ["min", "max", "mean"],
    "APPLICATION_CREDIT_DIFF": ["min"],
    "APPLICATION_CREDIT_RATIO": ["min", "max", "mean"],
    "NAME_CONTRACT_TYPE_Consumer_loans": ["mean"],
    "NAME_CONTRACT_TYPE_Cash_loans": ["mean"],
    "NAME_CONTRACT_TYPE_Revolving_loans": ["mean"],
}

# The prior-application id is the key of its table (as the table
# guarantees), so its distinct count is a plain count.
UNIQUE_COLUMNS = frozenset({LOAN})

RAW = "_RAW"  # suffix of the uncleared copies of the sentinel day columns


def with_terms(prev: DataFrame) -> DataFrame:
    """Row measures plus cleared day columns; raw copies keep the sentinel.

    ``{day}_RAW`` holds the day column before 365243 is cleared, and
    ``DAYS_LAST_DUE_DIFF_RAW`` the gap computed from raw values.
    """
    raw = {f"{c}{RAW}": F.col(c) for c in SENTINEL_DAY_COLUMNS}
    measures = {
        "APPLICATION_CREDIT_DIFF": F.col("AMT_APPLICATION") - F.col("AMT_CREDIT"),
        "APPLICATION_CREDIT_RATIO": X.safe_div("AMT_APPLICATION", "AMT_CREDIT"),
        "CREDIT_TO_ANNUITY_RATIO": X.safe_div("AMT_CREDIT", "AMT_ANNUITY"),
        "DOWN_PAYMENT_TO_CREDIT": X.safe_div("AMT_DOWN_PAYMENT", "AMT_CREDIT"),
        "SIMPLE_INTERESTS": X.simple_interest("AMT_ANNUITY", "CNT_PAYMENT", "AMT_CREDIT"),
        f"DAYS_LAST_DUE_DIFF{RAW}": F.col("DAYS_LAST_DUE_1ST_VERSION") - F.col("DAYS_LAST_DUE"),
    }
    onehot = {indicator_name("NAME_CONTRACT_TYPE", v): indicator("NAME_CONTRACT_TYPE", v)
              for v in CONTRACT_TYPES}
    out = prev.withColumns({**raw, **measures, **onehot})
    out = out.withColumns(X.null_sentinels({c: SENTINEL_DAYS for c in SENTINEL_DAY_COLUMNS}))
    return out.withColumn("DAYS_LAST_DUE_DIFF",
                          F.col("DAYS_LAST_DUE_1ST_VERSION") - F.col("DAYS_LAST_DUE"))


def application_terms(prev: DataFrame) -> DataFrame:
    """Row-level terms of each prior application (sentinels cleared)."""
    return with_terms(prev)


def is_open():
    """Approved loans whose last due day is the 'not yet' sentinel."""
    return ((F.col("NAME_CONTRACT_STATUS") == "Approved")
            & (F.col(f"DAYS_LAST_DUE{RAW}") == SENTINEL_DAYS))


def open_loan_repayment(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """Approved, still-open loans with what was due and paid so far.

    Payment sums come from the loan's instalment rows (all rows, repeats
    included); both are NULL when the loan has no payment rows.  Payments
    are summed per loan (combined map-side) before the join, so a loan with
    very many payments never meets the join as raw rows.
    """
    loans = with_terms(prev).where(is_open())
    paid = (payments.groupBy(LOAN).agg(F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("AMT_INSTALMENT"),
                               F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT")))
    out = loans.join(paid, on=LOAN, how="left")
    return out.withColumns({
        "INSTALMENT_PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "REMAINING_DEBT": F.col("AMT_CREDIT") - F.col("AMT_PAYMENT"),
        "REPAYMENT_RATIO": X.safe_div("AMT_PAYMENT", "AMT_CREDIT"),
    })


def _restore_raw_days(df: DataFrame) -> DataFrame:
    """Frame where the sentinel day columns carry their raw values again."""
    cols = {c: F.col(f"{c}{RAW}") for c in SENTINEL_DAY_COLUMNS}
    cols["DAYS_LAST_DUE_DIFF"] = F.col(f"DAYS_LAST_DUE_DIFF{RAW}")
    return df.withColumns(cols)


def open_loan_totals(prev: DataFrame, payments: DataFrame, corrected: bool = False
                     ) -> DataFrame:
    """``PREV_ACTIVE_*`` recipe over open loans and ``TOTAL_REPAYMENT_RATIO``."""
    loans = open_loan_repayment(prev, payments)
    if not corrected:
        loans = _restore_raw_days(loans)
    block = group(loans, KEY, "PREV_ACTIVE_", PREVIOUS_ACTIVE_RECIPE, UNIQUE_COLUMNS)
    return block.withColumn("TOTAL_REPAYMENT_RATIO",
                            X.safe_div("PREV_ACTIVE_AMT_PAYMENT_SUM", "PREV_ACTIVE_AMT_CREDIT_SUM"))


def late_paid_loans(payments: DataFrame) -> DataFrame:
    """Ids of loans with any payment made after its due day."""
    return (payments.where(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"))
            .select(LOAN).distinct())


def late_paid_aggregates(prev: DataFrame, payments: DataFrame) -> DataFrame:
    """``PREV_LATE_*`` over prior applications that had a late payment."""
    late = with_terms(prev).join(late_paid_loans(payments), on=LOAN, how="left_semi")
    return group(late, KEY, "PREV_LATE_", PREVIOUS_LATE_PAYMENTS_RECIPE)


def fitted_share_vocabulary(prev: DataFrame) -> dict[str, list[str]]:
    return fit_vocabularies(prev, SHARE_COLUMNS)


def share_columns(vocabulary: dict[str, list[str]]) -> dict[str, object]:
    """``{column}_{value}`` indicators for the share recipe, names unique."""
    pairs = [(c, v) for c in SHARE_COLUMNS for v in vocabulary.get(c, [])]
    names = unique_names([f"{c}_{v}" for c, v in pairs])
    return {n: indicator(c, v) for n, (c, v) in zip(names, pairs)}


def category_shares(prev: DataFrame) -> DataFrame:
    """Long form: ``SK_ID_CURR, column_name, category, share``.

    One row per applicant, column and non-null value it has; the share's
    denominator counts all the applicant's prior applications, NULLs
    included.
    """
    stacked = prev.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"))
        for c in SHARE_COLUMNS])).alias("kv")).select(KEY, "kv.column_name", "kv.category")
    counts = stacked.groupBy(KEY, "column_name", "category").agg(F.count(F.lit(1)).alias("n"))
    totals = prev.groupBy(KEY).agg(F.count(F.lit(1)).alias("total"))
    return (counts.where(F.col("category").isNotNull()).join(totals, on=KEY)
            .select(KEY, "column_name", "category",
                    (F.col("n") / F.col("total")).alias("share")))


def contract_type_prefix(contract_type: str) -> str:
    return "PREV_" + contract_type.split(" ")[0] + "_"


def previous_segments(corrected: bool = False) -> list[Segment]:
    """Segments over cleared day columns (approved ones are separate)."""
    return [
        Segment("REFUSED_", PREVIOUS_REFUSED_RECIPE, F.col("NAME_CONTRACT_STATUS") == "Refused"),
        *[Segment(contract_type_prefix(t), PREVIOUS_LOAN_TYPE_RECIPE,
                  F.col("NAME_CONTRACT_TYPE") == t) for t in SEGMENT_CONTRACT_TYPES],
        *trailing_segments("PREV_LAST{m}M_", "DAYS_DECISION", LOOKBACK_MONTHS, DAYS_PER_MONTH,
                           PREVIOUS_TIME_RECIPE),
    ]


def approved_segment() -> Segment:
    return Segment("APPROVED_", PREVIOUS_APPROVED_RECIPE,
                   F.col("NAME_CONTRACT_STATUS") == "Approved", unique_columns=UNIQUE_COLUMNS)


def approved_aggregates(prev: DataFrame, corrected: bool = False) -> DataFrame:
    """``APPROVED_*`` over approved applications (raw day values by default)."""
    terms = with_terms(prev)
    if not corrected:
        terms = _restore_raw_days(terms)
    approved = terms.where(F.col("NAME_CONTRACT_STATUS") == "Approved")
    return group(approved, KEY, "APPROVED_", PREVIOUS_APPROVED_RECIPE, UNIQUE_COLUMNS)


def _approved_columns(corrected: bool) -> list:
    """Approved-segment aggregates reading raw or cleared day columns."""
    pred = approved_segment().predicate
    raw_names = set(SENTINEL_DAY_COLUMNS) | {"DAYS_LAST_DUE_DIFF"}
    exprs = []
    rows = F.when(pred, F.lit(1))
    for column, stats in PREVIOUS_APPROVED_RECIPE.items():
        source = f"{column}{RAW}" if (column in raw_names and not corrected) else column
        masked = F.when(pred, F.col(source))
        for stat in stats:
            name = f"APPROVED_{column}_{stat.upper()}"
            if stat == "min":
                e = F.min(masked)
            elif stat == "max":
                e = F.max(masked)
            elif stat == "mean":
                e = F.avg(masked)
            elif stat == "nunique":
                e = F.when(F.count(rows) > 0, F.count(masked))
            else:
                raise ValueError(stat)
            exprs.append(e.alias(name))
    return exprs


def previous_features(prev: DataFrame, payments: DataFrame,
                      vocabulary: dict[str, list[str]] | None = None,
                      corrected: bool = False) -> DataFrame:
    """The prior-application block: one row per applicant with prior applications.

    General recipe with category shares, approved, refused, contract-type and
    look-back segments in one aggregation; the open-loan block is joined to
    it.  ``PREV_LATE_*`` is joined only when ``corrected=True`` (by default it
    is computed on request but left out of the matrix).
    """
    if vocabulary is None:
        vocabulary = fitted_share_vocabulary(prev)
    shares = share_columns(vocabulary)
    terms = with_terms(prev).withColumns(shares)
    general = dict(PREVIOUS_RECIPE)
    general.update({name: ["mean"] for name in shares})
    segs = [Segment("PREV_", general, None, unique_columns=UNIQUE_COLUMNS),
            *previous_segments(corrected)]
    block = segmented(terms, KEY, segs, extra=_approved_columns(corrected))
    block = block.join(open_loan_totals(prev, payments, corrected), on=KEY, how="left")
    if corrected:
        block = block.join(late_paid_aggregates(prev, payments), on=KEY, how="left")
    return block
