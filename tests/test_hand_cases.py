"""Hand-computed cases for the missing-value, segment and ordering rules.

Inputs are tiny tables built here; every expected value was worked out by
hand from the definitions in the module docstrings.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import expressions as X
from ledgerline.operators.auc import auc_by_group
from ledgerline.operators.encoders import column_ranges, label_encode
from ledgerline.plans import application as A
from ledgerline.plans import bureau as B
from ledgerline.plans import installments as INS
from ledgerline.sources.schemas import schema_of


def table(spark, name, rows):
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def by_key(df, key="SK_ID_CURR"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def bureau_rows(spark):
    b = table(spark, "bureau", [
        dict(SK_ID_CURR=1, SK_ID_BUREAU=10, CREDIT_ACTIVE="Active", DAYS_CREDIT=-180.0,
             AMT_CREDIT_SUM=1000.0, AMT_CREDIT_SUM_DEBT=250.0, AMT_CREDIT_MAX_OVERDUE=None),
        dict(SK_ID_CURR=1, SK_ID_BUREAU=11, CREDIT_ACTIVE="Closed", DAYS_CREDIT=-181.0,
             AMT_CREDIT_SUM=3000.0, AMT_CREDIT_SUM_DEBT=0.0, AMT_CREDIT_MAX_OVERDUE=40.0),
        dict(SK_ID_CURR=2, SK_ID_BUREAU=20, CREDIT_ACTIVE="Closed", DAYS_CREDIT=-900.0,
             AMT_CREDIT_SUM=500.0, AMT_CREDIT_SUM_DEBT=None, AMT_CREDIT_MAX_OVERDUE=None),
    ])
    bb = table(spark, "bureau_balance", [dict(SK_ID_BUREAU=10, MONTHS_BALANCE=-1, STATUS="0")])
    return b, bb


def test_bureau_segments_and_missing_values(spark, bureau_rows):
    b, bb = bureau_rows
    apps = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    block = apps.join(B.bureau_features(b, bb), "SK_ID_CURR", "left")
    got = by_key(block)
    assert got[1]["BUREAU_AMT_CREDIT_SUM_DEBT_SUM"] == 250
    assert got[2]["BUREAU_AMT_CREDIT_SUM_DEBT_SUM"] == 0
    assert got[3]["BUREAU_AMT_CREDIT_SUM_DEBT_SUM"] is None
    assert got[1]["BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM"] == 1000
    assert got[2]["BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM"] is None
    assert got[1]["BUREAU_LAST6M_AMT_CREDIT_SUM_SUM"] == 1000
    assert got[2]["BUREAU_LAST6M_AMT_CREDIT_SUM_SUM"] is None
    assert got[1]["BUREAU_DEBT_OVER_CREDIT"] == pytest.approx(0.0625)
    assert got[2]["BUREAU_DEBT_OVER_CREDIT"] == 0
    assert got[3]["BUREAU_DEBT_OVER_CREDIT"] is None
    # credit/debt over the last 12 months: 1000/250 and 3000/0 (NULL) -> mean 4
    assert got[1]["BUREAU_LAST12M_DEBT_PERCENTAGE_MEAN"] == pytest.approx(4.0)
    assert got[2]["BUREAU_LAST12M_DEBT_PERCENTAGE_MEAN"] is None
    assert got[1]["AMT_CREDIT_MAX_OVERDUE"] == 40
    assert got[2]["AMT_CREDIT_MAX_OVERDUE"] is None
    assert got[1]["BUREAU_SK_ID_BUREAU_NUNIQUE"] == 2


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        (1, 100, 1, -600.0, -605.0, 100.0, 100.0),
        (1, 100, 2, -540.0, -532.0, 100.0, 60.0),
        (1, 100, 2, -540.0, -524.0, 100.0, 40.0),
        (1, 101, 1, -900.0, -900.0, 50.0, 50.0),
        (2, 200, 1, -30.0, None, 80.0, None),
        (3, 300, 1, -30.0, -27.0, 80.0, 80.0),
    ]
    return table(spark, "installments_payments", [
        dict(SK_ID_CURR=c, SK_ID_PREV=p, NUM_INSTALMENT_NUMBER=n, DAYS_INSTALMENT=d,
             DAYS_ENTRY_PAYMENT=e, AMT_INSTALMENT=i, AMT_PAYMENT=a) for c, p, n, d, e, i, a in rows])


def test_payment_features(spark, payments):
    got = by_key(INS.installments_features(payments))
    assert [got[k]["INS_SK_ID_PREV_SIZE"] for k in (1, 2, 3)] == [4, 1, 1]
    assert [got[k]["INS_18M_SK_ID_PREV_SIZE"] for k in (1, 2, 3)] == [3, 1, 1]
    assert got[1]["INS_DPD_MEAN"] == pytest.approx(6.0)
    assert got[2]["INS_DPD_MEAN"] is None
    assert got[3]["INS_DPD_MEAN"] == pytest.approx(3.0)
    assert [got[k]["INS_DPD_7_MEAN"] for k in (1, 2, 3)] == [0.5, 0.0, 0.0]
    assert [got[k]["INS_LATE_PAYMENT_SUM"] for k in (1, 2, 3)] == [1, 0, 0]
    assert [got[k]["INS_PAYMENT_DIFFERENCE_MEAN"] for k in (1, 2, 3)] == [0.0, 80.0, 0.0]
    assert [got[k]["LAST_LOAN_DPD_sum"] for k in (1, 2, 3)] == [24.0, 0.0, 3.0]
    assert got[1]["LAST_LOAN_DPD_std"] == pytest.approx(8.0)
    assert got[2]["LAST_LOAN_DPD_std"] is None and got[3]["LAST_LOAN_DPD_std"] is None
    assert got[1]["12_TREND_DPD"] == pytest.approx(-5.6)
    assert got[2]["12_TREND_DPD"] is None
    assert got[3]["12_TREND_DPD"] == 0.0


def test_corrected_late_flag(spark, payments):
    got = by_key(INS.installments_features(payments, corrected=True))
    assert [got[k]["INS_LATE_PAYMENT_SUM"] for k in (1, 2, 3)] == [2, 0, 1]


def row(spark, values, expr):
    cols = [f"c{i}" for i in range(len(values))]
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{c} double" for c in cols))
    return df.select(expr(cols).alias("v")).first()["v"]


def test_row_kurtosis(spark):
    assert row(spark, [1.0] + [0.0] * 19, X.row_kurtosis) == pytest.approx(20.0)
    assert row(spark, [0.0] * 20, X.row_kurtosis) == 0.0
    assert row(spark, [1.0, 2.0, None], X.row_kurtosis) is None


def test_row_statistics(spark):
    vals = [1.0, 3.0, None]
    assert row(spark, vals, X.row_min) == 1
    assert row(spark, vals, X.row_max) == 3
    assert row(spark, vals, X.row_mean) == 2
    assert row(spark, vals, X.row_median) == 2
    assert row(spark, vals, X.row_variance) == 1
    assert row(spark, [5.0, None, None], X.row_variance) == 0
    assert row(spark, [None, None, None], X.row_mean) is None


def test_age_and_term_bands(spark):
    df = spark.createDataFrame([(-9855.0,), (-9856.0,), (-36500.0,), (None,)], "DAYS_BIRTH double")
    assert [r[0] for r in df.select(A.age_band()).collect()] == [1, 2, 0, 0]
    terms = spark.createDataFrame([(6.0,), (6.01,), (36.0,), (37.0,), (None,)],
                                  "CREDIT_TO_ANNUITY_RATIO double")
    assert [r[0] for r in terms.select(A.credit_term_band()).collect()] == [1, 2, 6, 7, 7]
    assert terms.select(A.credit_term_band(corrected=True)).collect()[-1][0] == 0


def test_simple_interest(spark):
    df = spark.createDataFrame([(110.0, 10.0, 1000.0), (110.0, 0.0, 1000.0)], "a double, n double, c double")
    got = [r[0] for r in df.select(X.simple_interest("a", "n", "c")).collect()]
    assert got[0] == pytest.approx(0.01) and got[1] is None


def test_label_encoding_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "id long, s string")
    out = label_encode(df, ["s"], [F.col("id")]).orderBy("id")
    assert [r["s"] for r in out.collect()] == [0, 1, -1, 0]


def test_narrowing(spark):
    df = spark.createDataFrame([(i, i) for i in range(128)], "a int, b int").withColumn(
        "a", F.when(F.col("a") == 127, 126).otherwise(F.col("a")))
    got = {r["column_name"]: r["narrow_type"] for r in column_ranges(df).collect()}
    assert got == {"a": "tinyint", "b": "smallint"}


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    got = auc_by_group(df.withColumn("g", F.lit(1)), ["g"], "s", "y").first()
    assert got["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.1), (1, 0.2)], "y int, s double")
    assert auc_by_group(one_class.withColumn("g", F.lit(1)), ["g"], "s", "y").first()["auc"] is None


def test_division_by_zero_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in df.select(X.safe_div("a", "b")).collect()] == [None, None, None]
    assert not any(isinstance(v, float) and math.isinf(v)
                   for v in [r[0] for r in df.select(X.safe_div("a", "b")).collect()])


def test_corrected_options(spark, bureau_rows):
    b, bb = bureau_rows
    cols = B.bureau_features(b, bb, corrected=True).columns
    assert "BUREAU_LAST_LOAN_MAX_OVERDUE" in cols and "AMT_CREDIT_MAX_OVERDUE" not in cols
    from ledgerline.plans import pos_cash as POS
    # Loan 9 is the newest by month but has the lowest id.
    pos = table(spark, "pos_cash_balance", [
        dict(SK_ID_PREV=p, SK_ID_CURR=1, MONTHS_BALANCE=m, SK_DPD=d)
        for p, m, d in [(9, -1, 5), (9, -2, 5), (10, -20, 0), (11, -21, 0), (12, -22, 1)]])
    by_id = POS.recent_loan_lateness(pos).first()["LATE_PAYMENT_SUM"]
    by_month = POS.recent_loan_lateness(pos, corrected=True).first()["LATE_PAYMENT_SUM"]
    assert by_id == pytest.approx(1 / 3)      # loans 12, 11, 10
    assert by_month == pytest.approx(2 / 3)   # loans 9, 10, 11


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_bucketed_auc_matches_rank_formula(spark, buckets):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(5)
    n = 3000
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n), "y": rng.integers(0, 2, n),
                        "s": np.round(rng.normal(size=n), 1)})  # rounding makes many ties
    got = {r["g"]: r["auc"] for r in auc_by_group(spark.createDataFrame(pdf), ["g"], "s", "y",
                                                   buckets=buckets).collect()}
    for g, part in pdf.groupby("g"):
        ranks = part["s"].rank(method="average")
        p = int((part["y"] == 1).sum())
        q = len(part) - p
        want = (ranks[part["y"] == 1].sum() - p * (p + 1) / 2) / (p * q)
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_one_hot_names_stay_distinct_for_case_and_space_variants(spark):
    from ledgerline.operators.encoders import fit_vocabularies, one_hot_columns
    df = spark.createDataFrame([("Family",), ("family",), (" Family",), (None,)], "s string")
    vocab = fit_vocabularies(df, ["s"])
    cols = one_hot_columns(vocab)
    assert len(cols) == 3 and len({c.lower() for c in cols}) == 3
    out = df.withColumns(cols).collect()
    assert [sum(r[c] for c in cols) for r in out] == [1, 1, 1, 0]


def test_distribution_of_days_past_due(spark):
    paid = [(1, 4.0), (1, -2.0), (1, 2.0), (2, 5.0), (2, None)]
    rows = table(spark, "installments_payments", [
        dict(SK_ID_PREV=7, SK_ID_CURR=who, DAYS_INSTALMENT=-100.0, DAYS_ENTRY_PAYMENT=None if late is None else late - 100)
        for who, late in paid])
    got = by_key(INS.dpd_distribution(rows))
    assert [got[1][f"DPD_{s}"] for s in ("sum", "mean", "max", "min", "std", "count", "skew", "kurt", "iqr", "median")] == pytest.approx(
        [6, 2, 4, 0, 2, 3, 0, -1.5, 2, 2])
    assert (got[2]["DPD_sum"], got[2]["DPD_count"], got[2]["DPD_iqr"], got[2]["DPD_skew"]) == (5, 1, None, None)
