"""Jobs without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerline import jobs


def test_custom_function_matches_pandas(spark, sf001):
    got = jobs.per_applicant_custom_function(spark, sf001).toPandas().set_index("SK_ID_CURR")
    pay = pd.read_parquet(f"{sf001}/installments_payments.parquet")
    late = (pay["DAYS_ENTRY_PAYMENT"] - pay["DAYS_INSTALMENT"]).clip(lower=0)
    pay = pay.assign(late=late, is_late=late > 0)
    g = pay.groupby("SK_ID_CURR")
    want = pd.DataFrame({"rows": g.size(), "paid": g["AMT_PAYMENT"].sum(),
                         "due": g["AMT_INSTALMENT"].sum(),
                         "late_share": g["is_late"].sum() / g.size(),
                         "max_days_late": g["late"].max()})
    assert len(got) == len(want)
    for col in want.columns:
        a = got.loc[want.index, col].astype(float).to_numpy()
        b = want[col].astype(float).to_numpy()
        assert np.allclose(a, b, rtol=1e-9, equal_nan=True), col


def test_approximate_medians_within_rank_tolerance(spark, sf001):
    got = jobs.approximate_cohort_medians(spark, sf001).toPandas().set_index("SK_ID_CURR")
    train = pd.read_parquet(f"{sf001}/application_train.parquet")
    test = pd.read_parquet(f"{sf001}/application_test.parquet")
    apps = pd.concat([train, test], ignore_index=True)
    keep = ((apps["CODE_GENDER"].isna() | (apps["CODE_GENDER"] != "XNA"))
            & (apps["AMT_INCOME_TOTAL"] < 20_000_000))
    apps = apps[keep].copy()
    years = -apps["DAYS_BIRTH"] / 365
    apps["AGE_RANGE"] = np.select([years <= e for e in (27, 40, 50, 65, 99)], [1, 2, 3, 4, 5], 0)
    apps["CREDIT"] = apps["AMT_CREDIT"]
    measures = {"GROUP1_INCOME_MEDIAN": "AMT_INCOME_TOTAL", "GROUP1_CREDIT_MEDIAN": "CREDIT",
                "GROUP1_ANNUITY_MEDIAN": "AMT_ANNUITY"}
    keys = ["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "AGE_RANGE"]
    checked = 0
    for _, cohort in apps.dropna(subset=keys[:2]).groupby(keys):
        for out, col in measures.items():
            values = np.sort(cohort[col].dropna().to_numpy())
            n = len(values)
            picked = got.loc[cohort["SK_ID_CURR"], out].unique()
            assert len(picked) == 1
            if n == 0:
                assert pd.isna(picked[0])
                continue
            ranks = np.nonzero(values == picked[0])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - n / 2)) <= 0.001 * n + 1
            checked += 1
    assert checked > 0
