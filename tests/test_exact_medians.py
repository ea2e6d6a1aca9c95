"""Exact medians of groups of any size against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerline.operators.cohorts import cohort_stats


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_exact_medians_match_brute_force(spark, accuracy):
    rng = np.random.default_rng(7)
    # Made-up groups: one hot group with most rows, ties, NULLs, single-row groups.
    g = np.concatenate([np.zeros(6000, dtype=int), rng.integers(1, 40, 2000), [99]])
    a = np.round(rng.normal(0, 10, len(g)), 1)
    b = rng.integers(0, 5, len(g)).astype(float)
    a[rng.random(len(g)) < 0.1] = np.nan
    a[-1] = np.nan
    pdf = pd.DataFrame({"g": g, "a": a, "b": b})
    # Half of the largest group shares one value.
    pdf.loc[:3000, "b"] = 2.0
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    spec = {"A": ("a", "median"), "S": ("b", "std"), "B": ("b", "median"), "N": ("a", "count")}
    got = cohort_stats(df, ["g"], spec, accuracy).toPandas().set_index("g").sort_index()
    want = pdf.groupby("g").agg(A=("a", "median"), S=("b", "std"), B=("b", "median"), N=("a", "count"))
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_index_type=False, atol=1e-12)


def test_groups_with_a_missing_key_are_left_out(spark):
    rows = [(1, None, 5.0), (None, "x", 6.0), (1, "x", 7.0), (1, "x", 8.0), (2, "x", None)]
    df = spark.createDataFrame(rows, "g int, h string, v double")
    found = {tuple(r)[:2]: r.m for r in cohort_stats(df, ["g", "h"], {"m": ("v", "median")}).collect()}
    assert found == {(1, "x"): 7.5, (2, "x"): None}
    assert cohort_stats(df.where("false"), ["g"], {"m": ("v", "median")}).count() == 0
