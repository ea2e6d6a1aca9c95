"""Small operators: whole-group apply, narrowing casts, block attachment."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.apply import apply_per_entity
from ledgerline.operators.encoders import column_ranges, narrow_columns
from ledgerline.operators.picks import By, first_row
from ledgerline.operators.shape import attach, conform


def test_apply_per_entity(spark):
    def _span(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [int(pdf["k"].iloc[0])],
                             "span": [float(pdf["v"].max() - pdf["v"].min())]})

    df = spark.createDataFrame([(1, 1.0), (1, 4.0), (2, 2.0)], "k long, v double")
    got = {r["k"]: r["span"] for r in apply_per_entity(df, "k", _span, "k long, span double").collect()}
    assert got == {1: 3.0, 2: 0.0}


def test_narrow_columns_casts_integers_only_by_default(spark):
    df = spark.createDataFrame([(1, 100000, 1.5)], "a bigint, b bigint, c double")
    out = narrow_columns(df, column_ranges(df))
    assert dict(out.dtypes) == {"a": "tinyint", "b": "int", "c": "double"}
    assert dict(narrow_columns(df, column_ranges(df), include_float=True).dtypes)["c"] == "float"


def test_attach_rejects_duplicate_feature_names(spark):
    base = spark.createDataFrame([(1,)], "SK_ID_CURR long")
    a = spark.createDataFrame([(1, 2.0)], "SK_ID_CURR long, X double")
    b = spark.createDataFrame([(1, 3.0)], "SK_ID_CURR long, x double")
    assert attach(base, [a]).count() == 1
    with pytest.raises(ValueError):
        attach(base, [a, b])


def test_first_row_and_conform(spark):
    df = spark.createDataFrame([(1, None, 5.0), (1, 2.0, 7.0), (1, 3.0, 9.0)], "k long, t double, v double")
    # NULL ordering values sort last, so the first row is t = 2.
    got = first_row(df, ["k"], [By("t")], ["t", "v"]).first()
    assert (got["t"], got["v"]) == (2.0, 7.0)
    shaped = conform(df.withColumn("12_X", F.lit(1)), "k bigint, 12_X double")
    assert shaped.dtypes == [("k", "bigint"), ("12_X", "double")]
