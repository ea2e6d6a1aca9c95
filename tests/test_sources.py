"""Readers: header CSV with declared schemas equals the Parquet tables."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from compare import assert_same_rows
from conftest import data_dir
from ledgerline.sources.tables import CSV_FILE_NAMES, TABLE_NAMES, Tables, read_table


def test_csv_and_parquet_read_the_same(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    csv_dir = tempfile.mkdtemp(prefix="csv-")
    for t in TABLE_NAMES:
        stem = CSV_FILE_NAMES.get(t, t)
        pd.read_parquet(f"{folder}/{t}.parquet").to_csv(f"{csv_dir}/{stem}.csv", index=False)
    for t in TABLE_NAMES:
        a = read_table(spark, folder, t).toPandas()
        b = read_table(spark, csv_dir, t, fmt="csv").toPandas()
        assert list(a.columns) == list(b.columns)
        assert read_table(spark, csv_dir, t, fmt="csv").dtypes[0][1] == "bigint"
        assert_same_rows(b, a, list(a.columns))


def test_status_stays_a_string(spark):
    csv_dir = tempfile.mkdtemp(prefix="csv-")
    # Made-up monthly rows whose statuses are all digits.
    pd.DataFrame({"SK_ID_BUREAU": [1, 1], "MONTHS_BALANCE": [-1, 0], "STATUS": ["0", "1"]}).to_csv(
        f"{csv_dir}/bureau_balance.csv", index=False)
    df = read_table(spark, csv_dir, "bureau_balance", fmt="csv")
    assert dict(df.dtypes)["STATUS"] == "string"
    assert sorted(r["STATUS"] for r in df.collect()) == ["0", "1"]


def test_row_limit_keeps_first_rows(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    t = Tables(spark, folder, row_limit=50)
    assert t.installments_payments.count() == 50
    assert t.application_train.count() == min(50, read_table(spark, folder, "application_train").count())
