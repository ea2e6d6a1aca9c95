"""Each job with reference SQL matches DuckDB's answer on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_dir
from ledgerline import jobs
from ledgerline.sources.tables import TABLE_NAMES
from ledgerline.sql import load_queries

QUERIES = load_queries()


def duckdb_answer(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def folders():
    out = [os.path.join(data_dir(), "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir(), "odd")):
        odd = os.path.join(data_dir(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=lambda f: os.path.basename(f))
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, name, folder):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_answer(folder, QUERIES[name])
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    assert_same_rows(got, want, list(got.columns))
