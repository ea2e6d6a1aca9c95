"""Invariants: one row per key, partition independence, resumed equals fresh."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from conftest import data_dir
from ledgerline import jobs

KEYED = ["bureau_overall_aggregates", "previous_overall_aggregates", "pos_cash_feature_stage",
         "credit_card_feature_stage", "instalment_recent_loan_windows", "payment_trends",
         "last_loan_payment_profile", "pos_loan_completion", "history_to_current_ratios"]


@pytest.mark.parametrize("name", KEYED)
def test_one_row_per_applicant(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert df.count() == df.select("SK_ID_CURR").distinct().count()


@pytest.mark.parametrize("name", ["payment_trends", "credit_annuity_ratio_peer_stats",
                                  "pos_recent_loan_lateness", "bureau_recent_window_aggregates"])
def test_same_result_under_other_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = getattr(jobs, name)(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, list(a.columns))


def test_resumed_matrix_equals_fresh(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    fresh = jobs.applicant_feature_matrix(spark, folder).toPandas()
    resumed = jobs.resumed_feature_matrix(spark, folder).toPandas()
    assert list(fresh.columns) == list(resumed.columns)
    assert_same_rows(resumed, fresh, list(fresh.columns))
