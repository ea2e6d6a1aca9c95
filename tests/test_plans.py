"""Physical-plan properties of the feature jobs."""

from __future__ import annotations

import re

import pytest

from ledgerline.operators.recipes import segmented
from ledgerline.plans import bureau as B
from ledgerline.plans import matrix as M
from ledgerline.plans.cross import RATIO_PEER_MEASURES, with_ratio_peer_stats
from ledgerline.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning)",
                          plan_text(df)))


@pytest.mark.parametrize("block", ["application", "bureau", "previous", "pos_cash",
                                   "installments", "credit_card"])
def test_feature_blocks_stay_in_the_jvm(spark, sf001, block):
    text = plan_text(M.feature_block(Tables(spark, sf001), block))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_more_segments_add_no_exchange(spark, sf001):
    t = Tables(spark, sf001)
    loans = B.prepared_loans(t.bureau, t.bureau_balance)
    one = segmented(loans, B.KEY, [B.overall_segment()])
    many = segmented(loans, B.KEY, [B.overall_segment(), B.active_segment(), B.closed_segment(),
                                    *B.type_segments(), *B.time_segments()])
    assert exchanges(many) == exchanges(one)


def test_scans_read_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    text = plan_text(B.credit_exposure(t.application_train.unionByName(
        t.application_test, allowMissingColumns=True), t.bureau))
    bureau_scan = [line for line in text.splitlines() if "bureau.parquet" in line][0]
    assert "CREDIT_TYPE" not in bureau_scan and "AMT_CREDIT_SUM" in bureau_scan


def test_same_ratio_statistics_join_wide_rows_by_id_only(spark):
    """Rows with all features stay where the joins by id have put them."""
    columns = ", ".join(f"{m} double" for m in RATIO_PEER_MEASURES)
    ratios = [20.0, 20.0, 20.0, 7.5, None, None]
    rows = spark.createDataFrame([(i, r, *[float(i * i)] * len(RATIO_PEER_MEASURES)) for i, r in enumerate(ratios)],
                                 f"SK_ID_CURR long, CREDIT_TO_ANNUITY_RATIO double, {columns}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = with_ratio_peer_stats(rows)
        plan = plan_text(out)
        found = {r.SK_ID_CURR: (r.CTAR_DAYS_BIRTH_MEAN, r.CTAR_DAYS_BIRTH_MEDIAN) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    widest = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "SortMergeJoin [SK_ID_CURR#" in widest and "[_id#" in widest and "CREDIT_TO_ANNUITY_RATIO" not in widest.split("LeftOuter")[0]
    assert found == {0: (5 / 3, 1.0), 1: (5 / 3, 1.0), 2: (5 / 3, 1.0), 3: (9.0, 9.0), 4: (None, None), 5: (None, None)}
