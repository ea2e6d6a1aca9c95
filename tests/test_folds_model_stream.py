"""Folds, model properties and incremental (streaming) summaries."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import assert_same_rows
from ledgerline import jobs
from ledgerline.modeling.assembly import learner_rows
from ledgerline.modeling.boosting import cross_validate, find_bins, fit_models, held_out_scores, rows_in_folds, score, score_held_out
from ledgerline.modeling.folds import assign_folds
from ledgerline.modeling.trees import BoostingParams
from ledgerline.operators.auc import auc


def test_folds_are_balanced_and_stable(spark, sf001):
    folds = jobs.fold_assignment(spark, sf001)
    n = folds.count()
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sorted(set(sizes)) <= [n // 5, -(-n // 5)] and sum(sizes) == n
    again = jobs.fold_assignment(spark, sf001).repartition(3)
    assert folds.join(again, ["SK_ID_CURR", "fold"]).count() == n


def test_stratified_folds_keep_class_balance(spark, sf001):
    folds = jobs.stratified_fold_assignment(spark, sf001)
    train = spark.read.parquet(f"{sf001}/application_train.parquet").select("SK_ID_CURR", "TARGET")
    per = folds.join(train, "SK_ID_CURR").groupBy("fold", "TARGET").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in per if r["TARGET"] == label]
        assert max(counts) - min(counts) <= 1
    totals = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(totals) - min(totals) <= 1


def test_fold_assignment_ignores_row_order(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    a = assign_folds(df, "k", buckets=16)
    b = assign_folds(df.orderBy(F.rand(3)).repartition(7), "k", buckets=16)
    assert a.join(b, ["k", "fold"]).count() == 1000


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up learner input: the label follows feature 'signal'; 'noise' is random."""
    rows = spark.range(0, 600).select(
        F.col("id").alias("SK_ID_CURR"),
        (F.rand(11) * 10).alias("signal"), F.rand(12).alias("noise"))
    rows = rows.withColumn("TARGET", F.when(F.col("signal") + F.rand(13) * 3 > 7, 1.0)
                           .otherwise(0.0))
    rows = rows.withColumn("TARGET", F.when(F.col("SK_ID_CURR") % 6 == 0, None)
                           .otherwise(F.col("TARGET")))
    return rows.select("SK_ID_CURR", "TARGET", "signal", "noise")


def test_cross_validation_properties(spark, planted):
    folds = assign_folds(planted.where("TARGET is not null"), "SK_ID_CURR")
    params = BoostingParams(max_depth=3, min_child_samples=5, colsample_bytree=1.0, patience=10)
    root = tempfile.mkdtemp(prefix="models-")
    cv = cross_validate(spark, planted, folds, ["signal", "noise"], params, root)
    oof = cv.out_of_fold
    labelled = planted.where("TARGET is not null").count()
    assert oof.count() == labelled == oof.select("SK_ID_CURR").distinct().count()
    bounds = oof.agg(F.min("PREDICTIONS"), F.max("PREDICTIONS")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    tests = cv.test_scores
    assert tests.count() == planted.where("TARGET is null").count()
    pooled = auc(oof, "PREDICTIONS", "TARGET")
    assert pooled > 0.8
    mllib = BinaryClassificationEvaluator(rawPredictionCol="PREDICTIONS", labelCol="TARGET",
                                          numBins=0).evaluate(
        oof.withColumn("TARGET", F.col("TARGET").cast("double")))
    assert pooled == pytest.approx(mllib, abs=1e-9)
    imp = cv.importance.orderBy(F.col("gain").desc()).collect()
    assert imp[0]["feature"] == "signal" and all(r["gain"] >= 0 for r in imp)
    curve = cv.curve.collect()
    assert {r["fold"] for r in curve} == set(range(5))
    for f, best in cv.best_rounds.items():
        last = max(r["round"] for r in curve if r["fold"] == f)
        assert last == best + params.patience


def test_column_of_categories_stays_categorical(spark):
    # Made-up codes: the label depends on the category alone, in no numeric order.
    rows = spark.range(0, 1600).select(
        F.col("id").alias("SK_ID_CURR"), (F.col("id") % 80).cast("int").alias("town"),
        (F.pmod(F.xxhash64(F.col("id") % 80), F.lit(2))).alias("TARGET"))
    learner = learner_rows(rows, ["town"], ["town"])
    binning = find_bins(learner, ["town"], ["town"])
    binned = binning.apply(learner).withColumn("fold", (F.col("SK_ID_CURR") / 800).cast("int"))
    params = BoostingParams(max_depth=1, min_child_samples=1, colsample_bytree=1.0, patience=1)
    nodes = fit_models(binned, binning, [params], [0, 1])
    scored = score(binned, nodes, {0: 1, 1: 1})
    assert scored.where("(scores[0] > 0.5) != (TARGET = 1) or (scores[1] > 0.5) != (TARGET = 1)").count() == 0
    held_out = held_out_scores(binned, binning, [params, params], [0, 1])
    assert held_out.count() == 3200 and held_out.where("(PREDICTIONS > 0.5) != (TARGET = 1)").count() == 0


def _split_copy(source: str, table: str, target: str, parts: int) -> list[str]:
    """Copy a table as ``parts`` parquet files in a folder ``<table>.parquet``."""
    tbl = pq.read_table(f"{source}/{table}.parquet")
    folder = os.path.join(target, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-tbl.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(tbl.slice(i * step, step), path)
        files.append(path)
    return files


def test_stream_restart_counts_each_row_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    files = _split_copy(sf001, "installments_payments", staging, 3)
    live = os.path.join(work, "installments_payments.parquet")
    os.makedirs(live)
    shutil.copy(files[0], live)
    shutil.copy(files[1], live)
    first = jobs.payment_totals_stream(spark, work)
    assert first.count() > 0
    shutil.copy(files[2], live)
    second = jobs.payment_totals_stream(spark, work)
    batch = spark.read.parquet(f"{sf001}/installments_payments.parquet").groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("payment_rows"))
    got = second.select("SK_ID_CURR", "payment_rows").toPandas()
    want = batch.toPandas()
    assert_same_rows(got, want, ["SK_ID_CURR", "payment_rows"])


def test_latest_snapshot_ignores_arrival_order(spark, sf001):
    import duckdb
    tbl = pq.read_table(f"{sf001}/pos_cash_balance.parquet").sort_by([("MONTHS_BALANCE", "descending")])
    work = tempfile.mkdtemp(prefix="stream-order-")
    folder = os.path.join(work, "pos_cash_balance.parquet")
    os.makedirs(folder)
    step = -(-tbl.num_rows // 4)
    for i in range(4):   # newest months arrive first, older ones later
        pq.write_table(tbl.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    got = jobs.pos_latest_status_stream(spark, work).toPandas()
    from ledgerline.sql import load_queries
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pos_cash_balance AS SELECT * FROM read_parquet('{sf001}/pos_cash_balance.parquet')")
    want = con.execute(load_queries()["pos_latest_status_stream"]).df()
    assert_same_rows(got, want, list(got.columns))


def test_rows_to_fit_on_are_bounded_before_they_are_joined(spark):
    rows = spark.range(3000).selectExpr("id as SK_ID_CURR", "array(1D) as features")
    folds = assign_folds(rows.where("SK_ID_CURR < 2000"), "SK_ID_CURR")
    assert rows_in_folds(rows, folds, 2000).count() == 2000
    assert 350 < rows_in_folds(rows, folds, 500).count() < 650


def test_labelled_rows_are_scored_by_the_model_without_their_fold(spark):
    rows = spark.range(120).selectExpr("id as SK_ID_CURR", "cast(id % 4 = 0 as double) as TARGET", "cast(id % 3 as int) as fold", "array(cast(id % 8 as double)) as features")
    binning = find_bins(rows, ["a"])
    binned = binning.apply(rows)
    nodes = fit_models(binned, binning, [BoostingParams(min_child_samples=2, patience=2)], [0, 1, 2]).cache()
    best = {0: 1, 1: 2, 2: 3}
    every = {r["SK_ID_CURR"]: r["scores"][r["fold"]] for r in score(binned, nodes, best).collect()}
    own = {r["SK_ID_CURR"]: r["scores"] for r in score_held_out(binned, nodes, best).collect()}
    assert len(own) == 120 and own == {k: [v] for k, v in every.items()}


def test_learner_rows_keep_other_columns_and_mark_missing_values(spark):
    rows = spark.sql("select 1L as SK_ID_CURR, 0 as TARGET, 3 as fold, explode(array(1.5D, null, double('nan'), double('inf'), double('-inf'))) as a")
    found = learner_rows(rows, ["a"], [], ["fold as own"]).collect()
    assert [r["own"] for r in found] == [3] * 5
    assert found[0]["features"] == [1.5] and all(r["features"][0] != r["features"][0] for r in found[1:])
