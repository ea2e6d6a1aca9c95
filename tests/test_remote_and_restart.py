"""Folder tags of remote paths, half-written stream batches, scores nobody has."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.session import source_tag
from ledgerline.sources.tables import read_table
from ledgerline.streaming.incremental import current_state


def test_remote_folder_has_one_tag_from_anywhere(tmp_path, monkeypatch):
    here = source_tag("s3a://bucket/credit")
    monkeypatch.chdir(tmp_path)
    assert source_tag("s3a://bucket/credit/") == here != source_tag("s3a://other/credit")


def test_half_written_attempt_is_ignored(spark, tmp_path):
    updates = str(tmp_path / "updates")
    rows = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    rows.write.parquet(f"{updates}/batch=0/attempt=b")
    # A crash left part of the first attempt behind: rows, but no end marker.
    rows.limit(3).write.parquet(f"{updates}/batch=0/attempt=a")
    os.remove(f"{updates}/batch=0/attempt=a/_SUCCESS")
    assert current_state(spark, updates, "k", ["v"]).count() == 10


def test_score_without_values_keeps_its_row(spark, sf001, tmp_path):
    train = read_table(spark, sf001, "application_train").withColumn("EXT_SOURCE_2", F.lit(None).cast("double"))
    train.write.parquet(str(tmp_path / "application_train.parquet"))
    rows = {r.score_column: r for r in jobs.external_score_auc(spark, str(tmp_path)).collect()}
    assert len(rows) == 3 and rows["EXT_SOURCE_1"].auc > 0
    assert (rows["EXT_SOURCE_2"]["rows"], rows["EXT_SOURCE_2"].positives, rows["EXT_SOURCE_2"].auc) == (0, 0, None)
