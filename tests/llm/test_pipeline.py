"""The corpus pipeline end to end on a small folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.tables import read, save


def test_pipeline_keeps_columns_and_fills_shards(spark, sf001):
    docs = read(spark, sf001, "documents")
    result = corpus_pipeline.run(spark, os.path.join(sf001, ""))
    assert result.columns == [*docs.columns, "size", "shard"]
    ids = {r.doc_id for r in result.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < docs.count()
    assert {r.shard for r in result.select("shard").distinct().collect()} == set(range(8))


def test_stages_keep_every_column(spark, sf001):
    docs = read(spark, sf001, "documents").limit(300)
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "web", 0), (-3, " \n", None, None, 2)], docs.schema)
    docs = docs.unionByName(odd).unionByName(odd)
    added = ["score", "lang_pred", "n_hit", "mix_shard", "id", "hash", "a.b", "tag", "block"]
    wide = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in added])
    for rows in (wide, wide.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = save(stage(spark, rows, sf001), "stage")
            assert rows.columns == wide.columns
            assert rows.where(" or ".join(f"`{c}` != concat('{c} ', doc_id)" for c in added)).count() == 0
