"""From raw documents to training shards.

Five stages run one after another, each on what its predecessor kept:
documents in no known language go, near-duplicates go, documents with
benchmark passages go, the sources are mixed to their target weights, and
the mix is packed into shards of equal bytes.  Every stage's result is
written as Parquet and read back, so a lost executor never costs more than
the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, mixing, sharding, simhash
from ledgerline.llm.tables import read, save

# Ordinary text of a known language scores above 0.35, letters without one far below.
LEAST_LANGUAGE_SCORE = 0.25


# Columns that stages work on.
USED = ("doc_id", "text", "lang", "source")


def keeping_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` for the rows that ``work`` returns.

    While it works, all columns but USED have neutral names, so none meets a
    column that an operator adds.
    """
    names = [c if c in USED else f"in_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or unlike every language in the ``lang`` column."""
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return keeping_columns(docs, lambda own: language.identify_language(own, language.language_profiles(own)).where(known))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return keeping_columns(docs, simhash.keep_one_per_group)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    items = read(spark, folder, "benchmark")
    return keeping_columns(docs, lambda own: decontamination.mark_contaminated(own, items).where(F.col("n_hit") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target sizes."""
    return keeping_columns(docs, mixing.mix)


def pack_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the ``size`` and ``shard`` of every document."""
    return sharding.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", pack_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
