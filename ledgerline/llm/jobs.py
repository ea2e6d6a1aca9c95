"""The text operators applied to the tables of one folder.

Every function takes the session and a folder holding ``documents``,
``benchmark``, ``labels`` and ``embeddings`` as Parquet, and covers whole
tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language, mixing, neighbours, packing, passages, secrets, sentences, sharding, simhash, toxicity
from ledgerline.llm.tables import held_out, read, save


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    Profiles are learned from four fifths of the documents; ``held_out``
    marks the rest, on which accuracy can be measured.
    """
    docs = read(spark, folder, "documents").withColumn("held_out", held_out())
    profiles = language.language_profiles(docs.where(~F.col("held_out")))
    return (language.identify_language(docs.select("doc_id", "held_out", "text"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document.

    The models are counted on all labelled documents outside the held-out
    fifth.  A document labelled more than once counts once per label.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out().alias("held_out"))
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where("toxic is not null")
    model = toxicity.fit(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal bytes.

    ``text_crc32`` lets a reader check that a shard file holds the text it
    should.  ``grown_shard``, where a document would go with one more shard,
    is null: packing by bytes keeps no document in place.
    """
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.pack_documents(docs, shards).drop("text")
    placed = save(placed, "shards")
    return sharding.number_slots(placed, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix takes from every document, repeats counted."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count().alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    docs = save(docs.withColumn("block", mixing.block_of("key", seed=7)), "mixture")
    blocks = save(mixing.draw_blocks(docs, seed=7), "mixture-blocks")
    same = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block"))
    return docs.alias("d").join(blocks.alias("b"), same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    docs = read(spark, folder, "documents")
    marked = decontamination.mark_contaminated(docs, read(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", decontamination.word_count().alias("n_words"), "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    groups = save(simhash.near_duplicate_groups(read(spark, folder, "documents")), "near-duplicates")
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without runs of sentences that stood in an earlier place."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return sentences.remove_repeated_runs(docs).select("doc_id", "n_sentences", "n_removed", "n_spans", "text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components are scaled by 256 and rounded down, so scores are exact
    integers.  Vectors with a missing or non-finite component take no part.
    """
    scaled = F.expr("""if(forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')),
        transform(embedding, x -> cast(floor(256 * cast(x as double)) as long)), null)""")
    vectors = read(spark, folder, "embeddings").select("vec_id", scaled.alias("vector"))
    return neighbours.top_products(vectors, F.col("vec_id") % 50 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, found by patterns and by learned formats."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, secrets.learn_formats(docs)).drop("text")
    listed = lambda spans: f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    place = "struct(s.start as start, array_position(array('assign', 'access', 'hex'), s.kind) as number, s.kind as kind, s.end as end)"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(pattern_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(F.expr(listed("pattern_spans")), 256).alias("base_sha256"),
        F.expr(listed(f"array_sort(transform(concat(pattern_spans, format_spans), s -> {place}))")).alias("spans"))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document keeps once passages of earlier documents are cut out."""
    cut = passages.remove_repeated_passages(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens.

    ``tokenizer`` is the path of a tokenizer file; by default it is the
    lower-case word tokenizer in the folder TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        specification = f.read()
    packed = packing.pack_sequences(read(spark, folder, "documents"), specification)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
