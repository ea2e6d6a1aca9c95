"""Removal of repeated runs of sentences.

Every run of RUN consecutive sentences is hashed and the runs of all
documents are joined.  Where a run occurs more than once, its first
occurrence (smallest document id, then place in the text) stays and the
sentences under every other one are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import numbered, save, text_tag

RUN = 3
# A sentence starts after a line break, or after a full stop, question or
# exclamation mark and a blank.  Splitting there loses no character.
SENTENCE_START = r"(?<=[.!?]\s|\n)(?=\S)"


def repeated_runs(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``id, hash, starts``: where each document (``doc_id, tag, text``) has a run that stood earlier."""
    split = docs.where("text is not null and trim(text) != ''").select(
        "doc_id", "tag", F.explode(F.array(F.split("text", SENTENCE_START))).alias("s"))
    hashed = F.expr(f"""transform(sequence(1, greatest(size(s) - {run - 1}, 1)), i ->
        xxhash64(transform(slice(s, i, {run}), x -> rtrim(' \\n\\r\\t', x))))""")
    runs = save(split.select("doc_id", "tag", F.posexplode(hashed).alias("at", "run")), "sentence-runs")
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "tag", "at")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("run", "first")
    # Joined to a saved table, the rows of a run that stands everywhere are split over several tasks.
    first = save(first, "first-runs")
    return (runs.join(first, "run").where(place != F.col("first"))
            .groupBy(F.col("doc_id").alias("id"), F.col("tag").alias("hash")).agg(F.collect_set("at").alias("starts")))


def remove_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run: int = RUN) -> DataFrame:
    """``docs`` without repeated runs, with ``n_sentences``, ``n_removed`` and ``n_spans`` added.

    ``n_spans`` counts stretches of removed sentences.  A text of fewer
    sentences than a run is one run.  Runs of short sentences count like all
    others.  Null and blank texts stay as they are and have no sentences.
    Rows with equal id and text count as one document and are treated alike.
    """
    own, names = numbered(docs)
    keyed = own.select("*", F.col(names[doc_id]).alias("doc_id"), F.col(names[text]).alias("text"), text_tag(names[text]).alias("tag"))
    marks = save(repeated_runs(keyed.select("doc_id", "tag", "text"), run), "repeated-runs")
    joined = keyed.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("hash")), "left")
    sentences = F.when(F.trim("text") != "", F.split("text", SENTENCE_START)).otherwise(F.array().cast("array<string>"))
    covered = F.expr(f"""array_sort(array_distinct(flatten(transform(coalesce(starts, cast(array() as array<int>)),
        a -> sequence(a + 1, least(a + {run}, size(s)))))))""")
    # The one-element explodes keep each list from being rebuilt wherever it is used.
    parts = (joined.select(*names.values(), "text", "starts", F.explode(F.array(F.coalesce(sentences, F.array().cast("array<string>")))).alias("s"))
             .select(*names.values(), "text", "s", F.explode(F.array(covered)).alias("gone")))
    kept = F.expr("array_join(transform(array_except(sequence(1, size(s)), gone), i -> s[i - 1]), '')")
    return parts.select(
        *[F.when(F.size("gone") > 0, kept).otherwise(F.col("text")).alias(c) if c == text else F.col(names[c]).alias(c)
          for c in docs.columns if c not in ("n_sentences", "n_removed", "n_spans")],
        F.size("s").cast("long").alias("n_sentences"), F.size("gone").cast("long").alias("n_removed"),
        F.expr("size(filter(gone, (g, i) -> i = 0 or g > gone[i - 1] + 1))").cast("long").alias("n_spans"))
