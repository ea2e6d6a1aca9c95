"""Finding benchmark passages in training documents.

An item's text is cut into windows of consecutive words, and a document is
contaminated where it contains one of them word for word.  The search is a
prefix-filtered set join: a document that contains a window contains each of
its words, so it is enough to look up the word that is rarest in the corpus
(for exact containment the necessary prefix is one word long).  Where that
word is found, its offset in the window gives the only place the window can
start, which must leave room for the whole window inside the document.  What
remains is verified word by word.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import broadcast_if_small, save, text_tag

WINDOW_WORDS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words consist of digits, letters and everything beyond ASCII.  The other ASCII
# characters are listed one by one, which Java matches much faster than ranges.
SEPARATORS = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
WORD = f"[^{SEPARATORS}]+"


def words(text: str = "text") -> Column:
    """The words of a text with A-Z in lower case; none for a null text."""
    # lower() is the faster way, but changes letters beyond ASCII too.
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    found = F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def word_count(text: str = "text") -> Column:
    """``size(words(text))`` without building the words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows of all items: ``passage`` (array of words) and ``item_ids``.

    An item with fewer words than a window, but at least one, is a window itself.
    """
    texts = items.select(F.col(item_id).cast("string").alias("item_id"), F.explode(F.array(words(text))).alias("w"))
    return (texts.where("size(w) > 0")
            .select("item_id", F.explode(F.expr(
                f"transform(sequence(1, greatest(size(w) - {window - 1}, 1)), i -> slice(w, i, {window}))")).alias("passage"))
            .groupBy("passage").agg(F.collect_set("item_id").alias("item_ids")))


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that contain item windows: ``doc_id, tag, hits``.

    ``hits`` is an array of ``(start, length, item_ids)``, one for each
    occurrence of a window, counted in words from 0.  ``tag`` is the hash of
    the text: ids may repeat or be null, and equal rows have one result.
    """
    windows = save(item_windows(items, item_id, item_text, window), "benchmark-windows")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_tag(text).alias("tag"), words(text).alias("w"))
    vocabulary = save(windows.select(F.explode("passage").alias("word")).distinct(), "benchmark-words")
    counts = (rows.select(F.explode("w").alias("word")).join(broadcast_if_small(vocabulary), "word")
              .groupBy("word").agg(F.count("*").alias("n")))
    rarest = (windows.select("passage", "item_ids", F.posexplode("passage").alias("offset", "word"))
              .join(counts, "word").groupBy("passage")
              .agg(F.first("item_ids").alias("item_ids"), F.count("*").alias("known"), F.min(F.struct("n", "word", "offset")).alias("rare"))
              .where(F.col("known") == F.size("passage"))
              .select(F.col("rare.word").alias("word"), F.col("rare.offset").alias("offset"), "passage", "item_ids"))
    prefixes = broadcast_if_small(save(rarest, "benchmark-prefixes"))
    start = F.col("at") - F.col("offset")
    candidates = (rows.select("doc_id", "tag", F.size("w").alias("length"), F.posexplode("w").alias("at", "word"))
                  .join(prefixes, "word").where((start >= 0) & (start + F.size("passage") <= F.col("length")))
                  .groupBy("doc_id", "tag").agg(F.collect_set(F.struct(start.alias("start"), "passage", "item_ids")).alias("found")))
    candidates = save(candidates.withColumnRenamed("doc_id", "id").withColumnRenamed("tag", "hash"), "benchmark-candidates")
    # The one-element explode splits each text once, not once for every candidate.
    texts = (docs.select(F.col(doc_id).alias("doc_id"), text_tag(text).alias("tag"), F.col(text).alias("text"))
             .join(candidates, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("hash")))
             .select("doc_id", "tag", "found", F.explode(F.array(words("text"))).alias("w")))
    hits = F.expr("""transform(filter(found, c -> slice(w, c.start + 1, size(c.passage)) = c.passage),
        c -> named_struct('start', c.start, 'length', size(c.passage), 'item_ids', c.item_ids))""")
    return texts.select("doc_id", "tag", hits.alias("hits")).where("size(hits) > 0").dropDuplicates(["doc_id", "tag"])


def mark_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Add ``n_hit`` and ``hit_items`` to every row of ``docs``.

    ``n_hit`` is the number of words inside any occurrence of an item
    window, ``hit_items`` the sorted ids (as text) of the items these come
    from; null ids are left out.  Null and empty texts have no hits, and
    without items no document has any.  ``options`` are those of
    ``find_passages``.
    """
    found = find_passages(docs, items, doc_id, text, **options).select(
        F.col("doc_id").alias("id"), F.col("tag").alias("hash"),
        F.expr("size(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.length - 1)))))").alias("n_hit"),
        F.expr("array_sort(array_distinct(flatten(hits.item_ids)))").alias("hit_items"))
    found = save(found, "benchmark-hits")
    keyed = docs.select(F.struct("*").alias("d"), text_tag(text).alias("tag"))
    joined = keyed.join(found, F.col(f"d.`{doc_id}`").eqNullSafe(F.col("id")) & (F.col("tag") == F.col("hash")), "left")
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns if c not in ("n_hit", "hit_items")],
                         F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"))
