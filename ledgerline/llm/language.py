"""Language identification by rank-order n-gram profiles.

A language is described by the ranking of its most frequent letter n-grams.
A document gets the language whose ranking is nearest to its own by the
out-of-place distance: the sum over the document's n-grams of how far each
one's rank lies from its rank in the language profile, with the profile
length for an n-gram the language does not have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
PROFILE_LENGTH = 300


BLANK = 1

# A ten-bit code for every character: BLANK for those that are no letter.  Letters
# of the Latin alphabets have distinct codes; those of larger scripts share some,
# and letters beyond U+FFFF have one code together.  The last entry stands for
# all characters from U+40000 on, where there are no letters.
LETTER_CODES = np.array([(2 + c % 1021 if c < 2**16 else 2) if chr(c).isalpha() else BLANK for c in range(2**18)] + [BLANK], np.uint16)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter n-grams of length 1 to 3 with their counts, ascending by code.

    Letters are lower-cased; every run of other characters becomes one
    blank, which takes part in the n-grams of two and three characters.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    chars = np.full(len(points) + 2, BLANK, np.uint32)
    chars[1:-1] = LETTER_CODES[np.minimum(points, 2**18)]
    blank = chars == BLANK
    if blank.all():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    chars = chars[1:][~(blank[1:] & blank[:-1])]
    chars = np.insert(chars, 0, BLANK) if chars[0] != BLANK else chars
    pairs = (chars[:-1] << 10) | chars[1:]
    triples = (pairs[:-1] << 10) | chars[2:]
    grams = np.concatenate((chars[chars != BLANK], pairs, triples))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(first, append=len(grams))


def ranking(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                      order: str = "doc_id", sample_per_language: int = 1000,
                      length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """N-gram ranking of each language in ``labelled``.

    Profiles settle after some hundred documents, so each is fitted on at
    most ``sample_per_language`` rows, chosen by a hash of ``order``.  Rows
    without a text or a language are ignored.  Languages must be few: their
    profiles are sent to every task.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                           F.xxhash64(F.col(order).cast("string"), F.lit("profile")).alias("draw"))
    rows = rows.where("text is not null and lang is not null")
    first = Window.partitionBy("lang").orderBy("draw", "text")
    # Twice the wanted share of the hash range: all other texts stay out of the shuffle.
    share = rows.groupBy("lang").agg(F.count("*").alias("n"))
    near = F.lit(2.0**65 * sample_per_language) / F.col("n") - 2.0**63
    # The counts are one row a language, and broadcast so that no text moves to be counted.
    sample = (rows.join(F.broadcast(share), "lang").where(F.col("draw") <= near)
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample_per_language))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, counts = ngrams(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])

    total = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranks = total.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in ranks.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {name: np.array(grams, dtype=np.uint32) for name, grams in profiles.items()}


def nearest_language(text: str | None, names: list[str], known: np.ndarray, ranks: np.ndarray,
                     length: int) -> tuple[str, float]:
    """Language and score of one text.

    ``known`` holds all profile n-grams in order, ``ranks`` a row per
    language with each one's rank there and ``length`` where it is missing.
    """
    own = ranking(*ngrams(text or ""), length)
    if not len(own) or not names:
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    theirs = np.where(known[at] == own, ranks[:, at], length)
    away = np.where(theirs == length, length, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
    best = int(np.argmin(away))
    return names[best], float(1.0 - away[best] / (length * len(own)))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                      length: int = PROFILE_LENGTH) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    ``score`` runs from 0 (no n-gram in common with the nearest profile) to
    1 (the same ranking).  A null text, or one without letters, gets
    ``und`` and 0.  Equal distances go to the first language by name.
    Existing columns of those two names are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.uint32)
    ranks = np.full((len(names), len(known)), length, dtype=np.int64)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_language(t, names, known, ranks, length) for t in batch[text].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, schema)
