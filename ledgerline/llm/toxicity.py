"""Toxicity scores from two class-conditional Kneser-Ney word models.

One bigram model is counted on toxic documents, one on ordinary ones.  The
evidence in a passage is the difference of its two log-likelihoods divided by
its number of words, and a document is as toxic as its most toxic passage: a
few insults count as much in a long text as in a short one.  A word pair that a class has seldom or never shown
backs off to the pair's count over both classes together, then to how many
different words the class has shown before the second word, and that in turn
to the same count over both classes.  What a word or pair adds to the evidence
also grows with how often it was seen, so that a chance meeting of rare words
does not outweigh an insult.

Every word and pair keeps its counts, in a table that grows with the labelled
text.  Documents are scored in blocks, and each block is joined with the
counts of the words and pairs that occur in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerline.llm.tables import numbered, save

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.75
# A word or pair seen so many times counts half of its gain, and more the oftener it was seen.
STRENGTH = 5.0
CALIBRATION_ROWS = 20_000
# Words in a passage.
PASSAGE = 3
# Characters of text that are scored together.
BLOCK_CHARS = 8_000_000
# Stands before the first word of a text.
START = 1
# Occurrences of a pair, or of a word before another one; different words after a word; different words before it.
COUNTS = ["n0", "n1", "after0", "after1", "after", "before0", "before1", "before"]


class WordCodes(dict):
    """64-bit code of every word asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        return code

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Codes of START and the words of the text, and of each word with the one before it."""
        words = np.array([START, *map(self.__getitem__, WORD.findall((text or "").lower()))], dtype=np.int64)
        return words, words[:-1] * 0x1E3779B97F4A7C15 ^ words[1:]


@dataclass
class WordModel:
    """What scoring needs: the table of counts (``key`` and COUNTS), its sums, calibration."""

    counts: DataFrame
    # Of before0, before1 and before: the sum, and the number of words where it is not 0.
    sums: np.ndarray
    words: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def pair_gains(pair: np.ndarray, first: np.ndarray, second: np.ndarray, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Evidence of each second word after the first: log of toxic over ordinary probability, less for rare ones.

    The first three arguments have a row for each of COUNTS.
    """
    shared = (second[7] + 1.0) / (sums[2] + words[2] + 1.0)

    def seen(n: np.ndarray, total: np.ndarray, after: np.ndarray, rest: np.ndarray) -> np.ndarray:
        total = np.maximum(total, 0)
        left = np.where(total > 0, DISCOUNT * after / np.maximum(total, 1), 1.0)
        return np.maximum(n - DISCOUNT, 0.0) / np.maximum(total, 1) + left * rest

    words_alone, logs = [], []
    for k in (0, 1):
        left = DISCOUNT * words[k] / sums[k] if sums[k] else 1.0
        word = np.maximum(second[5 + k] - DISCOUNT, 0.0) / max(sums[k], 1.0) + left * shared
        words_alone.append(np.log(word))
        either = seen(pair[0] + pair[1], first[0] + first[1], first[4], word)
        logs.append(np.log(seen(pair[k], first[k], first[2 + k], either)))
    word, both, n = words_alone[1] - words_alone[0], logs[1] - logs[0], pair[0] + pair[1]
    return word * second[7] / (second[7] + STRENGTH) + (both - word) * n / (n + STRENGTH)


def without_own(pair: np.ndarray, word: np.ndarray, words: np.ndarray, pairs: np.ndarray, label: int) -> None:
    """Take a document's own words out of its counts, as if it had not been counted."""
    _, place, n = np.unique(pairs, return_inverse=True, return_counts=True)
    own = n[place]
    pair[label] -= own
    _, at = np.unique(words, return_inverse=True)
    first, second = at[:-1], at[1:]
    word[label] -= np.bincount(first, minlength=at.max() + 1)[at]
    for row, gone in ((label, pair[label] <= 0), (2, pair[0] + pair[1] <= 0)):
        # Each pair that only this document has shown counts once, however often it stands there.
        word[2 + row] -= np.rint(np.bincount(first, gone / own, at.max() + 1))[at]
        word[5 + row] -= np.rint(np.bincount(second, gone / own, at.max() + 1))[at]


def with_evidence(docs: DataFrame, model: WordModel, text: str, label: str | None = None) -> DataFrame:
    """Add ``evidence``: the mean gain per word in the PASSAGE words where it is highest, 0 for a text without words.

    With ``label``, the documents are those the model was counted on, and
    each is judged by the counts of all others.
    """
    own, names = numbered(docs)
    blocks = (own.agg(F.sum(F.length(names[text]))).first()[0] or 0) // BLOCK_CHARS + 1
    hashed = [c for c, kind in own.dtypes if "map<" not in kind]
    placed = own.withColumn("block", F.pmod(F.xxhash64(*hashed), F.lit(blocks))).repartition(blocks, "block")
    sums, words = model.sums, model.words
    schema = StructType([*own.schema.fields, StructField("evidence", DoubleType())])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, found = WordCodes(), {}
        for batch in batches:
            new: dict[int, list[np.ndarray]] = {}
            for block, value in zip(batch["block"].to_pylist(), batch[names[text]].to_pylist()):
                new.setdefault(block, []).extend(codes.read(value))
            for block, keys in new.items():
                found[block] = np.unique(np.concatenate([found.get(block, np.empty(0, np.int64)), *keys]))
        for block, keys in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys)], names=["block", "key"])

    def judge(rows: pa.Table, counts: pa.Table) -> pa.Table:
        keys = counts["key"].to_numpy()
        order = np.argsort(keys)
        # The last column is for keys without counts.
        keys, known = keys[order], np.zeros((len(COUNTS), len(keys) + 1))
        for i, name in enumerate(COUNTS):
            known[i, :-1] = counts[name].to_numpy()[order]

        def look_up(codes: np.ndarray) -> np.ndarray:
            at = np.searchsorted(keys, codes)
            return known[:, np.where(np.append(keys, 0)[at] == codes, at, len(keys))]

        codes, evidence = WordCodes(), []
        labels = rows[names[label]].to_pylist() if label else [None] * len(rows)
        for value, toxic in zip(rows[names[text]].to_pylist(), labels):
            single, pairs = codes.read(value)
            if not len(pairs):
                evidence.append(0.0)
                continue
            word, pair = look_up(single), look_up(pairs)
            if toxic is not None:
                without_own(pair, word, single, pairs, toxic)
            gains = pair_gains(pair, word[:, :-1], word[:, 1:], sums, words)
            length = min(PASSAGE, len(gains))
            run = np.cumsum(np.concatenate(([0.0], gains)))
            evidence.append(float((run[length:] - run[:-length]).max() / length))
        return rows.drop_columns(["block"]).append_column("evidence", pa.array(evidence, pa.float64()))

    counts = placed.mapInArrow(asked, "block long, key long").join(model.counts, "key")
    judged = placed.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(judge, schema)
    return judged.toDF(*docs.columns, "evidence")


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> WordModel:
    """Count both models over every row of ``labelled`` (``toxic`` 0 or 1, others ignored).

    Rows with a null text or label are ignored.  With rows of one class
    only, the other class has no counts and every score is that class's
    share.  The final scale is fitted on up to CALIBRATION_ROWS rows.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    rows = rows.where("text is not null and toxic in (0, 1)")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            label = np.array(batch["toxic"].to_pylist(), dtype=np.int64)
            read = [codes.read(t) for t in batch["text"].to_pylist()]
            for k in (0, 1):
                mine = [r for r, y in zip(read, label) if y == k and len(r[1])]
                if mine:
                    keys, at, n = np.unique(np.concatenate([p for _, p in mine]), return_index=True, return_counts=True)
                    first, second = (np.concatenate([w[part] for w, _ in mine])[at] for part in (slice(None, -1), slice(1, None)))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, first, second, n * (1 - k), n * k)],
                                                     names=["key", "first", "second", "n0", "n1"])

    pairs = save(rows.mapInArrow(count_pairs, "key long, first long, second long, n0 long, n1 long")
                 .groupBy("key", "first", "second").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "word-pairs")
    different = lambda name: [F.count_if(F.col("n0") > 0).alias(f"{name}0"), F.count_if(F.col("n1") > 0).alias(f"{name}1"), F.count("*").alias(name)]
    starts = pairs.groupBy(F.col("first").alias("key")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), *different("after"))
    ends = pairs.groupBy(F.col("second").alias("key")).agg(*different("before"))
    words = save(starts.join(ends, "key", "full").select("key", *[F.coalesce(c, F.lit(0)).cast(LongType()).alias(c) for c in COUNTS]), "words")
    alone = pairs.select("key", "n0", "n1", *[F.lit(0).cast(LongType()).alias(c) for c in COUNTS[2:]])
    before = COUNTS[5:]
    total = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in before], *[F.count_if(F.col(c) > 0) for c in before]).first()
    model = WordModel(words.unionByName(alone), np.array(total[:3], float), np.array(total[3:], float))

    share = min(1.0, 1.2 * CALIBRATION_ROWS / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).limit(CALIBRATION_ROWS)
    known = with_evidence(save(sample, "calibration"), model, "text", "toxic").select("evidence", "toxic").collect()
    model.slope, model.offset = logistic([r["evidence"] for r in known], [r["toxic"] for r in known])
    return model


def logistic(x: list[float], y: list[int]) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the points, with a weak pull to 0."""
    points = np.column_stack((np.array(x, float), np.ones(len(x))))
    weights, label = np.zeros(2), np.array(y, float)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (label - p) - 1e-3 * weights
        curve = (points * (p * (1 - p))[:, None]).T @ points + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row of ``docs``.

    A null text, or one without words, has no evidence and gets the score
    of a text on which both models agree.  Existing columns of those two
    names are replaced.
    """
    kept = docs.drop("score", "predicted")
    judged = with_evidence(kept, model, text)
    columns = judged.columns[:-1]
    judged = judged.toDF(*columns, "_evidence")
    score = 1.0 / (1.0 + F.exp(-(F.col("_evidence") * model.slope + model.offset)))
    return judged.select(*columns, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
