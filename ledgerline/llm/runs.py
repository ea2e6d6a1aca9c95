"""Periodic runs of words: stretches that repeat one phrase over and over.

The words of many documents are compressed together by a pair grammar: the
most frequent pair of neighbouring symbols becomes a new symbol, again and
again.  Pairs that do not overlap a more frequent one are replaced in the same
pass.  What is left of a document without repeated pairs is joined two by two.
Every run crosses the boundary inside the smallest symbol that holds it, so
each symbol is searched once, however often it occurs, for the runs across its
boundary.  These are then moved to all its places, and of intervals with one
period only the widest remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# A run has at least so many words.
SHORTEST = 12
# Words compressed by one grammar; a longer document has one of its own.
GRAMMAR_WORDS = 400_000
# Comparisons made at once.
STRIDE = 1 << 21
PRIME = 2**31 - 1
BASES = np.array([[1_023_456_789], [1_876_543_211]])


def symbols(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """The grammar of ``words`` (numbers from 0): ``symbol, start, middle, stop`` of each place of each symbol.

    ``doc`` is the document of every word.  Symbols shorter than SHORTEST
    are left out, as they hold no run.
    """
    symbol, start, stop = words.copy(), np.arange(len(words)), np.arange(1, len(words) + 1)
    count = int(words.max(initial=0)) + 1
    found = []

    def join(at: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Replace the pairs at ``at``; returns where the new symbols are."""
        nonlocal symbol, start, stop
        wide = stop[at + 1] - start[at] >= SHORTEST
        found.append((names[wide], start[at[wide]], stop[at[wide]], stop[at[wide] + 1]))
        symbol[at], stop[at] = names, stop[at + 1]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, start, stop = symbol[keep], start[keep], stop[keep]
        return np.cumsum(keep)[at] - 1

    open_ = np.ones(max(len(words) - 1, 0), bool)
    while True:
        # A pair seen once stays single until one of its symbols changes.
        at = np.flatnonzero(open_ & (doc[start[1:]] == doc[start[:-1]]))
        pairs, which, often = np.unique(symbol[at] * count + symbol[at + 1], return_inverse=True, return_counts=True)
        at, which = at[often[which] > 1], which[often[which] > 1]
        if not len(at):
            break
        order = np.empty(len(pairs), np.int64)
        order[np.argsort(often, kind="stable")] = np.arange(1, len(pairs) + 1)
        rank = np.zeros(len(symbol) + 1, np.int64)
        rank[at + 1] = order[which]
        # Neighbours of equal rank are one symbol repeated, of which every other pair is taken.
        first = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1])))
        tops = rank[first]
        top = (tops > np.append(0, tops[:-1])) & (tops > np.append(tops[1:], 0))
        sizes = np.diff(np.append(first, len(rank)))
        place = np.arange(len(rank)) - np.repeat(first, sizes)
        chosen = (np.repeat(top, sizes) & (place % 2 == 0))[at + 1]
        left = np.zeros(len(symbol), bool)
        left[at[~chosen]] = True
        keep = np.ones(len(symbol), bool)
        keep[at[chosen] + 1] = False
        fresh = join(at[chosen], count + which[chosen])
        count += len(pairs)
        open_ = left[keep]
        open_[fresh] = True
        open_[np.maximum(fresh - 1, 0)] = True
        open_ = open_[:-1]
    while True:
        own = doc[start]
        first = np.searchsorted(own, own)
        at = np.flatnonzero(((np.arange(len(own)) - first) % 2 == 0)[:-1] & (own[1:] == own[:-1]))
        if not len(at):
            break
        join(at, count + np.arange(len(at)))
        count += len(at)
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 4


class Matcher:
    """Length of the common continuation of two places, by hashes modulo a prime with two bases."""

    def __init__(self, words: np.ndarray):
        self.powers = np.ones((2, 1), np.int64)
        factor = BASES
        while self.powers.shape[1] <= len(words):
            self.powers = np.concatenate((self.powers, self.powers * factor % PRIME), axis=1)
            factor = factor * factor % PRIME
        terms = (words + 1) * self.powers[:, :len(words)] % PRIME
        self.sums = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(terms, axis=1) % PRIME), axis=1)

    def common(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Words, at most ``most``, in which ``at`` and ``at + shift`` agree, onwards (``step`` 1) or backwards (-1)."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            start = at if step > 0 else at - middle
            here = (self.sums[:, start + middle] - self.sums[:, start]) % PRIME * self.powers[:, shift] % PRIME
            there = (self.sums[:, start + shift + middle] - self.sums[:, start + shift]) % PRIME
            same = (here == there).all(axis=0)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def crossing_runs(words: np.ndarray, start: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``number, first, end, period`` of the runs across the middle of each interval.

    A run has a whole period before the middle or after it.  Beside that
    period it agrees with itself in three words at least, which are compared
    first for every possible period.
    """
    matcher = Matcher(words)
    long = np.concatenate((words, np.zeros(3, np.int64))).astype(np.uint64)
    threes = long[:-3] * np.uint64(0x9E3779B97F4A7C15) ^ long[1:-2] * np.uint64(0xC2B2AE3D27D4EB4F) ^ long[2:-1] * np.uint64(0x165667B19E3779F9)
    for before in (True, False):
        periods = np.minimum((stop - start) // 2, middle - start if before else stop - middle)
        ends = np.cumsum(periods)
        for begin in range(0, int(ends[-1]) if len(ends) else 0, STRIDE):
            entry = np.arange(begin, min(begin + STRIDE, ends[-1]))
            lowest, highest = np.searchsorted(ends, (entry[0], entry[-1]), "right")
            own = ends[lowest:highest + 1]
            number = np.repeat(np.arange(lowest, highest + 1), np.diff(np.append(begin, np.minimum(own, entry[-1] + 1))))
            period = entry - (ends - periods)[number] + 1
            at = middle[number] - period * before
            onwards = (threes[at] == threes[np.minimum(at + period, len(threes) - 1)]) & (at + period + 3 <= stop[number])
            backwards = (threes[at - 3] == threes[at + period - 3]) & (at - 3 >= start[number])
            hit = np.flatnonzero(onwards | backwards)
            number, period, at = number[hit], period[hit], at[hit]
            end = at + period + matcher.common(at, period, stop[number] - at - period, 1)
            first = at - matcher.common(at, period, at - start[number], -1)
            good = end - first >= np.maximum(2 * period, SHORTEST)
            yield number[good], first[good], end[good], period[good]


def widest(first: np.ndarray, end: np.ndarray, period: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Indices of the intervals not inside another of their group and period; of equal intervals, the smallest period."""
    order = np.lexsort((-end, first, period, group))
    f, e, p, g = (c[order] for c in (first, end, period, group))
    kind = np.cumsum(np.concatenate(([False], (p[1:] != p[:-1]) | (g[1:] != g[:-1]))))
    reach = kind * (int(end.max(initial=0)) + 1) + e
    order = order[np.concatenate(([True], reach[1:] > np.maximum.accumulate(reach)[:-1]))[:len(order)]]
    order = order[np.lexsort((period[order], end[order], first[order], group[order]))]
    f, e, g = first[order], end[order], group[order]
    return order[np.concatenate(([True], (f[1:] != f[:-1]) | (e[1:] != e[:-1]) | (g[1:] != g[:-1])))[:len(order)]]


def find_runs(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, end, period`` of every run in ``words``, ordered by place and then period; ``doc`` ascends."""
    symbol, start, middle, stop = symbols(words, doc)
    order = np.argsort(symbol, kind="stable")
    symbol, start, middle, stop = (c[order] for c in (symbol, start, middle, stop))
    one = np.flatnonzero(np.concatenate(([True], symbol[1:] != symbol[:-1]))[:len(symbol)])
    places = np.diff(np.append(one, len(symbol)))
    parts = list(crossing_runs(words, start[one], middle[one], stop[one]))
    if not parts:
        return (np.empty(0, np.int64),) * 3
    number, first, end, period = (np.concatenate(c) for c in zip(*parts))
    own = widest(first, end, period, number)
    number, first, end, period = (c[own] for c in (number, first, end, period))
    # Every run of a symbol stands wherever the symbol does.
    times = places[number]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    moved = start[np.repeat(one[number], times) + nth] - np.repeat(start[one[number]], times)
    first, end, period = np.repeat(first, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)
    own = widest(first, end, period, doc[first])
    first, end, period = first[own], end[own], period[own]
    order = np.lexsort((period, first))
    return first[order], end[order], period[order]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are separated by ASCII white space.  A run is a stretch of at least
    SHORTEST words and two periods that no neighbouring word continues;
    ``runs`` lists ``start`` (word number), ``length`` and smallest
    ``period`` of each, by place.  ``collapsed`` has the words outside runs
    and the first period of each run, joined by blanks.  A null text has no
    words.  Rows with equal ids are documents of their own.
    """
    run = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField("n_words", LongType()),
                         StructField("runs", ArrayType(run)), StructField("collapsed", StringType())])
    run_type = pa.struct([(n, pa.int64()) for n in run.names])

    def solve(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], np.int64)
        sizes = np.array([len(t) for t in texts])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        first, end, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, first + period, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change)[:-1] == 0
        cuts = np.searchsorted(first, offsets)
        owner = np.searchsorted(offsets, first, "right") - 1
        runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(c) for c in (first - offsets[owner], end - first, period)], fields=list(run_type)))
        left = [b" ".join(t if a == b else [w for w, k in zip(t, kept[o:]) if k]).decode()
                for t, o, a, b in zip(texts, offsets, cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([ids, pa.array(sizes), runs, pa.array(left, pa.string())], names=schema.names)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size, group = 0, 0, []
            for i, value in enumerate(batch["text"]):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                if group and size + len(words) > GRAMMAR_WORDS:
                    yield solve(batch["doc_id"].slice(begin, i - begin), group)
                    begin, size, group = i, 0, []
                group.append(words)
                size += len(words)
            if group:
                yield solve(batch["doc_id"].slice(begin), group)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(collapse, schema)
