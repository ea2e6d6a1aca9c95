"""Finding credentials by fixed patterns and by learned formats.

Three patterns find assignments to names such as ``password``, access key
ids and long hexadecimal strings.  What they find also teaches formats: the
strings of each kind are read into a prefix tree of character classes, and
states whose continuations do not differ by more than chance are merged
(grammar inference with a Hoeffding test) into a probabilistic automaton.
Every other string that could be a credential is then scored by how much
likelier its format makes it than a string of random characters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# In these two a match that is long enough is always a whole run of its characters.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
# Strings that could be credentials: long, without blanks, with a digit and a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
TRAINING_STRINGS = 2_000
CONFIDENCE = 0.05
# A candidate must be this much likelier, in nats per character, than random characters.
MIN_GAIN = 0.25

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns as (kind, start, end), in code points."""
    found = []
    if NAMES.search(text):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_value(text: str, span: Span) -> str:
    """The credential itself, without the name it is assigned to."""
    found = text[span[1]:span[2]]
    return ASSIGN.match(found)[2] if span[0] == "assign" else found


def classes(value: str) -> str:
    """Character classes: hexadecimal and other lower and upper case letters, digits, punctuation."""
    return "".join("9" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else
                   "A" if c in "ABCDEF" else "Z" if c.isupper() else "-" for c in value)


# How many characters each class has; random strings draw from all 67 alike.
CLASS_SIZE = {"9": 10, "a": 6, "z": 20, "A": 6, "Z": 20, "-": 5}


class Automaton:
    """Probabilistic automaton learned from strings by merging prefix-tree states."""

    def __init__(self, strings: list[str]):
        self.ends: dict[int, int] = defaultdict(int)
        self.counts: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        self.next: dict[int, dict[str, int]] = defaultdict(dict)
        states = 1
        for value in strings:
            state = 0
            for symbol in classes(value):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol], states = states, states + 1
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._merge()
        self.ends, self.next = dict(self.ends), {s: dict(n) for s, n in self.next.items()}
        self.counts = {s: dict(c) for s, c in self.counts.items()}

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(self.counts[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether both states, and all that follow them, continue alike as far as their counts can tell."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            m, n = self._total(a), self._total(b)
            if not m or not n:
                continue
            bound = sqrt(0.5 * log(2 / CONFIDENCE)) * (1 / sqrt(m) + 1 / sqrt(n))
            if abs(self.ends[a] / m - self.ends[b] / n) > bound:
                return False
            for symbol in {*self.counts[a], *self.counts[b]}:
                if abs(self.counts[a].get(symbol, 0) / m - self.counts[b].get(symbol, 0) / n) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree under ``state`` to the states that ``into`` leads to."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends.pop(b, 0)
            for symbol, n in self.counts.pop(b, {}).items():
                self.counts[a][symbol] += n
            for symbol, child in self.next.pop(b, {}).items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge(self) -> None:
        kept, open_states = [0], [(0, s) for s in sorted(self.next[0])]
        while open_states:
            parent, symbol = open_states.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)
            # A fold may have given any kept state new followers.
            waiting = {*open_states}
            open_states += [(k, s) for k in kept for s in sorted(self.next[k])
                            if self.next[k][s] not in kept and (k, s) not in waiting]

    def gain(self, value: str) -> float:
        """Log-likelihood per character above that of random characters; unseen steps count a little."""
        state, total = 0, 0.0
        for symbol in classes(value):
            seen = self.counts.get(state, {})
            chance = (seen.get(symbol, 0) + 0.01) / (sum(seen.values()) + self.ends.get(state, 0) + 0.07)
            total += log(chance / CLASS_SIZE[symbol] * 67)
            state = self.next.get(state, {}).get(symbol, -1)
        return total / max(len(value), 1)


def learn_formats(docs: DataFrame, text: str = "text", sample: int = TRAINING_STRINGS) -> dict[str, Automaton]:
    """One automaton for each kind of credential that the patterns find in ``docs``.

    Each learns from up to ``sample`` different strings, chosen by hash.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s[0], secret_value(t, s)) for t in batch[0].to_pylist() if t for s in pattern_spans(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["kind", "value"])

    found = docs.select(text).mapInArrow(label, "kind string, value string").where("length(value) <= 200").distinct().persist()
    try:
        values = {k: [r["value"] for r in found.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(sample).collect()]
                  for k in KINDS}
    finally:
        found.unpersist()
    return {k: Automaton(v) for k, v in values.items() if v}


def scan_secrets(docs: DataFrame, formats: dict[str, Automaton], text: str = "text", min_gain: float = MIN_GAIN) -> DataFrame:
    """Add ``pattern_spans`` and ``format_spans`` to every row of ``docs``.

    Both are arrays of (kind, start, end) by start, in code points with the
    end exclusive.  ``format_spans`` holds strings outside all pattern spans
    whose likeliest format reaches ``min_gain``.  Null and empty texts have
    no spans.
    """
    kept = docs.drop("pattern_spans", "format_spans")
    item = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([*kept.schema.fields, *[StructField(n, ArrayType(item)) for n in ("pattern_spans", "format_spans")]])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def more(value: str, known: list[Span]) -> Iterator[Span]:
        for m in CANDIDATE.finditer(value):
            if formats and not any(s[1] < m.end() and m.start() < s[2] for s in known):
                gain, kind = max((a.gain(m[0]), k) for k, a in formats.items())
                if gain >= min_gain:
                    yield kind, m.start(), m.end()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch[text].to_pylist()]
            fixed = [pattern_spans(t) for t in texts]
            learned = [list(more(t, f)) for t, f in zip(texts, fixed)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in side], arrow)
                                   for side in (fixed, learned)]],
                names=[*batch.schema.names, "pattern_spans", "format_spans"])

    return kept.mapInArrow(scan, schema)
