"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by trying each period."""
    found = {}
    for q in range(len(words) // 2, 0, -1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(runs.SHORTEST, 2 * q):
                found[i, j + q - i] = q
            i = max(j, i) + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def in_order(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped(seed: int, count: int) -> list[list[int]]:
    random_ = random.Random(seed)
    docs = []
    for _ in range(count):
        n, words = random_.randint(0, 150), random_.choice([1, 2, 3, 60])
        doc = [random_.randrange(words) for _ in range(n)]
        if n and random_.random() < 0.6:
            a, p = random_.randrange(n), random_.randint(1, 12)
            doc = [doc[i] if i < a else doc[a + (i - a) % min(p, n - a)] for i in range(n)]
        docs += [doc] * random_.choice([1, 1, 2])
    return docs


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 10**6), st.integers(0, 6))
def test_runs_of_many_documents_at_once(seed, count):
    docs = looped(seed, count)
    sizes = np.array([len(d) for d in docs], np.int64)
    words = np.array([w for d in docs for w in d], np.int64)
    first, end, period = runs.find_runs(words, np.repeat(np.arange(len(docs)), sizes))
    offset, want = 0, []
    for doc in docs:
        want += [(s + offset, n, q) for s, n, q in in_order(every_run(doc))]
        offset += len(doc)
    assert list(zip(first.tolist(), (end - first).tolist(), period.tolist())) == want


def test_collapsed_texts(spark):
    phrase = "buy it now "
    texts = ["so " + phrase * 6 + "ok", None, "", " \n\t ", "a " * 11, "a " * 12, "x y " * 12, " ".join(map(str, range(300))) * 2, phrase * 6]
    rows = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = sorted(runs.collapse_runs(rows).collect(), key=lambda r: (r.doc_id, r.n_words, r.collapsed))

    def expected(text: str | None) -> tuple:
        words = (text or "").encode().split()
        own = in_order(every_run(words))
        gone = {i for s, n, q in own for i in range(s + q, s + n)}
        return len(words), own, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()

    want = sorted(((i // 2, *expected(t)) for i, t in enumerate(texts)), key=lambda r: (r[0], r[1], r[3]))
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found] == want
    assert expected(texts[0])[2] == "so buy it now ok"


def test_no_documents(spark):
    assert runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
