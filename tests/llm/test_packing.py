"""Sequence packing: every token stands once, in order, and little space is lost."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import packing


@pytest.fixture(scope="module")
def specification() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


ODD_TEXTS = [None, "", " \n\t", "Don't stop, it's 3.5% off... now!", "ÀÉ é ΑΣ. Σ", "a<|endoftext|>B <|x|> C.", "x\x1cy z .w",
             "word, word. Word! WORD? (word), word:", "end.́ ́start", "🙂 漢字 ٣", "I'LL, we'Re;\nyou'd.",
             "çà.%%% é' ×. ÷!! ß\"! naïve... a(b) c{}\\ x-- `q` İI", "ǅ ﬁ ŉ É É́ e\u0301 ʰ ª", "a.\u00a0b  c,\u2028d"]


def test_words_are_encoded_like_whole_texts(specification):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(specification)
    found = packing.WordEncoder(specification).encode(ODD_TEXTS * 2)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [whole.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS * 2]


@pytest.mark.parametrize("partitions, open_windows", [(1, 4), (40, 2)])
def test_pieces_rebuild_every_document(spark, specification, partitions, open_windows):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(specification)
    texts = ODD_TEXTS + [" ".join(f"w{i % 7} some" for i in range(n)) for n in (3, 5, 40, 700, 90, 31, 12, 33)] * 12
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(partitions)
    rows = packing.pack_sequences(docs, specification, length=128, open_windows=open_windows).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        found = b"".join(p[1] for p in sorted(pieces[i]))
        assert np.frombuffer(found, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p[2] for p in pieces[i]} == {len(found) // 4}
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 128
    used = sum(r.length for r in rows)
    assert 128 * len(places) - used <= packing.SPARE * len(places) + 128


def test_documents_go_where_they_fit_best():
    windows = packing.OpenWindows(10, 2, 0)
    piece = lambda name, n: (name, 0, b"\0" * 4 * n, n)
    assert windows.place(piece("a", 6)) == [] and windows.place(piece("b", 7)) == []
    # c fits both and fills b, d opens a window, and e fits none and fills the fullest.
    assert [[p[0] for p in w] for w in windows.place(piece("c", 3))] == [["b", "c"]]
    assert windows.place(piece("d", 5)) == []
    assert [[(p[0], len(p[2]) // 4) for p in w] for w in windows.place(piece("e", 8))] == [[("a", 6), ("e", 4)]]


def test_no_documents(spark, specification):
    assert packing.pack_sequences(spark.createDataFrame([], "doc_id long, text string"), specification).count() == 0
