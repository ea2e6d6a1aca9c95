"""Text operators against brute-force versions on small tables.

All texts, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, language, mixing, neighbours, passages, secrets, sentences,
                            sharding, simhash, toxicity)
from ledgerline.llm.components import connect

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "ste", "von") for b in ("da", "fe", "gi", "no", "pur", "tz", "wel")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.15 else "") for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, nulls, an empty and a long text, a repeated row, clashing column names."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = prose(rng, 60)
    texts += [texts[0], texts[0], texts[1] + " ende", f"{texts[2]}\n{shared}\n{texts[3]}", f"{texts[4]}\n{shared}", None, "", " ", "...", "Ünicode ÉÉ straße", prose(rng, 20_000)]
    out = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[5], None, None, None, None), (7, "other text of a repeated id", "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(found, expected) -> None:
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_passages_match_brute_force(docs, empty, rows):
    data = [(2**63 - 1 if i is None else i, i, (t or "").encode()) for i, t, *_ in rows]
    first: dict[bytes, int] = {}
    for order, _, text in data:
        for k in range(len(text) - 49):
            first[text[k:k + 50]] = min(first.get(text[k:k + 50], order), order)
    expected = []
    for order, i, text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            gone[k:k + 50] |= first[text[k:k + 50]] < order
        expected.append((i, len(text), int(gone.sum()), bytes(b for b, g in zip(text, gone) if not g)))
    found = passages.remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    same([(r[0], r[1], r[2], bytes(r[3])) for r in found], expected)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_run_length_index_matches_brute_force():
    rng, size = random.Random(1), 16
    for letters in (b"ab", b"abcd\0\xff"):
        base = bytes(rng.choice(letters) for _ in range(300))

        def piece() -> bytes:
            at = rng.randint(0, 200)
            out = bytearray(base[at:at + rng.randint(0, 90)])
            if out and rng.random() < 0.5:
                out[rng.randrange(len(out))] = rng.choice(letters + b"z")
            return bytes(out)

        for _ in range(40):
            held, asked = ([piece() for _ in range(rng.randint(1, 30))] for _ in range(2))
            ids = [rng.randint(0, 50) for _ in held]
            first: dict[bytes, int] = {}
            for text, i in zip(held, ids):
                for k in range(len(text) - size + 1):
                    first[text[k:k + size]] = min(i, first.get(text[k:k + size], i))
            found, _ = passages.RunLengthIndex(held, np.array(ids), size).smallest_ids(asked)
            assert found.tolist() == [first.get(q[k:k + size], passages.NO_ID) for q in asked for k in range(len(q) - size + 1)]


def test_passages_do_not_depend_on_slices(docs, monkeypatch):
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans"]
    whole = passages.remove_repeated_passages(docs).select(columns).collect()
    monkeypatch.setattr(passages, "SLICE", 1)
    same(passages.remove_repeated_passages(docs).select(columns).collect(), whole)


def test_copies_go_whole_without_a_search(spark, monkeypatch):
    saved, keep = {}, passages.save

    def spy(df, name):
        saved[name] = keep(df, name)
        return saved[name]

    monkeypatch.setattr(passages, "save", spy)
    text = prose(random.Random(8), 400)
    table = spark.createDataFrame([(i, text) for i in (3, 1, 2)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in passages.remove_repeated_passages(table).collect()}
    assert found == {1: (0, 0), 2: (len(text), 1), 3: (len(text), 1)}
    assert saved["segments"].count() == 0


@pytest.mark.parametrize("length", [2, sentences.RUN])
def test_sentence_runs_match_brute_force(docs, empty, rows, length):
    seen: dict[tuple, tuple] = {}
    split = {(i, t): re.split(r"(?:(?<=[.!?]\s)|(?<=\n))(?=\S)", t) if (t or "").strip(" ") else [] for i, t, *_ in rows}

    def runs(s):
        for k in range(max(len(s) - length + 1, 1) if s else 0):
            yield k, tuple(x.rstrip(" \n\r\t") for x in s[k:k + length])

    for (i, t), s in split.items():
        for k, run in runs(s):
            seen[run] = min(seen.get(run, (2**63, "", 0)), (2**63 - 1 if i is None else i, t, k))
    expected = []
    for i, t, *_ in rows:
        s = split[i, t]
        gone = {x for k, run in runs(s) if seen[run] != (2**63 - 1 if i is None else i, t, k) for x in range(k, k + length) if x < len(s)}
        expected.append((i, len(gone), "".join(x for k, x in enumerate(s) if k not in gone) if gone else t))
    found = sentences.remove_repeated_runs(docs, run=length)
    assert found.columns == [*docs.columns, "n_sentences", "n_removed", "n_spans"]
    same([(r.doc_id, r.n_removed, r.text) for r in found.collect()], expected)
    assert sentences.remove_repeated_runs(empty).count() == 0


def test_repeated_passages_of_short_sentences_are_removed(spark):
    passage = "It rained. We left. No one spoke. The road was long. "
    table = spark.createDataFrame([(1, passage + "Then came the sun."), (2, "A new day. " + passage + "All was well.")], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans, r.text) for r in sentences.remove_repeated_runs(table).collect()}
    assert found == {1: (0, 0, passage + "Then came the sun."), 2: (4, 1, "A new day. All was well.")}


def test_benchmark_passages_match_brute_force(spark, docs, empty, rows):
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    items = [(1, rows[0][1]), (2, " ".join(tokens(rows[-4][1])[500:540]).upper()), (3, "strasse"), (4, None), (None, rows[8][1]), (5, "ünicode"), (1, rows[9][1])]
    windows = defaultdict(set)
    for i, t in items:
        w = tokens(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])] |= set() if i is None else {str(i)}
    expected = []
    for i, t, *_ in rows:
        w, hit, ids = tokens(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids |= windows[tuple(w[k:k + n])]
        expected.append((i, len(hit), sorted(ids)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.mark_contaminated(docs, table).select("doc_id", "n_hit", "hit_items").collect()
    same([tuple(r) for r in found], expected)
    assert decontamination.mark_contaminated(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.mark_contaminated(empty, table).count() == 0


def test_fingerprints_and_groups_match_brute_force(docs, empty, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(len(words) - 2, 1))] if words else [0]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicate_groups(docs).collect()
    same([(r.doc_id, r.fingerprint % 2**64) for r in found], [(i, fingerprint(t)) for i, t, *_ in rows])
    for a in found:
        for b in found:
            assert a.root == b.root or (a.fingerprint ^ b.fingerprint) % 2**64 not in (0, 1, 2, 3)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.root for r in found})
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_links_within_two_bits_are_all_connected(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(20):
            values.add(value)
            value ^= 1 << rng.randrange(64) if rng.random() < 0.7 else (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) % 2**64).bit_count() <= 2 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    # Small slices make one dense shard meet itself in several tasks.
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), slice_size=4)
    found = {r.node: r.root for r in connect(links).collect()}
    assert {v: found.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_shards_are_even_and_keep_copies_together(docs, empty):
    packed = sharding.number_slots(sharding.pack_documents(docs.where("length(text) < 10000 or text is null"), 4), "doc_id", "text")
    rows = packed.collect()
    totals, place, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 1
        totals[r.shard] += r["size"]
        place[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert set(totals) == {0, 1, 2, 3} and max(totals.values()) < 1.05 * min(totals.values())
    assert all(len(s) == 1 for s in place.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.pack_documents(empty).count() == 0


def test_best_fit_takes_the_tightest_shard():
    assert sharding.best_fit_decreasing([7, 6, 3, 2, 2], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack_into([50, 10, 10, 10], 4) == [3, 0, 1, 2]


def test_mixture_reaches_its_targets(docs, empty):
    keyed = docs.select("source", mixing.word_count().alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    blocks = mixing.draw_blocks(keyed, share=1.5, shards=3).groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target")).collect()
    total = sum(r["size"] for r in blocks)
    assert sum(r.target for r in blocks) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r["size"] + 1e-6 for r in blocks)
    mixed = mixing.mix(docs, shards=3)
    assert mixed.columns == [*docs.columns, "mix_shard"]
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(5), shards=3).collect()))
    assert mixing.mix(empty).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(6)
    sizes = [(f"s{k}", rng.choice([rng.randint(1, 60), rng.randint(100, 900)]), rng.getrandbits(60)) for k in range(12) for _ in range(11)]
    blocks = mixing.draw_blocks(spark.createDataFrame(sizes, "source string, size long, key long"))
    keyed = spark.createDataFrame(sizes, "source string, size long, key long").withColumn("block", mixing.block_of("key", 7))
    taken = keyed.join(blocks, ["source", "block"]).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.size("shards")).alias("taken")).collect()
    for r in taken:
        own = [n for s, n, _ in sizes if s == r.source]
        sums = {0}
        for n in own:
            sums |= {s + n for s in sums}
        whole = sum(own) * int(r.target // sum(own))
        nearest = min(abs(whole + s - r.target) for s in sums)
        assert abs(r.taken - r.target) <= nearest + 0.02 * r.target


def test_quotas_are_split_exactly(spark):
    table = spark.createDataFrame([(1, 500), (2, 0), (3, 31)], "number int, quota long")
    parts = mixing.split_quotas(table, 5, seed=1).collect()
    per = lambda key: {k: sum(r["last"] - r["first"] + 1 for r in parts if r[key] == k) for k in {r[key] for r in parts}}
    assert per("number") == {1: 500, 2: 0, 3: 31}
    assert max(per("shard").values()) - min(per("shard").values()) <= 3


def test_nearest_vectors_match_brute_force(spark):
    rng = random.Random(2)
    table = [(i, [rng.randint(-9, 9) for _ in range(6)]) for i in range(300)] + [(300 + i, [5, 5, 5, 0, 0, 0]) for i in range(40)] + [(900, None), (950, [1, None]), (None, [9] * 6)]
    valid = [(i, v) for i, v in table if i is not None and v and None not in v]
    expected = []
    for q, v in valid:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in valid if i != q)[:5]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<long>")
    same([tuple(r) for r in neighbours.top_products(vectors, F.col("vec_id") % 50 == 0).collect()], expected)
    assert neighbours.top_products(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_language_of_new_texts(spark):
    rng = random.Random(4)
    tongues = {"aa": ["wen", "witz", "keit", "schon"], "bb": ["eau", "oui", "ment", "que"]}
    text = lambda k, n: " ".join(rng.choice(tongues[k]) + rng.choice(tongues[k]) for _ in range(n))
    known = spark.createDataFrame([(i, text(k, 40), k) for i in range(30) for k in tongues] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    profiles = language.language_profiles(known)
    new = spark.createDataFrame([("aa", text("aa", 5)), ("bb", text("bb", 5)), ("und", None), ("und", ""), ("und", "12 %")], "want string, text string")
    rows = language.identify_language(new, profiles).collect()
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in language.identify_language(new, {}).collect()} == {"und"}


def test_emoji_are_no_letters():
    assert not len(language.ngrams("\U0001F600\U0001F680 \U0001F44D")[0])
    assert len(language.ngrams("\U00020000")[0])  # a Chinese character beyond U+FFFF


def test_toxicity_on_new_texts(spark):
    rng = random.Random(6)
    table = [(prose(rng, 40) + (" dumbo " if k % 3 == 0 else " ") + prose(rng, 40), int(k % 3 == 0)) for k in range(240)]
    model = toxicity.fit(spark.createDataFrame([*table, (None, 1), ("x", None)], "text string, toxic int"))
    new = spark.createDataFrame([(0, prose(rng, 300)), (1, prose(rng, 300) + " dumbo " + prose(rng, 300)), (0, None), (0, "")], "want int, text string")
    rows = toxicity.score_toxicity(new, model).collect()
    assert [(r.predicted, 0 <= r.score <= 1) for r in rows] == [(r.want, True) for r in rows], [r.score for r in rows]
    untaught = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score_toxicity(spark.createDataFrame([("any text",)], "text string"), untaught).first().score == 0.5


def test_rare_words_keep_their_toxicity_counts(spark):
    rng = random.Random(7)
    # The made-up insult stands in 3 of 1,000 texts.
    table = [(prose(rng, 20) + (" dumbo " if k < 3 else " blah " if k < 100 else " ") + prose(rng, 20), int(k < 100)) for k in range(1000)]
    model = toxicity.fit(spark.createDataFrame(table, "text string, toxic int"))
    text = prose(rng, 20)
    new = spark.createDataFrame([(k, f"{text} {k} {text}") for k in ("dumbo", "unseen")], "word string, text string")
    score = {r.word: r.score for r in toxicity.score_toxicity(new, model).collect()}
    assert score["dumbo"] > score["unseen"]


def test_secrets_by_pattern_and_format(spark):
    rng = random.Random(8)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    docs = spark.createDataFrame([(f'Öl api_key = "{key(32)}" und',) for _ in range(50)] + [(None,), ("",), ("password: abc and AKIA" + "A1" * 9,), (f"see a1{key(18)} here",), ("secret: token: abcdefgh",)], "text string")
    rows = {r.text: r for r in secrets.scan_secrets(docs, secrets.learn_formats(docs)).collect()}
    spans = lambda t, side: [(s.kind, t[s.start:s.end]) for s in rows[t][side]]
    first = next(t for t in rows if t and t.startswith("Öl"))
    assert [k for k, _ in spans(first, "pattern_spans")] == ["assign", "hex"]
    hidden = next(t for t in rows if t and t.startswith("see"))
    assert not rows[hidden].pattern_spans and spans(hidden, "format_spans")[0][1] == hidden[4:24]
    assert spans("password: abc and AKIA" + "A1" * 9, "pattern_spans") == [("access", "AKIA" + "A1" * 9)]
    assert not rows["secret: token: abcdefgh"].pattern_spans and not rows[None].pattern_spans
