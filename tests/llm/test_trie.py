"""The trie of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from ledgerline.llm import trie


def expected(turns: list[tuple], ids: list[int]) -> set[tuple]:
    talks = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(rows)] for c, rows in talks.items()}
    members, children = defaultdict(set), defaultdict(list)
    for c, rows in talks.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].add(c)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    leaves, saved, out = {}, {}, set()
    for key in sorted(members, key=len, reverse=True):
        leaves[key] = sum(leaves[k] for k in children[key]) or 1
        saved[key] = sum(saved[k] for k in children[key]) + ((len(members[key]) - 1) * len(key[-1][1]) if key else 0)
        ends = ",".join(str(c) for c in sorted(members[key]) if len(talks[c]) == len(key))
        out.add((min(members[key]), len(key), min(members[key[:-1]]) if key else None, len(members[key]), len(children[key]),
                 leaves[key], saved[key], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def build(spark, turns: list[tuple], ids: list[int]) -> set[tuple]:
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = trie.prefix_trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


def test_shared_openings_nulls_and_repeats(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (2, 5, "user", "hello"), (2, 7, "assistant", "hi"), (2, 8, None, None),
             (3, 0, "user", "hello"), (3, None, "", "first"), (4, None, None, "first"), (4, 0, "user", "hello"), (4, 0, "user", "hello"),
             (5, 1, "user", "漢🙂"), (6, 1, "user", "漢🙂"), (-7, 1, "us", "erhello")]
    ids = [1, 2, 3, 4, 5, 6, -7, 8, 8, 9]
    assert build(spark, turns, ids) == expected(turns, ids)


def test_long_conversations_are_spread_over_parts(spark):
    # Each of the long conversations is cut by several of the eight range partitions.
    talk = lambda c, n, changed=None: [(c, i, "user", f"turn {i % 50}" if i != changed else "other") for i in range(n)]
    turns = talk(1, 900) + talk(2, 700) + talk(3, 900, 450) + talk(4, 900) + talk(5, 10) + talk(6, 880, 879)
    assert build(spark, turns, [1, 2, 3, 4, 5, 6]) == expected(turns, [1, 2, 3, 4, 5, 6])


def test_conversations_without_turns(spark):
    assert build(spark, [], [4, 3]) == expected([], [3, 4])
    assert build(spark, [], []) == set()


def test_every_key_has_its_own_slot():
    random_ = random.Random(3)
    keys = np.array(list({(random_.randrange(40), random_.getrandbits(64)) for _ in range(5000)}), np.uint64)
    table = trie.SlotTable(keys)
    slots = table.slots(keys)
    assert sorted(slots) == list(range(len(keys))) and (table.keys[slots] == keys).all()
    assert (table.slots(keys + np.array([[50, 0]], np.uint64)) == -1).all()
