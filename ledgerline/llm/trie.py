"""Trie of conversation beginnings: how many conversations share each opening.

A beginning is named by a 128-bit digest, the exclusive or of a hash of every
turn with its place, so the digest of the shorter beginning follows from a turn
alone.  Counts of a beginning are sums over all conversations.  Values that sum
up whole subtrees need the tree: every task enumerates the beginnings of its
conversations, gives each a slot of a minimal perfect hash table, scatters the
values into flat arrays and adds them to the parents' slots, deepest first.
Each beginning's value is counted in one task only, that of the smallest
conversation with it, so the sums of all tasks add up to those of the whole
tree, however many conversations share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import save

# Turns whose beginnings share a slot table.
TABLE_TURNS = 500_000
# Conversation ids joined to one string before they are hashed.
LISTED = 10_000
DIGEST = ["key1", "key2"]
PARENT = ["parent1", "parent2"]


class SlotTable:
    """Minimal perfect hash table: every different key has a slot of its own from 0 to their number.

    Keys that share a place of the first level with another key move on to
    the next one.  Slots keep their key, so a key that is not in the table is
    recognised.
    """

    def __init__(self, keys: np.ndarray):
        """``keys``: two columns of 64 bits, without repeats."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.keys = np.empty_like(keys)
        left, base = keys, 0
        while len(left):
            at = self.places(left, len(self.levels), 2 * len(left))
            single = np.bincount(at, minlength=2 * len(left)) == 1
            slots = base + np.cumsum(single) - 1
            self.levels.append((single, slots))
            own = single[at]
            self.keys[slots[at[own]]] = left[own]
            left, base = left[~own], base + int(own.sum())

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ keys[:, 1]) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for one that is not in the table."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (single, slots) in enumerate(self.levels):
            at = self.places(keys[open_], level, len(single))
            found[open_[single[at]]] = slots[at[single[at]]]
            open_ = open_[~single[at]]
        found[(found >= 0) & (self.keys[found] != keys).any(axis=1)] = -1
        return found


def subtree_sums(keys: np.ndarray, parents: np.ndarray, depth: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys and, for each, the sum of ``values`` (a row each) over itself and all below it.

    A key may stand in several rows, whose values add up.
    """
    different, first = np.unique(keys, axis=0, return_index=True)
    table = SlotTable(different)
    slot, sums = table.slots(keys), np.zeros((len(different), values.shape[1]), np.int64)
    np.add.at(sums, slot, values)
    parent, level = np.empty(len(different), np.int64), np.empty(len(different), np.int64)
    own = table.slots(different)
    parent[own], level[own] = table.slots(parents[first]), depth[first]
    order = np.argsort(-level, kind="stable")
    for below in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        below = below[parent[below] >= 0]
        np.add.at(sums, parent[below], sums[below])
    return table.keys, sums


def earlier(value: Column) -> Column:
    """``value`` of the same conversation's rows in earlier parts."""
    return value.over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, part, depth, key1, key2, parent1, parent2, chars`` of every turn.

    ``turns`` has ``conv_id, turn, role, text``.  They are sorted over all
    tasks, so a very long conversation is spread over several ``part``s.
    """
    place = ["conv_id", "turn", "role", "text"]
    content = [F.xxhash64("role", "text").alias("one"), F.xxhash64("text", F.lit(0), "role").alias("two")]
    ordered = save(turns.repartitionByRange(*place).sortWithinPartitions(*place).select(
        "conv_id", F.monotonically_increasing_id().alias("at"), *content, F.length("text").cast("long").alias("chars"))
        .withColumn("part", F.shiftright("at", 33)), "turns")
    # At most one conversation of each part goes on from the part before it.
    continued = lambda rows, total, missing: (
        rows.groupBy("conv_id", "part").agg(*total).select("conv_id", "part", *[F.coalesce(earlier(m), F.lit(0)).alias(f"before_{i}") for i, m in enumerate(missing)])
        .where(" or ".join(f"before_{i} != 0" for i in range(len(missing)))))
    part = Window.partitionBy("conv_id", "part").orderBy("at")
    counts = continued(ordered, [F.count("*").alias("n")], [F.sum("n")])
    hashed = (ordered.join(counts, ["conv_id", "part"], "left")
              .select("conv_id", "part", "at", "chars", "one", "two", (F.row_number().over(part) + F.coalesce("before_0", F.lit(0))).alias("depth"))
              .select("conv_id", "part", "at", "chars", "depth", F.xxhash64("depth", "one", "two").alias("own1"), F.xxhash64("two", "depth", "one").alias("own2")))
    hashed = save(hashed, "turn-hashes")
    before = continued(hashed, [F.bit_xor("own1").alias("x1"), F.bit_xor("own2").alias("x2")], [F.bit_xor("x1"), F.bit_xor("x2")])
    keys = [F.bit_xor(f"own{i}").over(part).bitwiseXOR(F.coalesce(f"before_{i - 1}", F.lit(0))).alias(f"key{i}") for i in (1, 2)]
    return (hashed.join(before, ["conv_id", "part"], "left").select("conv_id", "part", "depth", "chars", "own1", "own2", *keys)
            .select("conv_id", "part", "depth", "chars", *DIGEST, *[F.col(f"key{i}").bitwiseXOR(F.col(f"own{i}")).alias(f"parent{i}") for i in (1, 2)]))


def ids_by_end(ends: DataFrame) -> DataFrame:
    """``key1, key2, ends_sha256``: hash of the ascending, comma-joined ``conv_id`` of each beginning.

    Ids are sorted over all tasks and joined in stretches, so that one
    beginning with very many ends reaches its task as few long strings.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy() for c in DIGEST])
            ids = batch["conv_id"].to_numpy()
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            cuts = np.unique(np.concatenate(([0], change, np.arange(0, len(ids), LISTED), [len(ids)])))
            yield pa.RecordBatch.from_arrays([pa.array(keys[cuts[:-1], 0]), pa.array(keys[cuts[:-1], 1]), pa.array(ids[cuts[:-1]]),
                                              pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:])], pa.string())],
                                             names=[*DIGEST, "conv_id", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        finished = lambda: pa.RecordBatch.from_arrays([pa.array([k]) for k in key] + [pa.array([state.hexdigest()])], names=[*DIGEST, "ends_sha256"])
        for batch in batches:
            for one, two, ids in zip(*[batch[c].to_pylist() for c in (*DIGEST, "ids")]):
                if (one, two) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    yield finished()
                key, state = (one, two), hashlib.sha256(ids.encode())
        if key:
            yield finished()

    lists = (ends.repartitionByRange(*DIGEST, "conv_id").sortWithinPartitions(*DIGEST, "conv_id").select(*DIGEST, "conv_id")
             .mapInArrow(joined, "key1 long, key2 long, conv_id long, ids string"))
    return (lists.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "conv_id").mapInArrow(hashed, "key1 long, key2 long, ends_sha256 string"))


def subtree_totals(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``key1, key2, n_leaves, saved_tokens``, summed over each beginning and all that continue it."""
    # A copy of an earlier conversation has no beginning of its own and is not needed.
    values = nodes.select(*DIGEST, "conv_id", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    valued = save(rows.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").join(values, [*DIGEST, "conv_id"], "left").select(
        "conv_id", "part", "depth", *DIGEST, *PARENT, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaf", "saved")]), "valued-turns")
    # What a conversation has in later parts lies below its last turn in this one.
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    rest = (valued.groupBy("conv_id", "part").agg(F.max("depth").alias("depth"), F.sum("leaf").alias("l"), F.sum("saved").alias("s"))
            .select("conv_id", "part", "depth", F.sum("l").over(later).alias("more_leaves"), F.sum("s").over(later).alias("more_saved"))
            .where("more_leaves is not null"))
    whole = valued.join(rest, ["conv_id", "part", "depth"], "left").select(
        "conv_id", "part", "depth", *DIGEST, *PARENT, (F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("leaf"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))

    def solve(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        column = lambda *names: np.column_stack([rows[n].to_numpy() for n in names])
        keys, parents, values, depth = column(*DIGEST).view(np.uint64), column(*PARENT).view(np.uint64), column("leaf", "saved"), rows["depth"].to_numpy()
        place = column("conv_id", "part")
        cuts = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]).any(axis=1), [True])))
        # What continues an earlier part is summed alone: its sum has been passed on to that part already.
        apart = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if depth[a] > 1]
        together = np.ones(len(depth), bool)
        for a, b in apart:
            together[a:b] = False
        root = [np.zeros((1, 2), np.uint64), np.full((1, 2), 2**64 - 1, np.uint64), np.zeros(1, np.int64), np.zeros((1, 2), np.int64)]
        whole = [np.concatenate((r, c[together])) for r, c in zip(root, (keys, parents, depth, values))]
        for part in [whole, *[(keys[a:b], parents[a:b], depth[a:b], values[a:b]) for a, b in apart]]:
            found, sums = subtree_sums(*part)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*found.view(np.int64).T, *sums.T)], names=[*DIGEST, "leaf", "saved"])

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A table ends between two conversations, or two parts of one.
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, held)) + len(batch) > TABLE_TURNS:
                place = np.column_stack((batch["conv_id"].to_numpy(), batch["part"].to_numpy()))
                cut = np.flatnonzero((place[1:] != place[:-1]).any(axis=1))
                if len(cut):
                    yield from solve(pa.Table.from_batches([*held, batch.slice(0, cut[-1] + 1)]))
                    held, batch = [], batch.slice(cut[-1] + 1)
            held.append(batch)
        if sum(map(len, held)):
            yield from solve(pa.Table.from_batches(held))

    partial = (whole.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "depth")
               .mapInArrow(accumulate, "key1 long, key2 long, leaf long, saved long"))
    return partial.groupBy(*DIGEST).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id`` (long, not null), ``turn``, ``role``, ``text``;
    turns are ordered by ``turn`` (null first), then role and text, and a null
    role or text is empty.  ``conversations`` has every ``conv_id``, also of
    conversations without turns; repeats count once.  Result columns:

    * ``conv_id`` smallest conversation with this beginning; ``depth`` its turns;
      ``parent_conv_id`` the same for the beginning one turn shorter;
    * ``n_convs`` conversations that start so; ``n_children`` different next
      turns; ``n_leaves`` beginnings from here on that nothing continues;
    * ``saved_tokens`` characters that need not be processed again when this
      beginning and all that continue it are kept;
    * ``ends_sha256`` hash of the ids of the conversations that end here.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = save(beginnings(clean), "beginnings")
    ids = conversations.select("conv_id").distinct()
    root = ids.select("conv_id", F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"),
                      *[F.lit(0).cast("long").alias(k) for k in DIGEST], *[F.lit(None).cast("long").alias(k) for k in PARENT])
    nodes = save(rows.unionByName(root).groupBy(*DIGEST).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.min(c).alias(c) for c in ("depth", "chars", *PARENT)]), "nodes")
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(PARENT, DIGEST)]).agg(F.count("*").alias("n_children"))
    nodes = save(nodes.join(children, DIGEST, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    last = rows.groupBy("conv_id").agg(F.max_by(F.struct(*DIGEST), "depth").alias("end"))
    ends = ids.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(F.col(f"end.{k}"), F.lit(0)).alias(k) for k in DIGEST])
    below = subtree_totals(rows, nodes.where("depth > 0"))
    parents = nodes.select(*[F.col(k).alias(p) for p, k in zip(PARENT, DIGEST)], F.col("conv_id").alias("parent_conv_id"))
    joined = nodes.join(parents, PARENT, "left").join(below, DIGEST, "left")
    nothing = hashlib.sha256().hexdigest()
    return joined.join(ids_by_end(ends), DIGEST, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        # Only a corpus without any turn has no sums.
        F.greatest(F.coalesce("n_leaves", F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
