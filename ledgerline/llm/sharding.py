"""Packing documents into shards of nearly equal bytes.

Documents with equal texts form one indivisible group, so copies never part.
Groups are taken from the largest down and each enters the fullest shard
that still has room for it (best fit decreasing); the shard capacity is the
smallest with which the wanted number of shards suffices.

Groups below a thousandth of a shard are first pooled by hash.  The packing
therefore handles a number of units that depends on the number of shards
and not on the number of documents, and the pools even out what the large
groups leave.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pools of small groups per shard; a group above one half of an average pool stands alone.
POOLS_PER_SHARD = 512
# Row numbers inside a shard are dealt out in this many parts, each sorted by itself.
SLOT_CELLS = 4096


class FreeSpace:
    """Open shards by the room they have left, in a binary tree with all leaves equally deep.

    A node is a number whose binary digits are the path to it; ``shards_below``
    counts what its subtree holds.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.shards_below: dict[int, int] = defaultdict(int)
        self.at: dict[int, list[int]] = defaultdict(list)

    def _count(self, node: int, change: int) -> None:
        while node:
            self.shards_below[node] += change
            node >>= 1

    def put(self, room: int, shard: int) -> None:
        self.at[self.leaves + room].append(shard)
        self._count(self.leaves + room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        node = self.leaves + size
        if not self.shards_below[node]:
            while node > 1 and (node & 1 or not self.shards_below[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.shards_below[2 * node] else 2 * node + 1
        self._count(node, -1)
        return node - self.leaves, self.at[node].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each size, given in descending order; as many shards as it takes."""
    space, shards, opened = FreeSpace(capacity), [], 0
    for size in sizes:
        found = space.take_tightest(size)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, shard = found
        space.put(room - size, shard)
        shards.append(shard)
    return shards


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Pack descending ``sizes`` into ``shards`` shards of the least capacity that suffices.

    A size above an even share takes a shard for itself, and the rest is
    packed into the remaining shards.
    """
    if shards > 1 and sizes and sizes[0] * shards > sum(sizes):
        return [shards - 1, *pack_into(sizes[1:], shards - 1)]
    least = max(-(-sum(sizes) // shards), 1)
    low, high, best = 0, 1, None
    # Best fit needs at most a few tenths more than the average; widen until it fits, then halve.
    while best is None:
        packed = best_fit_decreasing(sizes, least + least * high // 4096)
        low, high, best = (low, high, packed) if max(packed, default=0) < shards else (high, 2 * high, None)
    while high - low > 1:
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes, least + least * middle // 4096)
        low, high, best = (low, middle, packed) if max(packed, default=0) < shards else (middle, high, best)
    return best


def text_size(text: str = "text") -> Column:
    """Bytes of a text in UTF-8 and one more for its end; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def pack_documents(docs: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """Add ``size`` and ``shard`` (0 to ``shards`` - 1) to every row of ``docs``.

    Null and empty texts are equal and weigh one byte.  A group larger than
    an even share fills a shard of its own and the others share the rest.
    Existing columns of those two names are replaced.
    """
    spark = docs.sparkSession
    group = F.xxhash64(F.coalesce(F.col(text), F.lit("")), text_size(text))
    groups = docs.select(group.alias("group"), text_size(text).alias("size")).groupBy("group").agg(F.sum("size").alias("size"))
    groups = groups.persist()
    try:
        total = groups.agg(F.sum("size")).first()[0] or 0
        pools = shards * POOLS_PER_SHARD
        alone = F.col("size") >= total / (2 * pools)
        units = (groups.groupBy(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(pools))).alias("unit"))
                 .agg(F.sum("size").alias("size")).collect())
    finally:
        groups.unpersist()
    units.sort(key=lambda u: (-u["size"], u["alone"], u["unit"]))
    packed = list(zip(units, pack_into([u["size"] for u in units], shards)))
    pool_shard = [0] * pools
    for unit, shard in packed:
        if not unit["alone"]:
            pool_shard[unit["unit"]] = shard
    # At most 2 * pools groups can reach the size of a group that stands alone.
    large = spark.createDataFrame([(u["unit"], s) for u, s in packed if u["alone"]], "group long, own_shard int")
    pooled = F.element_at(F.split(F.lit(",".join(map(str, pool_shard))), ","), (F.pmod("group", F.lit(pools)) + 1).cast("int"))
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("size", "shard")]
    keyed = docs.select(F.struct("*").alias("d"), group.alias("group"), text_size(text).alias("size"))
    return (keyed.join(F.broadcast(large), "group", "left")
            .select(*kept, "size", F.coalesce("own_shard", pooled.cast("int")).alias("shard")))


def number_slots(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... inside each ``shard``, without sorting a shard in one task.

    Rows are dealt into SLOT_CELLS cells by a hash of the ``order`` columns
    and sorted by them within a cell.
    """
    dealt = rows.withColumn("cell", F.pmod(F.xxhash64(*order), F.lit(SLOT_CELLS)))
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(*order))
    return (dealt.withColumn("place", place).join(starts, ["shard", "cell"])
            .withColumn("slot", F.col("start") + F.col("place") - 1).drop("cell", "place", "start"))
