"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of the
document's word shingles.  Two fingerprints that differ in at most RADIUS
bits agree on two of four 16-bit quarters, so fingerprints are brought
together by every pair of quarters.  Each such shard is searched with a
BK-tree, whose children are keyed by their distance to the parent: a search
follows only edges within the radius of the query's own distance.

A shard with many different fingerprints is cut into slices, and a task
holds the tree of one slice and the queries of another.  Trees travel with
the shuffle and are not broadcast, because their number grows with the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.components import connect
from ledgerline.llm.tables import save, text_tag

SHINGLE_WORDS = 3
RADIUS = 2
SLICE = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text.

    Words are what stands between ASCII blanks, with A-Z in lower case.  A
    text of fewer words than a shingle has one, the whole; a text without
    words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:max(len(words) - shingle, 0)].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 65536):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[at:at + 65536], stops[at:at + 65536])], np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) to every row; the text column itself is dropped."""
    kept = docs.drop("fingerprint")
    fields = [f for f in kept.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t, shingle) for t in batch[text].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in fields], found], names=[*[f.name for f in fields], "fingerprint"])

    return kept.mapInArrow(run, StructType([*fields, StructField("fingerprint", LongType())]))


class BKTree:
    """Fingerprints in a tree; each child hangs on the edge of its distance to the parent."""

    def __init__(self, values: list[int]):
        self.root = (values[0], {})
        for value in values[1:]:
            node = self.root
            while (child := node[1].get(distance := (node[0] ^ value).bit_count())) is not None:
                node = child
            node[1][distance] = (value, {})

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Stored values at most ``radius`` bits from ``query``."""
        open_nodes = [self.root]
        while open_nodes:
            value, children = open_nodes.pop()
            distance = (value ^ query).bit_count()
            if distance <= radius:
                yield value
            open_nodes.extend(child for edge, child in children.items() if abs(edge - distance) <= radius)


def spanning_links(tree: list[int], queries: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the tree search connects, one fewer than its fingerprints at most."""
    root = {value: value for value in [*tree, *queries]}

    def find(value: int) -> int:
        while root[value] != value:
            root[value] = value = root[root[value]]
        return value

    index = BKTree(tree)
    for query in queries or tree:
        for near in index.within(query, radius):
            a, b = find(query), find(near)
            if a != b:
                root[max(a, b)] = min(a, b)
                yield query, near


def link_fingerprints(values: DataFrame, radius: int = RADIUS, slice_size: int = SLICE) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values at most ``radius`` bits apart.

    Not every pair is listed, but whatever a chain of close pairs connects
    is connected.  Quarters suffice for a radius of up to 2.
    """
    if radius > 2:
        raise ValueError("two fingerprints more than 2 bits apart may share no two quarters")
    quarters = [F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)]
    shards = [F.struct(F.lit(4 * i + j).alias("which"), (quarters[i] * 65536 + quarters[j]).alias("bits"))
              for i in range(4) for j in range(i)]
    members = values.select("fingerprint", F.inline(F.array(*shards)))
    sizes = members.groupBy("which", "bits").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / slice_size)
    sliced = (members.join(sizes, ["which", "bits"])
              .withColumn("slices", slices).withColumn("own", F.pmod(F.xxhash64("fingerprint"), slices)))
    # A task searches tree slice i with query slice j >= i; i = j searches a slice with itself.
    meetings = F.expr("transform(sequence(0L, slices - 1), k -> struct(least(k, own) as i, greatest(k, own) as j))")
    rows = (sliced.select("fingerprint", "which", "bits", "own", F.inline(meetings))
            .repartition("which", "bits", "i", "j").sortWithinPartitions("which", "bits", "i", "j"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, queries, found = None, [], [], []
        for batch in batches:
            for value, which, bits, own, i, j in zip(*[c.to_pylist() for c in batch.columns]):
                if shard != (which, bits, i, j):
                    if tree and (queries or shard[2] == shard[3]):
                        found.extend(spanning_links(tree, queries, radius))
                    shard, tree, queries = (which, bits, i, j), [], []
                (tree if own == i else queries).append(value)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
            found = []
        if tree and (queries or shard[2] == shard[3]):
            found.extend(spanning_links(tree, queries, radius))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return rows.mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, tag, fingerprint, root`` for every row; rows with one ``root`` are near-duplicates.

    ``tag`` is the hash of the text.  Null and empty texts all have the
    fingerprint 0 and are near-duplicates of each other.
    """
    own = save(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_tag(text).alias("tag")),
                            shingle=shingle), "fingerprints")
    roots = connect(link_fingerprints(own.select("fingerprint").distinct(), radius))
    return (own.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("doc_id", "tag", "fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a row with a smaller id.

    A group without any id keeps the row with the smallest text hash, and
    rows that are equal in id and text are kept once.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    first = groups.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "tag")).alias("first"))
    first = save(first.select(F.col("first.doc_id").alias("id"), F.col("first.tag").alias("hash")), "first-documents")
    same = F.col(doc_id).eqNullSafe(F.col("id")) & (text_tag(text) == F.col("hash"))
    return docs.join(first, same, "left_semi").dropDuplicates([doc_id, text])
