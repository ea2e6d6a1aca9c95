"""Removal of repeated passages at byte level with a run-length index.

A byte goes if it lies in a string of LENGTH bytes that also starts in a
document with a smaller id.  Texts stay in the partition they are read in;
only what may repeat is exchanged:

* A copy of an earlier text goes whole, and takes no part in the search.
* Every window of LENGTH bytes has an anchor, the shorter string inside it
  with the smallest hash.  Equal windows have equal anchors, so only anchors
  seen in several documents matter.  Neighbouring windows mostly share an
  anchor and travel together as one segment.
* Segments with one anchor meet, each distinct one once per chunk of documents
  with the smallest id that has it.  If they differ, they are indexed by a
  run-compressed Burrows-Wheeler transform with sampled run ends, and all
  segments stream through that index: their matching statistics tell which
  windows it holds and with which smallest id.
* An anchor with many different surroundings is cut into slices, and a task
  indexes one slice and streams another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm.tables import broadcast_if_small, in_place, save

LENGTH = 50
ANCHOR = 24
NO_ID = 2**63 - 1
# Odd factor of the rolling hash, which works modulo 2 ** 64.
STEP = 0x9E3779B97F4A7C15
# Bytes of text whose anchors are compared in one group.
BUCKET_BYTES = 16_000_000
# Bytes of text that a task works on at a time.
CHUNK_BYTES = 2_000_000
# Segments with different anchors share an index until it has this many bytes.
INDEX_BYTES = 1_000_000
# Segments of one anchor in one index.
SLICE = 20_000


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP from 1 on, and of its inverse from 0 on."""
    back = np.full(size, pow(STEP, -1, 2**64), np.uint64)
    return np.cumprod(np.full(size, STEP, np.uint64)), np.cumprod(back)


def segments(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, anchor hash and own hash of each run of windows with one anchor."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    ahead, back = powers(1 << len(data).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * ahead[:len(data)])))

    def hashes(total: np.ndarray, at: np.ndarray) -> np.ndarray:
        # Dividing by the power at its start makes a hash independent of the place.
        total = total * at
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return total ^ (total >> np.uint64(32))

    size = min(ANCHOR, length)
    least, width = hashes(sums[size:] - sums[:-size], back[:len(data) - size + 1]), length - size + 1
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    runs = np.diff(np.append(first, len(least)))
    if runs.max() > width:
        # Periodic text has one anchor throughout.
        first = np.flatnonzero((np.arange(len(least)) - np.repeat(first, runs)) % width == 0)
    end = np.append(first[1:], len(least)) + length - 1
    return first, end, least[first].view(np.int64), hashes(sums[end] - sums[first], back[first]).view(np.int64)


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of many short strings, each with an id.

    Rows are the suffixes of all strings in order; row ``i`` carries the byte
    before its suffix.  Only runs of equal bytes are kept, with the text
    positions at both ends of each, and the smallest id of each stretch of
    rows that agree in their first ``length`` bytes.
    """

    def __init__(self, strings: list[bytes], ids: np.ndarray, length: int = LENGTH):
        self.length = length
        sizes = np.array([len(s) + 1 for s in strings])
        # Bytes count from 1; 0 ends a string.
        text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
        text[np.cumsum(sizes) - 1] = 0
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
        self.text = np.concatenate((text, np.zeros(length, np.int64)))

        def later(values: np.ndarray, step: int) -> np.ndarray:
            """The value ``step`` places on, 0 beyond the end of a string."""
            return np.where(left > step, np.concatenate((values[step:], np.zeros(min(step, len(values)), np.int64))), 0)

        rank, depth = text, 1
        while depth < min(sizes.max(), 4):
            rank, depth = rank * 257**depth + later(rank, depth), 2 * depth
        rank = np.unique(rank, return_inverse=True)[1] + 1
        while depth < max(sizes.max(), length):
            if depth < length <= 2 * depth:
                opening = rank, later(rank, length - depth)
            rank = np.unique(rank * (len(rank) + 1) + later(rank, depth), return_inverse=True)[1] + 1
            depth *= 2
        order = np.argsort(rank, kind="stable")
        self.openings = np.append(0, 1 + np.flatnonzero(np.any([o[order[1:]] != o[order[:-1]] for o in opening], axis=0)))
        self.least = np.minimum.reduceat(np.repeat(ids, sizes)[order], self.openings)

        before = text[order - 1]
        self.starts = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        ends = np.append(self.starts[1:], len(before)) - 1
        self.bytes = before[self.starts]
        self.first, self.last = order[self.starts], order[ends]
        self.by_byte = np.argsort(self.bytes, kind="stable")
        self.keys = self.bytes[self.by_byte] * len(self.starts) + self.by_byte
        # Where the rows of a run go when its byte is put in front of their suffixes.
        self.sizes = ends - self.starts + 1
        self.target = np.empty(len(self.starts), np.int64)
        self.target[self.by_byte] = np.cumsum(self.sizes[self.by_byte]) - self.sizes[self.by_byte]

    def agreement(self, at: np.ndarray, query: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``length``, the text at ``at`` has in common with the query at ``place``."""
        span = np.arange(self.length)
        differs = (self.text[at[:, None] + span] != query[place[:, None] + span]) | (query[place[:, None] + span] == 0)
        return np.where(differs.any(axis=1), differs.argmax(axis=1), self.length)

    def smallest_ids(self, queries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For every window of every query, in order, the smallest id of a string that holds it, or NO_ID.

        Also returns where each query's windows start.  All queries are read
        together, from their last byte to their first.  A row stands for the
        longest match of what was read.  If the next byte does not precede
        it, the nearest run of that byte above or below has the longest
        match that it does precede.
        """
        sizes = np.array([len(q) for q in queries])
        windows = np.maximum(sizes - self.length + 1, 0)
        offsets = np.concatenate(([0], np.cumsum(windows)))
        found = np.full(offsets[-1], NO_ID)
        data = np.frombuffer(b"\0".join(queries) + b"\0", np.uint8).astype(np.int64) + 1
        ends = np.cumsum(sizes + 1) - 1
        data[ends] = 0
        data = np.concatenate((data, np.zeros(self.length, np.int64)))
        row, matched = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        runs = len(self.starts)
        for step in range(1, sizes.max(initial=0) + 1):
            live = np.flatnonzero(sizes >= step)
            place = ends[live] - step
            byte, now, long = data[place], row[live], matched[live]
            run = np.searchsorted(self.starts, now, "right") - 1
            target = self.target[run] + now - self.starts[run]
            jump = np.flatnonzero(self.bytes[run] != byte)
            if len(jump):
                below = np.searchsorted(self.keys, byte[jump] * runs + run[jump])
                best = np.full(len(jump), -1)
                for nth, samples, last in ((below - 1, self.last, True), (below, self.first, False)):
                    near = self.by_byte[np.clip(nth, 0, runs - 1)]
                    right = (nth >= 0) & (nth < runs) & (self.bytes[near] == byte[jump])
                    shared = np.where(right, self.agreement(samples[near], data, place[jump] + 1), -1)
                    goal = self.target[near] + last * (self.sizes[near] - 1)
                    target[jump] = np.where(shared > best, goal, target[jump])
                    best = np.maximum(best, shared)
                # A byte the index lacks leaves no match at all.
                target[jump[best < 0]] = 0
                long[jump] = np.minimum(long[jump], best)
            row[live], matched[live] = target, long + 1
            whole = np.flatnonzero(matched[live] >= self.length)
            at = offsets[live[whole]] + sizes[live[whole]] - step
            found[at] = self.least[np.searchsorted(self.openings, target[whole], "right") - 1]
        return found, offsets


def found_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` stand in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def earlier_copies(answers: list[Row]) -> dict[bytes, int]:
    """Smallest id of each text that stands in several documents, by its digest."""
    return {bytes(a.digest): a.first for a in answers if a.digest is not None}


def digest_of(data: bytes) -> bytes:
    return md5(data, usedforsecurity=False).digest()


def chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Documents with their texts unpacked, about CHUNK_BYTES at a time."""
    chunk, size = [], 0
    for doc_id, i, length, packed in rows:
        chunk.append((doc_id, i, pa.decompress(packed, length, "lz4", asbytes=True) if length else b""))
        size += length
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def searched(rows: list[tuple], copies: dict[bytes, int], length: int) -> Iterator[tuple[int, bytes]]:
    """Id and text of the documents that are long enough and no copies of earlier ones."""
    for _, i, data in rows:
        if len(data) >= length and copies.get(digest_of(data), i) >= i:
            yield i, data


def copied_texts(rows: RDD, length: int) -> DataFrame:
    """``part, digest, first`` of the texts that stand under several ids."""

    def digests(part: int, own: Iterable[tuple], _: list[Row]) -> Iterator[tuple]:
        ids: dict[bytes, tuple[int, int]] = {}
        for chunk in chunks(own):
            for _, i, data in chunk:
                if len(data) >= length:
                    least, most = ids.get(key := digest_of(data), (i, i))
                    ids[key] = min(least, i), max(most, i)
        yield from ((part, key, least, most) for key, (least, most) in ids.items())

    texts = save(in_place(rows, digests, "part int, digest binary, least long, most long"), "text-digests")
    several = texts.groupBy("digest").agg(F.min("least").alias("first"), F.max("most").alias("last")).where("first < last")
    return save(texts.join(several, "digest").select("part", "digest", "first"), "copied-texts")


def shared_segments(rows: RDD, copies: DataFrame, size: int, length: int) -> DataFrame:
    """``part, anchor, name, segment, least, most``: segments whose anchor may stand in another document too.

    Each distinct one stands once per chunk of a partition, with the smallest and the
    greatest id that has it there.  Anchors are compared by their bucket and
    32 more bits, so a few that stand in one document only come along.
    """
    buckets = size // BUCKET_BYTES + 1

    def key(anchor: np.ndarray) -> np.ndarray:
        bits = anchor.view(np.uint64)
        return (bits >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | bits & np.uint64(0xFFFFFFFF)

    def anchors(part: int, own: Iterable[tuple], answers: list[Row]) -> Iterator[tuple]:
        copies = earlier_copies(answers)
        for chunk in chunks(own):
            keys = [np.unique(key(segments(data, length)[2])) for _, data in searched(chunk, copies, length)]
            if not keys:
                continue
            keys, n = np.unique(np.concatenate(keys), return_counts=True)
            # Twice is as good as often.
            keys = np.repeat(keys, np.minimum(n, 2))
            bucket, at = np.unique(keys >> np.uint64(32), return_index=True)
            yield from ((part, b, k.astype(np.uint32).tobytes()) for b, k in zip(bucket.tolist(), np.split(keys, at[1:])))

    def repeated(group: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint32) for k in group["keys"].to_pylist()]
        every = np.sort(np.concatenate(lists))
        several = np.unique(every[1:][every[1:] == every[:-1]])
        kept = [np.unique(k[found_in(k, several)]).tobytes() for k in lists]
        return group.set_column(group.schema.get_field_index("keys"), "keys", pa.array(kept, pa.binary()))

    def pick(part: int, own: Iterable[tuple], answers: list[Row]) -> Iterator[tuple]:
        wanted = [np.frombuffer(a["keys"], np.uint32).astype(np.uint64) | np.uint64(a.bucket << 32) for a in answers if a["keys"] is not None]
        wanted, copies = np.unique(np.concatenate([np.empty(0, np.uint64), *wanted])), earlier_copies(answers)
        for chunk in chunks(own):
            texts, found = [], [np.empty((6, 0), np.int64)]
            for i, data in searched(chunk, copies, length):
                start, end, anchor, name = segments(data, length)
                at = np.flatnonzero(found_in(key(anchor), wanted))
                found.append(np.stack((name[at], np.full(len(at), i), anchor[at], np.full(len(at), len(texts)), start[at], end[at])))
                texts.append(data)
            found = np.concatenate(found, axis=1)
            if not found.size:
                continue
            found = found[:, np.lexsort(found[1::-1])]
            new = np.flatnonzero(np.concatenate(([True], found[0, 1:] != found[0, :-1])))
            name, least, anchor, text, start, end = found[:, new]
            most = found[1, np.append(new[1:], found.shape[1]) - 1]
            for a, n, t, begin, stop, low, high in zip(*[c.tolist() for c in (anchor, name, text, start, end, least, most)]):
                yield part, a, n, texts[t][begin:stop], low, high

    asked = in_place(rows, anchors, "part int, bucket long, keys binary", copies)
    wanted = asked.groupBy("bucket").applyInArrow(repeated, "part int, bucket long, keys binary")
    return in_place(rows, pick, "part int, anchor long, name long, segment binary, least long, most long", copies.unionByName(wanted, allowMissingColumns=True))


def first_holders(found: DataFrame, length: int) -> DataFrame:
    """Which windows of the segments in ``found`` stand under a smaller id, by ``part``.

    Four lists of equal length, as bytes: the segment's ``names``, the place
    of the first window in it (``offsets``), how many windows follow each
    other (``counts``), and the smallest id that has them (``firsts``).
    """
    slices = save(found.groupBy("anchor").agg(F.ceil(F.count("*") / SLICE).alias("slices")).where("slices > 1"), "slices")
    own = F.pmod("name", F.coalesce("slices", F.lit(1)))
    # A task indexes slice i and streams slice j.
    meetings = F.expr("""array_union(transform(sequence(0L, coalesce(slices, 1L) - 1), k -> struct(own as i, k as j)),
        transform(sequence(0L, coalesce(slices, 1L) - 1), k -> struct(k as i, own as j)))""")
    rows = (found.join(broadcast_if_small(slices), "anchor", "left").withColumn("own", own)
            .select("anchor", "name", "segment", "part", "least", "most", "own", F.inline(meetings)))

    def solve(group: pa.Table) -> np.ndarray:
        """Part, name, offset, count and first id of each stretch of windows."""
        anchor, name, part, least, most, own, i, j = (group[c].to_numpy() for c in ("anchor", "name", "part", "least", "most", "own", "i", "j"))
        held, asked = np.flatnonzero(own == i), np.flatnonzero(own == j)
        held = held[np.lexsort((least[held], name[held]))]
        held = held[np.unique(name[held], return_index=True)[1]]
        queries, query = np.unique(name[asked], return_index=True)
        query = asked[query]
        # A segment that is the only one of its anchor has no other windows to be compared with.
        kinds, n = np.unique(anchor[held], return_counts=True)
        several = kinds[n > 1]
        alone = (i[query] == j[query]) & ~found_in(anchor[query], several)
        windows = np.array([len(s) for s in group["segment"].take(pa.array(query)).to_pylist()], np.int64) - length + 1
        stretches = [np.stack((np.flatnonzero(alone), np.zeros(alone.sum(), np.int64), windows[alone],
                               least[held][np.searchsorted(name[held], queries[alone])]))]
        met = np.flatnonzero(~alone)
        indexed = held[found_in(anchor[held], several) | (i[held] != j[held])] if len(met) else held[:0]
        if len(indexed):
            text = lambda at: group["segment"].take(pa.array(at)).to_pylist()
            firsts, offsets = RunLengthIndex(text(indexed), least[indexed], length).smallest_ids(text(query[met]))
            new = firsts[1:] != firsts[:-1]
            new[offsets[1:-1] - 1] = True
            start = np.flatnonzero(np.concatenate(([True], new)))
            of = np.searchsorted(offsets, start, "right") - 1
            stretches.append(np.stack((met[of], start - offsets[of], np.diff(np.append(start, len(firsts))), firsts[start])))
        stretches = np.concatenate(stretches, axis=1)
        stretches = stretches[:, np.argsort(stretches[0], kind="stable")]
        # Every partition that has the segment gets its stretches, unless all ids there are smaller.
        of = np.searchsorted(queries, name[asked])
        begin, end = (np.searchsorted(stretches[0], of, side) for side in ("left", "right"))
        row = np.repeat(np.arange(len(asked)), end - begin)
        at = np.arange(len(row)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[row]
        out = np.stack((part[asked][row], name[asked][row], *stretches[1:, at]))
        return out[:, out[4] < most[asked][row]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, out = [], 0, [np.empty((5, 0), np.int64)]
        for batch in batches:
            waiting.append(batch)
            size += batch["segment"].nbytes
            if size < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            keys = [table[c].to_numpy() for c in ("anchor", "i", "j")]
            ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            sizes = np.cumsum([len(s) for s in table["segment"].to_pylist()])
            done = 0
            while len(at := ends[(ends > done) & (sizes[ends - 1] - (sizes[done - 1] if done else 0) >= INDEX_BYTES)]):
                out.append(solve(table.slice(done, at[0] - done)))
                done = int(at[0])
            waiting = table.slice(done).combine_chunks().to_batches()
            size = int(sizes[-1] - (sizes[done - 1] if done else 0))
        if waiting:
            out.append(solve(pa.Table.from_batches(waiting)))
        out = np.concatenate(out, axis=1)
        out = out[:, np.lexsort((out[1], out[0]))]
        part, at = np.unique(out[0], return_index=True)
        lists = {n: pa.array([v.astype(t).tobytes() for v in np.split(out[k], at[1:])][:len(part)], pa.binary())
                 for k, (n, t) in enumerate((("names", np.int64), ("offsets", np.int32), ("counts", np.int32), ("firsts", np.int64)), 1)}
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *lists.values()], names=["part", *lists])

    return (rows.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
            .mapInArrow(search, "part int, names binary, offsets binary, counts binary, firsts binary"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (binary) for every row of ``docs``.

    Strings are judged on the input, not on what is left of it, and never
    reach across documents.  A null text is empty.  Rows without an id come
    after all others; rows with equal ids do not affect each other.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(doc_id, F.lit(NO_ID)).cast("long").alias("id"),
                        F.coalesce(text, F.lit("")).cast("binary").alias("data"))
    size = keyed.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    rows = keyed.rdd.map(lambda r: (r[0], r[1], len(r[2]), pa.compress(bytes(r[2]), "lz4", asbytes=True)))
    copies = copied_texts(rows, length)
    found = save(shared_segments(rows, copies, size, length), "segments")
    marks = save(first_holders(found, length), "repeated-windows")
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept", BinaryType())])

    def cut(_: int, own: Iterable[tuple], answers: list[Row]) -> Iterator[tuple]:
        copies = earlier_copies(answers)
        lists = [[np.frombuffer(a[n], t) for a in answers if a.names is not None]
                 for n, t in (("names", np.int64), ("offsets", np.int32), ("counts", np.int32), ("firsts", np.int64))]
        names, offsets, counts, firsts = (np.concatenate([np.empty(0, np.int64), *arrays]) for arrays in lists)
        order = np.argsort(names)
        names, offsets, counts, firsts = names[order], offsets[order], counts[order], firsts[order]
        for chunk in chunks(own):
            for doc_id, i, data in chunk:
                if len(data) >= length and copies.get(digest_of(data), i) < i:
                    yield doc_id, len(data), len(data), 1, b""
                    continue
                start, _, _, name = segments(data, length)
                begin, end = (np.searchsorted(names, name, side) for side in ("left", "right"))
                n = end - begin
                at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
                start, at = np.repeat(start, n)[firsts[at] < i], at[firsts[at] < i]
                if not len(at):
                    yield doc_id, len(data), 0, 0, data
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start + offsets[at], 1)
                np.add.at(change, start + offsets[at] + counts[at] + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))
                yield doc_id, len(data), int(gone.sum()), int(spans), np.frombuffer(data, np.uint8)[~gone].tobytes()

    return in_place(rows, cut, schema, copies.unionByName(marks, allowMissingColumns=True))
