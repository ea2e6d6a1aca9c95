"""Packing of tokenised documents into training sequences of one length.

Every task keeps a fixed number of open windows.  A document goes into the
open window it fits most tightly.  When it fits none, the fullest window is
closed and a new one opened.  Documents longer than a window fill windows of
their own first, and a window that would be closed with more than SPARE free
places takes the head of the next document, so padding stays small whatever
the lengths are.  Windows still open at the end of a task meet those of other
tasks in ever fewer tasks, until the last one closes them all.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from ledgerline.llm.tables import save

WINDOW = 2048
OPEN_WINDOWS = 64
# Free places that a window may be closed with.
SPARE = 16
# So many tasks leave their open windows to one task of the next pass.
MERGED_TASKS = 16
# Different words a Python worker remembers.
REMEMBERED = 1_000_000
# Characters of text that are split into words at once.
SPLIT_CHARS = 2_000_000

# Document, first token in it, tokens (four bytes each), tokens of the whole document.
Piece = tuple[object, int, bytes, int]


class Letters(dict):
    """What the vocabulary calls each letter; "\\0" for one that is not a single letter there."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))
        self[code] = name = pieces[0][0] if len(pieces) == 1 else "\0"
        return name


class WordEncoder(dict):
    """Little-endian 32-bit token ids of every word asked for.

    Exact for tokenizers that drop white space and lower-case their input:
    no token then reaches across white space, nor from a letter to the marks
    at the end of a word, an apostrophe apart.
    """

    MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, specification: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(specification)
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(self.MARKS)
        # The name of a special token stays in one piece.
        if len(stem) < len(text) and stem[-1:].isalpha() and "<|" not in text:
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            # A word of letters is one entry for the vocabulary, with nothing left to split.
            named = text.translate(self.letters) if text.isalpha() and is_normalized("NFC", text) else "\0"
            found = self.tokenizer.encode(text, add_special_tokens=False).ids if "\0" in named else [t.id for t in self.model.tokenize(named)]
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        # A special token's name keeps its case.
        return [b"".join(map(self.__getitem__, (d if b"<|" in d else d.lower()).split())) for d in data]


@lru_cache(maxsize=1)
def word_encoder(specification: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(specification)


class OpenWindows:
    """At most ``most`` partly filled windows of ``length`` tokens."""

    def __init__(self, length: int, most: int, spare: int):
        self.length, self.most, self.spare = length, most, spare
        # Free places and number of each window, the fullest first.
        self.room: list[tuple[int, int]] = []
        self.content: dict[int, list[Piece]] = {}
        self.opened = 0

    def put(self, room: int, window: int, piece: Piece) -> list[list[Piece]]:
        """Add a piece to a window taken out of ``room``; a full window is returned, others go back."""
        self.content.setdefault(window, []).append(piece)
        left = room - len(piece[2]) // 4
        if left:
            insort(self.room, (left, window))
            return []
        return [self.content.pop(window)]

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Place one piece, cut where needed; returns the windows that this closes."""
        closed = []
        while piece[2]:
            doc, start, ids, total = piece
            size = len(ids) // 4
            at = bisect_left(self.room, (size,))
            if size < self.length and at < len(self.room):
                return closed + self.put(*self.room.pop(at), piece)
            if size >= self.length or len(self.room) < self.most:
                room, window = self.length, self.opened
                self.opened += 1
            elif self.room[0][0] > self.spare:
                room, window = self.room.pop(0)
            else:
                closed.append(self.content.pop(self.room.pop(0)[1]))
                continue
            closed += self.put(room, window, (doc, start, ids[:4 * room], total))
            piece = doc, start + room, ids[4 * room:], total
        return closed


def pack_pieces(groups: Iterable[list[Piece]], length: int, most: int, last: bool) -> Iterator[tuple[list[list[Piece]], bool]]:
    """Windows filled from ``groups``, each list with whether they are closed.

    The ``last`` task also closes what is left: one window is filled after
    the other, and only the final one has room.
    """
    windows = OpenWindows(length, most, SPARE)
    for group in groups:
        yield [w for piece in group for w in windows.place(piece)], True
    if last:
        rest = OpenWindows(length, 1, 0)
        yield [w for window in windows.content.values() for piece in window for w in rest.place(piece)], True
        yield list(rest.content.values()), True
    else:
        yield list(windows.content.values()), False


def pack_sequences(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_token: int = 1,
                   length: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` for every piece of every row of ``docs``.

    ``tokenizer`` is the specification of a tokenizer that drops white space
    and lower-cases (the content of its JSON file).  ``end_token`` follows
    each document.  ``start`` counts the document's tokens before the piece,
    ``offset`` those before it in its sequence; ``ids`` holds little-endian
    32-bit token ids.  A null or blank text is its end token alone.  Rows
    with equal ids are packed as documents of their own.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), *[StructField(n, LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")],
                         StructField("closed", BooleanType()), StructField("ids", BinaryType())])
    end = np.array([end_token], "<u4").tobytes()

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            sizes = np.cumsum(batch["chars"].to_numpy()) // SPLIT_CHARS
            for group in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes)) + 1):
                rows = batch.slice(group[0], len(group)) if len(group) else batch
                encoded = (ids + end for ids in encoder.encode(rows["text"].to_pylist()))
                yield [(doc, 0, ids, len(ids) // 4) for doc, ids in zip(rows["doc_id"].to_pylist(), encoded)]

    def left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        for batch in batches:
            yield list(zip(*[batch[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")]))

    def packer(read, number: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = batches_schema.names
            sequence = (number << 25 | TaskContext.get().partitionId()) << 32
            for windows, closed in pack_pieces(read(batches), length, open_windows, last):
                rows = []
                for window in windows:
                    offset = 0
                    for doc, start, ids, total in window:
                        rows.append((doc, start, len(ids) // 4, total, sequence, offset, closed, ids))
                        offset += len(ids) // 4
                    sequence += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), batches_schema.types)], names=names)
        return pack

    from pyspark.sql.pandas.types import to_arrow_schema
    batches_schema = to_arrow_schema(schema)
    passes = [save(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.length(text), F.lit(0)).alias("chars"))
               .mapInArrow(packer(tokenised, 0, False), schema), "sequences")]
    last = False
    while not last:
        rest = passes[-1].where("not closed")
        tasks = -(-rest.where("offset = 0").count() // (open_windows * MERGED_TASKS))
        last = tasks <= 1
        passes.append(save(rest.coalesce(max(tasks, 1)).mapInArrow(packer(left_over, len(passes), last), schema), "sequences"))
    return reduce(DataFrame.union, [p.where("closed") for p in passes]).drop("closed")
