"""Input tables, working tables and row keys shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import shared_dir


# A partition of texts is streamed in so many pieces, each of about so many bytes; a larger rest comes as one.
PIECES = 10_000
PIECE_BYTES = 16_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage of results that several later steps read: a lost
    executor costs a reread of files, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ledgerline/text/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_place(rows: RDD, work: Callable[[int, Iterable, list[Row]], Iterator[tuple]], schema: StructType | str,
             answers: DataFrame | None = None) -> DataFrame:
    """What ``work`` makes of each partition of ``rows``: its number, its rows and the ``answers`` whose ``part`` is that number.

    Only the answers are exchanged, so long texts can take part in several
    exchanges of short keys without being moved.  The last field of a row is
    its packed text.
    """

    def pieces(own: Iterator[tuple]) -> Iterator[list[tuple]]:
        """PIECES lists, as only partitions of equal length can be zipped."""
        piece, size, left = [], 0, PIECES - 1
        for row in own:
            piece.append(row)
            size += len(row[-1])
            if size >= PIECE_BYTES and left:
                yield piece
                piece, size, left = [], 0, left - 1
        yield piece
        yield from ([] for _ in range(left))

    def together(part: int, pairs: Iterator[tuple[list[tuple], list[Row]]]) -> Iterator[tuple]:
        own, theirs = next(pairs)
        return work(part, chain(own, chain.from_iterable(piece for piece, _ in pairs)), theirs)
    if answers is None or not rows.getNumPartitions():
        done = rows.mapPartitionsWithIndex(lambda part, own: work(part, own, []))
    else:
        theirs = answers.repartitionById(rows.getNumPartitions(), "part").rdd
        done = (rows.mapPartitions(pieces).zip(theirs.mapPartitions(lambda all_rows: chain([list(all_rows)], ([] for _ in range(PIECES - 1)))))
                .mapPartitionsWithIndex(together))

    return SparkSession.active().createDataFrame(done, schema, verifySchema=False)


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns named by position, and the new name of each.

    Helper columns can then be added without meeting a column of the input.
    """
    names = {c: f"in_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def text_tag(text: str = "text") -> Column:
    """64-bit hash of a text; with the id it names a row.

    Ids may be null or repeated.  Rows with the same id and the same text
    share a key and therefore every result.
    """
    return F.xxhash64(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Ask for a broadcast of ``df`` only when it has at most ``most_rows`` rows.

    A larger table is joined as Spark sees fit.  ``df`` is read twice, so it
    should be a saved table.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
