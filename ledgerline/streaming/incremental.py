"""Per-key summaries kept current while rows arrive as a stream.

A table folder is consumed with Structured Streaming (``readStream``, new
files become new micro-batches).  A streaming aggregation holds the running
state per key in Spark's state store; in ``update`` mode every micro-batch
emits the keys it changed, and ``foreachBatch`` writes them to
``<updates>/batch=<id>/attempt=<uuid>``.  The current state is, per key,
the row of the newest batch that changed it.

Restarts resume from the checkpoint (offsets and state), so no row is lost
or applied twice.  A batch replayed after a failure is written to a new
attempt folder with the same content; readers use one complete attempt per
batch and ignore what a failed write left behind.
Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import stable_folder
from ledgerline.sources.schemas import schema_of

# Layout version of the streaming state and update folders; bump it when an
# aggregation changes, so a restart never resumes from incompatible state.
STATE_VERSION = "v1"

# A backlog is taken in large batches; each one costs a round of jobs.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, folder: str, table: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read a table of ``folder`` as a stream of appended files.

    Works for ``<table>.parquet`` as a folder of part files or as one file.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = (spark.readStream.schema(schema_of(table))
              .option("maxFilesPerTrigger", files_per_batch))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def run_to_date(spark: SparkSession, aggregated: DataFrame, name: str, source: str
                ) -> str:
    """Process every available row of the stream, then stop; returns the updates folder.

    The checkpoint and update folders depend only on ``name`` and the source
    folder, so a later run continues where an earlier one stopped.
    """
    root = stable_folder(spark, f"streams/{STATE_VERSION}", name, source)
    return process_to_date(aggregated, root, lambda batch: batch, "update")


def process_to_date(stream: DataFrame, root: str, process: Callable[[DataFrame], DataFrame], mode: str = "append") -> str:
    """Write ``process`` of every new micro-batch below ``root``; returns the updates folder.

    Progress is kept below ``root`` too.
    """
    updates = f"{root}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        process(batch).write.parquet(f"{updates}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    query = (stream.writeStream.outputMode(mode)
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return updates


def complete_attempts(spark: SparkSession, updates: str) -> list[str]:
    """One attempt folder for each batch, among those whose write ended well."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{updates}/batch=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    attempts = sorted(status.getPath().getParent().toString() for status in found)
    return list({path.rsplit("/", 1)[0]: path for path in attempts}.values())


def current_state(spark: SparkSession, updates: str, key: str, columns: Sequence[str]
                  ) -> DataFrame:
    """Per key, the values written by the newest batch (one complete attempt per batch)."""
    committed = spark.read.option("basePath", updates).parquet(*complete_attempts(spark, updates))
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch")).alias("_v")
    return committed.groupBy(key).agg(latest).select(key, *[F.col(f"_v.{c}").alias(c)
                                                           for c in columns])


def incremental_summary(spark: SparkSession, folder: str, table: str, key: str,
                        aggregates: Sequence[Column], name: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep ``aggregates`` per ``key`` current over a streamed table."""
    stream = stream_table(spark, folder, table, files_per_batch)
    aggregated = stream.groupBy(key).agg(*aggregates)
    columns = [c for c in aggregated.columns if c != key]
    updates = run_to_date(spark, aggregated, name, folder)
    return current_state(spark, updates, key, columns)
