"""Feature blocks that outlive a session: saved with a record of their inputs, rebuilt only when those change.

A store is a folder that every node can reach.  Each block is written to a
new folder in it; afterwards a record names that folder and the contents of
the tables the block was built from.  A run that is lost halfway leaves no
record, so its unfinished folder is never read.  Older folders stay.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.matrix import feature_block
from ledgerline.sources.tables import Tables, read_stage, write_stage

BLOCK_INPUTS = {
    "application": ("application_train", "application_test"),
    "bureau": ("bureau", "bureau_balance"),
    "previous": ("previous_application", "installments_payments"),
    "pos_cash": ("pos_cash_balance",),
    "installments": ("installments_payments",),
    "credit_card": ("credit_card_balance",),
}
RECORD = "block string, inputs string, folder string, saved_at long"


@dataclass
class Stage:
    """A saved feature block, and whether this run had to build it."""

    folder: str
    rebuilt: bool


def contents(table: DataFrame) -> str:
    """Rows of a table and a sum of their hashes: equal for the same rows in any order and any files.

    Columns count with their names, and a null counts by its place.
    """
    columns = sorted(table.columns)
    row = F.xxhash64(*[c for name in columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())])
    found = table.agg(F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("hashes")).first()
    return f"{','.join(columns)}:{found['rows']}:{found['hashes']}"


def recorded(spark: SparkSession, store: str) -> dict[str, tuple[str, str]]:
    """Inputs and folder of the block saved last, by name; nothing for a new store."""
    try:
        records = spark.read.schema(RECORD).json(f"{store}/records")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = records.groupBy("block").agg(F.max_by(F.struct("inputs", "folder"), F.struct("saved_at", "folder")).alias("last"))
    return {r["block"]: (r["last"]["inputs"], r["last"]["folder"]) for r in newest.collect()}


def refresh_blocks(spark: SparkSession, tables: Tables, store: str) -> dict[str, Stage]:
    """The six feature blocks of ``tables`` from ``store``; those whose inputs have changed are built and saved first.

    Every input is read once to tell whether it has changed.  ``store``
    should hold blocks of one version of the feature definitions only.
    """
    store = store.rstrip("/")
    known, state = recorded(spark, store), {}
    stages = {}
    for block, inputs in BLOCK_INPUTS.items():
        for name in inputs:
            if name not in state:
                state[name] = contents(tables.get(name))
        now = json.dumps({name: state[name] for name in inputs}, sort_keys=True)
        before, folder = known.get(block, (None, None))
        if before != now:
            folder = write_stage(feature_block(tables, block), f"{store}/{block}/{uuid.uuid4().hex}")
            spark.createDataFrame([(block, now, folder, time.time_ns())], RECORD).coalesce(1).write.mode("append").json(f"{store}/records")
        stages[block] = Stage(folder, before != now)
    return stages


def stage_ranges(spark: SparkSession, stages: Mapping[str, Stage], key: str = "SK_ID_CURR") -> DataFrame:
    """One row per stage and column: whether it was rebuilt, its rows, values that are not null, and their range.

    Magnitudes below 1e-9 become 0.
    """
    reports = []
    for name, stage in stages.items():
        block = read_stage(spark, stage.folder)
        columns = [c for c in block.columns if c != key]
        value = lambda c: F.when(F.abs(F.col(f"`{c}`")) < 1e-9, 0.0).otherwise(F.col(f"`{c}`").cast("double"))
        totals = block.agg(F.count("*").alias("rows"), *[
            F.struct(F.lit(c).alias("column_name"), F.count(f"`{c}`").alias("filled"), F.min(value(c)).alias("min_value"), F.max(value(c)).alias("max_value")).alias(f"c{i}")
            for i, c in enumerate(columns)])
        reports.append(totals.select(F.lit(name).alias("stage"), F.lit(stage.rebuilt).alias("rebuilt"), "rows",
                                     F.inline(F.array(*[f"c{i}" for i in range(len(columns))]))))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out.select("stage", "column_name", "rebuilt", "rows", "filled", "min_value", "max_value")
