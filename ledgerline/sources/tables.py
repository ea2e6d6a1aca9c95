"""Readers for the input tables and stage folders.

Tables are read with their declared schema from one folder, as Parquet (the
default) or as header CSV.  ``Tables`` is a lazy holder: a table is only
scanned when a plan uses it, and Catalyst prunes its columns and pushes
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.schemas import TABLE_DDL, schema_of

TABLE_NAMES = tuple(TABLE_DDL)

# File stems of the CSV export, where they differ from the logical
# table names.
CSV_FILE_NAMES = {
    "pos_cash_balance": "POS_CASH_balance",
}


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet",
               file_name: str | None = None) -> DataFrame:
    """Read one table from ``folder`` with its declared schema.

    ``fmt`` is ``parquet`` (``<folder>/<table>.parquet``) or ``csv``
    (``<folder>/<table>.csv`` with a header row).
    """
    schema = schema_of(table)
    folder = folder.rstrip("/")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{folder}/{file_name or table}.parquet")
    if fmt == "csv":
        stem = file_name or CSV_FILE_NAMES.get(table, table)
        return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
                .csv(f"{folder}/{stem}.csv"))
    raise ValueError(f"unknown format {fmt!r}")


def files_state(spark: SparkSession, folder: str, tables: tuple[str, ...] = TABLE_NAMES) -> str:
    """Changes whenever a file of one of the tables is added, removed or rewritten.

    Compares names, sizes and times of the files; none is read.
    """
    paths = [f"{folder.rstrip('/')}/{t}.parquet" for t in tables]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select(F.xxhash64("path", "modificationTime", "length").alias("h")))
    state = files.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor("h"), F.lit(0)).alias("h")).first()
    return f"{state['n']}-{state['h'] & (2**64 - 1):016x}"


@dataclass
class Tables:
    """The eight related tables of one data folder.

    ``row_limit`` keeps only the first rows of every file, the quick trial
    mode of the feature build; ``None`` (the default) reads whole tables.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    row_limit: int | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def get(self, table: str) -> DataFrame:
        if table not in self._cache:
            df = read_table(self.spark, self.folder, table, self.fmt)
            if self.row_limit is not None:
                df = df.limit(self.row_limit)
            self._cache[table] = df
        return self._cache[table]

    @property
    def application_train(self) -> DataFrame:
        return self.get("application_train")

    @property
    def application_test(self) -> DataFrame:
        return self.get("application_test")

    @property
    def bureau(self) -> DataFrame:
        return self.get("bureau")

    @property
    def bureau_balance(self) -> DataFrame:
        return self.get("bureau_balance")

    @property
    def previous_application(self) -> DataFrame:
        return self.get("previous_application")

    @property
    def pos_cash_balance(self) -> DataFrame:
        return self.get("pos_cash_balance")

    @property
    def installments_payments(self) -> DataFrame:
        return self.get("installments_payments")

    @property
    def credit_card_balance(self) -> DataFrame:
        return self.get("credit_card_balance")


def write_stage(df: DataFrame, path: str) -> str:
    """Save a feature block losslessly as Parquet in a new folder ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return path


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved feature block; no recomputation of its sources."""
    return spark.read.parquet(path)


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, which gives later steps a short plan."""
    return read_stage(df.sparkSession, write_stage(df, path))
