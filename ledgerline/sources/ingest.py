"""Loading of delimited source files into typed tables, with damaged lines set aside."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.sources.schemas import schema_of
from ledgerline.sources.tables import saved

DAMAGED = "_damaged_line"
# Quotes inside quoted text are doubled; blanks belong to the text; an empty
# text is a pair of quotes and a missing value is nothing at all, for which the
# parser puts a character that no text holds.
FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\0", "emptyValue": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@dataclass
class Ingest:
    tables: dict[str, DataFrame]
    damaged: DataFrame    # table_name, file_name, line
    report: DataFrame     # table_name, column_name, column_type, rows, missing


def ingest_files(spark: SparkSession, files: Mapping[str, str], folder: str) -> Ingest:
    """Save the table in each of ``files`` (table name and path) as Parquet below the new folder ``folder``.

    Values are read with the declared types of their table, and NaN becomes
    NULL.  A line with too few or too many fields, or with one that does not
    fit its type, is kept with its file's name and reaches no table.
    """
    tables, damaged, reports = {}, [], []
    for name, path in files.items():
        schema = schema_of(name)
        lines = (spark.read.schema(StructType([*schema.fields, StructField(DAMAGED, StringType())]))
                 .options(**FORMAT, mode="PERMISSIVE", columnNameOfCorruptRecord=DAMAGED).csv(path))
        # Each file is parsed once.
        lines = saved(lines.select("*", F.when(F.col(DAMAGED).isNotNull(), F.col("_metadata.file_path")).alias("_file")), f"{folder}/lines/{name}")
        values = [F.nanvl(f.name, F.lit(None).cast("double")).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in schema]
        tables[name] = table = saved(lines.where(F.col(DAMAGED).isNull()).select(*values), f"{folder}/tables/{name}.parquet")
        damaged.append(lines.where(F.col(DAMAGED).isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_file").alias("file_name"), F.col(DAMAGED).alias("line")))
        counts = table.agg(F.count("*").alias("_rows"), *[F.count(f.name).alias(f.name) for f in schema])
        reports.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                     F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f.name)).alias("missing")) for f in schema]))))
    return Ingest(tables, saved(reduce(DataFrame.union, damaged), f"{folder}/damaged"), reduce(DataFrame.union, reports))
