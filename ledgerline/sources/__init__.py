"""Input tables (declared schemas, Parquet/CSV readers) and stage folders."""

from ledgerline.sources.schemas import DOCUMENT_FLAGS, TABLE_DDL, schema_of
from ledgerline.sources.tables import (TABLE_NAMES, Tables, read_stage, read_table,
                                       write_stage)

__all__ = ["DOCUMENT_FLAGS", "TABLE_DDL", "TABLE_NAMES", "Tables", "read_stage", "read_table",
           "schema_of", "write_stage"]
