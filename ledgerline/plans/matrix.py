"""The applicant feature matrix: every block joined to the applications.

The five history blocks are left-joined to the application block on
``SK_ID_CURR`` (each block is unique on it), then the history ratios and
the same-ratio peer statistics are added.  Every block is saved first: the
peer statistics read the joined blocks several times, and a single plan of
all blocks would take most of a driver's memory.  ``materialize_matrix``
also saves the result, so that training reads a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.shape import attach
from ledgerline.plans import application, bureau, credit_card, cross, installments, pos_cash
from ledgerline.plans import previous
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables, read_stage, write_stage

KEY = "SK_ID_CURR"


BLOCK_BUILDERS = {
    "application": lambda t, c: application.application_features(
        t.application_train, t.application_test, c),
    "bureau": lambda t, c: bureau.bureau_features(t.bureau, t.bureau_balance, c),
    "previous": lambda t, c: previous.previous_features(
        t.previous_application, t.installments_payments, corrected=c),
    "pos_cash": lambda t, c: pos_cash.pos_cash_features(t.pos_cash_balance, c),
    "installments": lambda t, c: installments.installments_features(t.installments_payments, c),
    "credit_card": lambda t, c: credit_card.credit_card_features(t.credit_card_balance),
}


def feature_block(tables: Tables, name: str, corrected: bool = False) -> DataFrame:
    """One per-applicant block by stage name."""
    return BLOCK_BUILDERS[name](tables, corrected)


def feature_blocks(tables: Tables, corrected: bool = False) -> dict[str, DataFrame]:
    """The six per-applicant blocks, by stage name."""
    return {name: feature_block(tables, name, corrected) for name in BLOCK_BUILDERS}


def assemble(blocks: dict[str, DataFrame]) -> DataFrame:
    """Join the history blocks to the application block, add cross features."""
    base = blocks["application"]
    history = [blocks[n] for n in ("bureau", "previous", "pos_cash", "installments",
                                   "credit_card")]
    df = attach(base, history, KEY)
    df = cross.with_history_ratios(df)
    return cross.with_ratio_peer_stats(df)


def save_blocks(spark: SparkSession, tables: Tables, corrected: bool = False
                ) -> dict[str, str]:
    """Write each block to its own new stage folder; returns the folders."""
    folders = {}
    for name, block in feature_blocks(tables, corrected).items():
        folders[name] = write_stage(block, run_folder(spark, "stages", name, tables.folder))
    return folders


def load_blocks(spark: SparkSession, folders: dict[str, str]) -> dict[str, DataFrame]:
    """Read saved blocks back, with no recomputation of their sources."""
    return {name: read_stage(spark, path) for name, path in folders.items()}


def build_matrix(tables: Tables, corrected: bool = False) -> DataFrame:
    """The matrix over blocks that are computed once and saved."""
    return assemble(load_blocks(tables.spark, save_blocks(tables.spark, tables, corrected)))


def materialize_matrix(spark: SparkSession, tables: Tables, corrected: bool = False
                       ) -> DataFrame:
    """Build the matrix, write it to a new stage folder and read it back."""
    path = run_folder(spark, "stages", "matrix", tables.folder)
    write_stage(build_matrix(tables, corrected), path)
    return read_stage(spark, path)
