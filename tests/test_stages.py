"""Saved feature blocks are reused while their inputs stay the same, and rebuilt when they change."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from ledgerline.plans import matrix
from ledgerline.plans.matrix import feature_block
from ledgerline.plans.stages import contents, refresh_blocks, stage_ranges
from ledgerline.sources.tables import Tables


def test_contents_ignore_order_but_not_values_repeats_or_the_place_of_nulls(spark):
    rows = [(1, None), (None, 1), (2, 3), (2, 3)]
    table = lambda r: spark.createDataFrame(r, "a int, b int")
    known = contents(table(rows))
    assert contents(table(rows[::-1]).repartition(3).select("b", "a")) == known
    others = [rows[:3], [*rows, (2, 3)], [(1, None), (1, None), (2, 3), (2, 3)], [(1, None), (None, 2), (2, 3), (2, 3)], []]
    assert all(contents(table(r)) != known for r in others)


def test_only_changed_blocks_are_rebuilt(spark, tmp_path):
    folder, store = os.path.join(data_dir(), "sf0.001"), f"{tmp_path}/store"
    first = refresh_blocks(spark, Tables(spark, folder), store)
    assert all(s.rebuilt for s in first.values())

    class FewerCards(Tables):
        def get(self, table):
            rows = super().get(table)
            return rows.where("MONTHS_BALANCE < -3") if table == "credit_card_balance" else rows

    changed = refresh_blocks(spark.newSession(), FewerCards(spark, folder), store)
    assert [n for n, s in changed.items() if s.rebuilt] == ["credit_card"]
    assert all(s.folder == first[n].folder for n, s in changed.items() if n != "credit_card")
    again = refresh_blocks(spark, FewerCards(spark, folder), store)
    assert again["credit_card"].folder == changed["credit_card"].folder and not any(s.rebuilt for s in again.values())

    cards = {"cards": changed["credit_card"]}
    fresh = feature_block(FewerCards(spark, folder), "credit_card").toPandas()
    found = stage_ranges(spark, cards).toPandas().set_index("column_name")
    assert set(found.index) == set(fresh.columns) - {"SK_ID_CURR"} and found["rebuilt"].all() and (found["rows"] == len(fresh)).all()
    for name, row in found.iterrows():
        values = fresh[name].dropna().astype(float)
        assert row.filled == len(values)
        assert not len(values) or (row.min_value, row.max_value) == pytest.approx((values.min(), values.max()), abs=1e-9)


def test_matrix_is_assembled_from_saved_blocks(spark, monkeypatch):
    block = spark.range(3).withColumnRenamed("id", "SK_ID_CURR")
    monkeypatch.setattr(matrix, "feature_blocks", lambda tables, corrected=False: {"application": block})
    monkeypatch.setattr(matrix, "assemble", lambda blocks: blocks["application"])
    built = matrix.build_matrix(Tables(spark, "unused"))
    assert built.inputFiles()
    assert sorted(r[0] for r in built.collect()) == [0, 1, 2]
