"""Score bands, drift and file loading against plain Python on small rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerline.plans.reports import expected_loss, feature_drift, score_bands
from ledgerline.sources.ingest import ingest_files
from ledgerline.sources.schemas import schema_of


def test_bands_hold_equal_counts_with_ties_across_their_borders(spark, tmp_path):
    rows = [(i, (i * 7 % 5) / 10, int(i % 3 == 0)) for i in range(23)]
    scores = spark.createDataFrame(rows, "SK_ID_CURR long, PREDICTIONS double, TARGET int").repartition(5)
    found = score_bands(scores, f"{tmp_path}/a").orderBy("band").collect()
    ordered, start = sorted(rows, key=lambda r: (-r[1], r[0])), 0
    for n, band in enumerate(found):
        own = ordered[start:start + (3 if n < 3 else 2)]
        start += len(own)
        assert (band.band, band.rows, band.defaults, band.min_score, band.max_score) == (n + 1, len(own), sum(r[2] for r in own), own[-1][1], own[0][1])
        assert band.default_capture == pytest.approx(sum(r[2] for r in ordered[:start]) / 8)
        assert band.separation == pytest.approx(band.default_capture - sum(1 - r[2] for r in ordered[:start]) / 15)
    assert len(found) == 10 and start == 23
    few = score_bands(scores.where("SK_ID_CURR < 4"), f"{tmp_path}/b").orderBy("band").collect()
    assert [r.rows for r in few] == [1] * 4 and score_bands(scores.where("false"), f"{tmp_path}/c").count() == 0


def test_drift_follows_the_deciles_of_labelled_rows(spark, tmp_path):
    random_ = random.Random(2)
    pick = lambda: random_.choice([None, 0.0, 1e-12, 1.5, 2.5, random_.gauss(0, 3), random_.gauss(5, 1)])
    rows = [(i, random_.choice([0, 1, None]), pick(), random_.choice([-1, 0, 1, 4]), None) for i in range(300)]
    matrix = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x double, code int, empty double")
    found = {r.feature: r for r in feature_drift(matrix, ["x", "code", "empty"], ["code"], f"{tmp_path}/a").collect()}

    def index(column: int, coded: bool) -> float:
        clean = lambda v: None if v is None else 0.0 if abs(np.float32(v)) < 1e-9 else float(np.float32(v))
        base, new = ([clean(r[column]) for r in rows if (r[1] is not None) == side] for side in (True, False))
        known = sorted(v for v in base if v is not None)
        edges = sorted({known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)}) if known else []
        place = lambda v: "none" if v is None else v if coded else sum(e < v for e in edges)
        base, new = [place(v) for v in base], [place(v) for v in new]
        shares = [(max(base.count(b) / len(base), 1e-4), max(new.count(b) / len(new), 1e-4)) for b in {*base, *new}]
        return sum((p - q) * math.log(p / q) for p, q in shares)

    for name, column in (("x", 2), ("code", 3), ("empty", 4)):
        assert found[name].psi == pytest.approx(index(column, name == "code"), abs=1e-9)
    assert found["empty"].base_missing == found["empty"].new_missing == 1.0
    assert feature_drift(matrix.where("TARGET is null"), ["x"], [], f"{tmp_path}/b").first()[1:] == (None, None, None)


def test_damaged_lines_are_set_aside(spark, tmp_path):
    # Deliberately damaged lines: a wrong type, a missing field and one field too many.
    lines = ["SK_ID_BUREAU,MONTHS_BALANCE,STATUS", '1,-1,"a ""quoted"", text\nof two lines "', "2,,", '3,-2,""', "damaged,damaged,damaged", "4,-3", "5,-4,0,1", "6,-5,00", "7,-6, C"]
    (tmp_path / "months.csv").write_text("\n".join(lines) + "\n")
    loaded = ingest_files(spark, {"bureau_balance": f"{tmp_path}/months.csv"}, f"{tmp_path}/out")
    assert sorted(map(tuple, loaded.tables["bureau_balance"].collect())) == [
        (1, -1, 'a "quoted", text\nof two lines '), (2, None, None), (3, -2, ""), (6, -5, "00"), (7, -6, " C")]
    damaged = loaded.damaged.collect()
    assert sorted(r.line.strip() for r in damaged) == ["4,-3", "5,-4,0,1", "damaged,damaged,damaged"]
    assert all(r.file_name.endswith("months.csv") for r in damaged)
    assert {(r.column_name, r.column_type, r.rows, r.missing) for r in loaded.report.collect()} == {
        ("SK_ID_BUREAU", "bigint", 5, 0), ("MONTHS_BALANCE", "int", 5, 1), ("STATUS", "string", 5, 1)}


def test_not_a_number_becomes_null(spark, tmp_path):
    names = schema_of("installments_payments").names
    (tmp_path / "paid.csv").write_text(",".join(names) + "\n" + "1,2,NaN,3,-0.1,1.0E7,NaN,12345678.123456789\n")
    row = ingest_files(spark, {"installments_payments": f"{tmp_path}/paid.csv"}, f"{tmp_path}/out").tables["installments_payments"].first()
    assert tuple(row) == (1, 2, None, 3, -0.1, 1e7, None, 12345678.123456789)


def test_calibrated_losses_follow_the_best_rising_function(spark):
    random_ = random.Random(5)
    labelled = [(i, random_.randrange(12) / 10, int(random_.random() < 0.4)) for i in range(60)]
    new = [(100, -1.0), (101, 0.35), (102, 9.0)]
    applications = [(i, random_.choice(["a", None]), "x", random_.choice([None, 10.0, 20.0])) for i in [*range(60), 100, 101, 102]]
    # Least squares under a rising function: the greatest of the least averages of stretches around a score.
    scores = sorted({s for _, s, _ in labelled})
    mean = lambda lo, hi: np.mean([y for _, s, y in labelled if lo <= s <= hi])
    fitted = {s: max(min(mean(lo, hi) for hi in scores if hi >= s) for lo in scores if lo <= s) for s in scores}
    chance = lambda s: fitted[max([x for x in scores if x <= s], default=scores[0])]
    known = {i: ("labelled", chance(s), y) for i, s, y in labelled} | {i: ("new", chance(s), None) for i, s in new}
    want: dict = {}
    for i, contract, income, amount in applications:
        population, pd_, label = known[i]
        row = want.setdefault((population, contract, income), [0, None if label is None else 0, 0.0, 0.0, 0.0])
        row[0] += 1
        row[1] = None if label is None else row[1] + label
        row[2], row[3], row[4] = row[2] + (amount or 0), row[3] + pd_, row[4] + pd_ * (amount or 0)
    found = expected_loss(
        spark.createDataFrame(applications, "SK_ID_CURR long, NAME_CONTRACT_TYPE string, NAME_INCOME_TYPE string, AMT_CREDIT double"),
        spark.createDataFrame(labelled, "SK_ID_CURR long, PREDICTIONS double, TARGET int"),
        spark.createDataFrame(new, "SK_ID_CURR long, PREDICTIONS double")).collect()
    assert len(found) == len(want)
    for r in found:
        n, defaults, exposure, total, loss = want[tuple(r)[:3]]
        assert (r.applications, r.defaults, r.exposure) == (n, defaults, exposure)
        assert r.mean_pd == pytest.approx(total / n) and r.expected_loss == pytest.approx(loss)
