"""Cross-validated boosted trees over Spark tables.

Predictors are binned once, at quantiles.  Every model is then
fitted in a task of its own, on at most about FIT_ROWS labelled rows chosen by
a hash of their id, and ends by early stopping alone.  Any number of models
(folds, settings of a search) train side by side.  Trees come back as a table
with one row per node, from which all rows are scored and importances are
summed.  A task that is lost trains its model again and gets the same trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.modeling.assembly import learner_rows
from ledgerline.modeling.trees import BoostingParams, Fold, Tree, best_round, boost
from ledgerline.operators.auc import auc_by_group
from ledgerline.session import ship_package
from ledgerline.sources.tables import saved

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Labelled rows that one model is trained and stopped on.
FIT_ROWS = 100_000
# Rows that the bins of numeric predictors are taken from.
BINNED_ROWS = 20_000
# Rows that one task scores: its work lies in the trees, not in the bytes it reads.
SCORED_ROWS = 10_000
# Bins of a numeric predictor, one of them for missing values.
MAX_BINS = 32
# Categories with a bin of their own; all later codes share the last one.
MAX_CATEGORIES = 255
NODES = ("model int, fold int, round int, node int, feature int, left_bins binary, child int, value double, gain double, "
         "rows long, start double, train_auc double, valid_auc double")


@dataclass
class Binning:
    """Upper edges of the bins of each predictor; None for a categorical one, whose codes are its bins."""

    edges: list[list[float] | None]

    @property
    def nominal(self) -> np.ndarray:
        return np.array([e is None for e in self.edges])

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace the array ``features`` by ``bins``, one byte per predictor; other columns stay."""
        ship_package(rows.sparkSession)
        edges, others = self.edges, [c for c in rows.columns if c != "features"]

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = predictor_values(batch["features"], len(edges))
                bins = np.empty(values.shape, np.uint8)
                for i, e in enumerate(edges):
                    v = values[:, i]
                    bins[:, i] = np.minimum(v, MAX_CATEGORIES) if e is None else np.where(np.isnan(v), 0, 1 + np.searchsorted(e, v))
                yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array([r.tobytes() for r in bins], pa.binary())], names=[*others, "bins"])

        return rows.select(*others, "features").mapInArrow(cut, rows.drop("features").withColumn("bins", F.lit(b"")).schema)


def predictor_values(features: pa.Array, predictors: int) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), predictors)


def some_rows(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows by a hash of their id, or all if there are no more."""
    total = rows.count()
    return rows.where(F.pmod(F.xxhash64(KEY, F.lit("fit")), F.lit(1_000_000)) < 1_000_000 * most / total) if total > most else rows


def find_bins(rows: DataFrame, predictors: Sequence[str], categorical: Sequence[str] = ()) -> Binning:
    """Quantiles of every numeric predictor over about BINNED_ROWS of ``rows``, missing values apart."""
    ship_package(rows.sparkSession)
    nominal = [c in categorical for c in predictors]
    shares = np.arange(1, MAX_BINS - 1) / (MAX_BINS - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.empty((0, len(nominal))), *[predictor_values(b["features"], len(nominal)) for b in batches]])
        known = [v[~np.isnan(v)] for v in values.T]
        edges = [[] if n or not len(v) else np.unique(np.quantile(v, shares, method="inverted_cdf")).tolist() for n, v in zip(nominal, known)]
        yield pa.RecordBatch.from_arrays([pa.array(edges, pa.list_(pa.float64()))], names=["edges"])

    found = some_rows(rows.select(KEY, "features"), BINNED_ROWS).select("features").repartition(1).mapInArrow(cut, "edges array<double>").collect()
    return Binning([None if n else list(r["edges"]) for n, r in zip(nominal, found)])


def fitting_rows(labelled: DataFrame) -> DataFrame:
    """The labelled rows that models are fitted on."""
    return some_rows(labelled, FIT_ROWS)


def rows_in_folds(rows: DataFrame, folds: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the ``rows`` whose id has a fold, with that ``fold``.

    The ids are chosen first and broadcast, which ``most`` bounds.  Spark takes
    an array for one value when it estimates sizes, and would otherwise
    broadcast the predictors of all rows.
    """
    return rows.join(F.broadcast(some_rows(folds.select(KEY, "fold"), most)), KEY)


def per_model(rows: DataFrame, models: int, folds: Sequence[int], together: bool) -> DataFrame:
    """``rows`` once for each task: one per model and fold, or one per model when its folds stop ``together``."""
    ship_package(rows.sparkSession)
    tasks = [m * 1000 + f for m in range(models) for f in ([0] if together else folds)]
    copies = rows.select("fold", F.col(LABEL).cast("double").alias("label"), "bins", F.explode(F.array(*map(F.lit, tasks))).alias("task"), F.xxhash64(KEY).alias("place"))
    # More partitions than tasks, so that hardly two meet in one.
    return copies.repartition(8 * len(tasks), "task")


def fit_task(rows: pa.Table, settings: Sequence[BoostingParams], folds: Sequence[int], nominal: np.ndarray, together: bool) -> tuple[int, list[int], pa.Table, list[Fold], np.ndarray]:
    """Number of the model, its folds here, the rows in a fixed order, the fitted folds and the bins."""
    rows = rows.sort_by([("place", "ascending"), ("fold", "ascending"), ("label", "ascending"), ("bins", "ascending")])
    model, fold = divmod(rows["task"][0].as_py(), 1000)
    own = list(folds) if together else [fold]
    bins = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8).reshape(len(rows), -1)
    at = rows["fold"].to_numpy()
    return model, own, rows, boost(bins, rows["label"].to_numpy(), [at == f for f in own], nominal, settings[model]), bins


def fit_models(rows: DataFrame, binning: Binning, settings: Sequence[BoostingParams], folds: Sequence[int], together: bool = False) -> DataFrame:
    """Node table (NODES) of one model per setting and fold, trained on the other folds.

    ``rows`` has ``SK_ID_CURR, TARGET, fold, bins``.  With ``together`` the
    folds of a setting grow round by round and stop by their mean AUC.
    """
    nominal = binning.nominal

    def fit(group: pa.Table) -> pa.Table:
        model, own, _, fitted, _ = fit_task(group, settings, folds, nominal, together)
        parts = []
        for fold, found in zip(own, fitted):
            for number, tree in enumerate(found.trees):
                n = len(tree.feature)
                constant = lambda value, kind: pa.array([value] * n, kind)
                parts.append(pa.table([
                    constant(model, pa.int32()), constant(fold, pa.int32()), constant(number + 1, pa.int32()), pa.array(np.arange(n, dtype=np.int32)),
                    pa.array(tree.feature.astype(np.int32)), pa.array([b.tobytes() for b in np.packbits(tree.left_bins, axis=1)], pa.binary()),
                    pa.array(tree.child.astype(np.int32)), pa.array(tree.value), pa.array(tree.gain), pa.array(tree.rows.astype(np.int64)),
                    constant(found.start, pa.float64()), constant(found.train_auc[number], pa.float64()), constant(found.valid_auc[number], pa.float64())],
                    names=[c.split()[0] for c in NODES.split(", ")]))
        return pa.concat_tables(parts)

    return per_model(rows, len(settings), folds, together).groupBy("task").applyInArrow(fit, NODES)


def held_out_scores(rows: DataFrame, binning: Binning, settings: Sequence[BoostingParams], folds: Sequence[int]) -> DataFrame:
    """``model, PREDICTIONS, TARGET`` of every row of ``rows`` for each setting, by the model trained without its fold."""
    nominal = binning.nominal

    def score(group: pa.Table) -> pa.Table:
        model, _, ordered, (found,), bins = fit_task(group, settings, folds, nominal, False)
        margin = found.start + sum(t.predict(bins[found.valid]) for t in found.trees[:best_round(found.valid_auc)])
        return pa.table([pa.array([model] * len(margin), pa.int32()), pa.array(1 / (1 + np.exp(-margin))), ordered["label"].take(pa.array(found.valid))],
                        names=["model", "PREDICTIONS", LABEL])

    return per_model(rows, len(settings), folds, False).groupBy("task").applyInArrow(score, f"model int, PREDICTIONS double, {LABEL} double")


def learning_curve(nodes: DataFrame) -> DataFrame:
    """``fold, round, train_auc, valid_auc`` of every fitted round."""
    return nodes.where("node = 0").select("fold", "round", "train_auc", "valid_auc")


def best_rounds(nodes: DataFrame) -> dict[int, int]:
    """Round with the highest validation AUC of each fold."""
    value = F.struct(F.coalesce("valid_auc", F.lit(-1.0)), -F.col("round"))
    return {r["fold"]: r["best"] for r in nodes.where("node = 0").groupBy("fold").agg(F.max_by("round", value).alias("best")).collect()}


def used_nodes(nodes: DataFrame, best: dict[int, int]) -> DataFrame:
    """Nodes of the trees up to the best round of their fold."""
    last = F.create_map(*[F.lit(x) for pair in best.items() for x in pair])
    return nodes.where(F.col("round") <= last[F.col("fold")])


def fold_models(nodes: DataFrame, best: dict[int, int]) -> list[tuple[float, list[Tree]]]:
    """First margin and trees of each fold's model, in order of the folds.

    Their number depends on the rounds, not on the rows.
    """
    table = used_nodes(nodes, best).orderBy("fold", "round", "node").toArrow()
    models: list[tuple[float, list[Tree]]] = []
    fold, number = table["fold"].to_numpy(), table["round"].to_numpy()
    left = np.unpackbits(np.frombuffer(b"".join(table["left_bins"].to_pylist()), np.uint8).reshape(len(table), -1), axis=1).astype(bool)
    cuts = np.flatnonzero(np.concatenate(([True], (fold[1:] != fold[:-1]) | (number[1:] != number[:-1]), [True])))
    columns = [table[c].to_numpy() for c in ("feature", "child", "value", "gain", "rows", "start")]
    for a, b in zip(cuts, cuts[1:]):
        feature, child, value, gain, rows, start = (c[a:b] for c in columns)
        if number[a] == 1:
            models.append((float(start[0]), []))
        models[-1][1].append(Tree(feature, left[a:b], child, value, gain, rows))
    return models


def spread(rows: DataFrame) -> DataFrame:
    """Saved ``rows`` in tasks of about SCORED_ROWS."""
    return rows.repartition(rows.count() // SCORED_ROWS + 1, KEY)


def score(binned: DataFrame, nodes: DataFrame, best: dict[int, int]) -> DataFrame:
    """``binned`` without ``bins`` and with ``scores``: the probability by each fold's model, in order of the folds."""
    return with_scores(binned, fold_models(nodes, best))


def score_held_out(binned: DataFrame, nodes: DataFrame, best: dict[int, int]) -> DataFrame:
    """Like ``score``, but ``scores`` holds only the probability by the model trained without the row's ``fold``."""
    return with_scores(binned, fold_models(nodes, best), sorted(best))


def with_scores(binned: DataFrame, models: list[tuple[float, list[Tree]]], held_out: Sequence[int] | None = None) -> DataFrame:
    """Add ``scores`` by all ``models``, or by the one whose ``held_out`` fold the row is in."""
    ship_package(binned.sparkSession)
    shared = binned.sparkSession.sparkContext.broadcast(models)
    others = [c for c in binned.columns if c != "bins"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(len(batch), -1)
            probability = lambda rows, start, trees: 1 / (1 + np.exp(-(start + sum(t.predict(rows) for t in trees))))
            if held_out is None:
                scores = np.array([probability(bins, *model) for model in shared.value]).T
            else:
                scores, fold = np.empty((len(batch), 1)), batch["fold"].to_numpy()
                for number, model in zip(held_out, shared.value):
                    scores[fold == number, 0] = probability(bins[fold == number], *model)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], pa.array(list(scores), pa.list_(pa.float64()))], names=[*others, "scores"])

    schema = binned.drop("bins").withColumn("scores", F.array().cast("array<double>")).schema
    return binned.mapInArrow(predict, schema)


def importance_table(nodes: DataFrame, best: dict[int, int], predictors: Sequence[str]) -> DataFrame:
    """``feature, gain, split``: loss reduction and number of splits, averaged over the folds' models; 0 for unused ones."""
    per_feature = (used_nodes(nodes, best).where("feature >= 0").groupBy(F.col("feature").alias("idx"))
                   .agg((F.sum("gain") / len(best)).alias("gain"), (F.count("*") / len(best)).alias("split")))
    names = nodes.sparkSession.createDataFrame(list(enumerate(predictors)), "idx int, feature string")
    return names.join(per_feature, "idx", "left").select(
        "feature", F.coalesce("gain", F.lit(0.0)).alias("gain"), F.coalesce("split", F.lit(0.0)).alias("split"))


@dataclass
class CrossValidation:
    """Results of k-fold training; all tables are Spark DataFrames."""

    out_of_fold: DataFrame      # SK_ID_CURR, PREDICTIONS, TARGET, fold
    test_scores: DataFrame      # SK_ID_CURR, TARGET (mean probability)
    curve: DataFrame            # fold, round, train_auc, valid_auc
    importance: DataFrame       # feature, gain, split
    best_rounds: dict[int, int]
    nodes: DataFrame
    binned: DataFrame           # SK_ID_CURR, TARGET, fold, bins


def cross_validate(spark: SparkSession, matrix: DataFrame, folds: DataFrame, predictors: list[str],
                   params: BoostingParams, folder: str, categorical: Sequence[str] = ()) -> CrossValidation:
    """Fit one model per fold and score out-of-fold and unlabelled rows.

    ``matrix`` has ``SK_ID_CURR, TARGET`` and the predictors, of which the
    ``categorical`` ones hold codes from -1; ``folds`` has ``SK_ID_CURR,
    fold`` for the labelled rows.  Binned rows and models are saved under
    ``folder``.
    """
    rows = learner_rows(matrix, predictors, categorical)
    binning = find_bins(rows, predictors, categorical)
    binned = saved(binning.apply(rows).join(folds.select(KEY, "fold"), KEY, "left"), f"{folder}/binned")
    labelled = binned.where("TARGET is not null and fold is not null")
    numbers = sorted(r["fold"] for r in labelled.select("fold").distinct().collect())
    nodes = saved(fit_models(fitting_rows(labelled), binning, [params], numbers), f"{folder}/nodes")
    best = best_rounds(nodes)
    out_of_fold = score_held_out(spread(labelled), nodes, best).select(
        KEY, F.col("scores")[0].alias("PREDICTIONS"), F.col(LABEL).cast("int").alias(LABEL), "fold")
    mean = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x) / F.size("scores")
    test_scores = score(spread(binned.where("TARGET is null")), nodes, best).select(KEY, mean.alias(LABEL))
    return CrossValidation(out_of_fold, test_scores, learning_curve(nodes), importance_table(nodes, best, predictors), best, nodes, binned)


def fold_auc_report(oof: DataFrame) -> DataFrame:
    """Per-fold and pooled (fold NULL) rows, positives and ROC AUC."""
    per_fold = auc_by_group(oof, ["fold"], "PREDICTIONS", LABEL)
    pooled = auc_by_group(oof.withColumn("fold", F.lit(None).cast("int")), ["fold"],
                          "PREDICTIONS", LABEL)
    return per_fold.unionByName(pooled)
