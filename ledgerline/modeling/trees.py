"""Boosted trees on binned predictors: the part of training that runs inside one task.

A training matrix holds one byte per row and predictor, the number of the bin
that the value falls into.  Trees grow leaf by leaf, always at the split with
the largest loss reduction, which is found from the gradient sums per bin.  A
split sends a set of bins to the left: the lowest ones of a numeric predictor,
or the categories with the lowest gradients.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np

# Shares of rows kept by one-side sampling: those with the largest gradients, and some of the others.
TOP_SHARE, OTHER_SHARE = 0.2, 0.1
# Pulls the order of rare categories towards 0.
CATEGORY_SMOOTHING = 10.0
# Added to the L2 penalty where a split chooses among categories, which fit by chance more easily than thresholds.
CATEGORY_PENALTY = 10.0
# Rows whose bins are counted at once.
COUNTED_ROWS = 20_000
# From so many rows on, each column is counted by itself, which needs no index over all columns.
LONG_COLUMN = 1_000


@dataclass(frozen=True)
class BoostingParams:
    """Settings of one boosted-tree model.  There is no limit to the rounds: training ends by ``patience``."""

    boosting_type: str = "gbdt"       # "goss": every round sees the rows with large gradients and a sample of the others
    learning_rate: float = 0.05
    num_leaves: int = 31
    max_depth: int = 6
    min_child_samples: int = 40       # rows in a leaf, at least
    min_split_gain: float = 0.0
    reg_alpha: float = 0.0            # L1 and L2 penalty of leaf values
    reg_lambda: float = 5.0
    colsample_bytree: float = 0.508716
    subsample: float = 1.0            # share of rows per round
    is_unbalance: bool = False        # weight positives by negatives / positives
    seed: int = 737851
    patience: int = 100               # rounds without gain in validation AUC before training ends


@dataclass
class Tree:
    """Nodes in arrays; the right child follows the left one, leaves have feature -1."""

    feature: np.ndarray
    left_bins: np.ndarray   # a row of 256 booleans for each node
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        at, open_ = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while len(open_):
            open_ = open_[self.feature[at[open_]] >= 0]
            node = at[open_]
            at[open_] = self.child[node] + ~self.left_bins[node, bins[open_, self.feature[node]]]
        return self.value[at]


def auc(label: np.ndarray, score: np.ndarray) -> float | None:
    """ROC AUC with ties counting half; None for one class only."""
    positives = float(label.sum())
    negatives = len(label) - positives
    if not positives or not negatives:
        return None
    _, place = np.unique(score, return_inverse=True)
    up, all_ = np.bincount(place, label), np.bincount(place)
    below = np.cumsum(all_ - up) - (all_ - up) / 2
    return float((up * below).sum() / positives / negatives)


def shrunk(total: np.ndarray, p: BoostingParams) -> np.ndarray:
    return total if not p.reg_alpha else np.sign(total) * np.maximum(np.abs(total) - p.reg_alpha, 0.0)


def grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, columns: np.ndarray, nominal: np.ndarray, p: BoostingParams) -> Tree:
    """One tree for first (``slope``) and second (``curve``) derivatives of the loss, splitting on ``columns`` only."""
    width = int(bins.max(initial=0)) + 1
    offset = np.arange(len(columns)) * width
    own = np.ascontiguousarray(bins[:, columns].T)
    by_category = np.flatnonzero(nominal[columns])
    quality = lambda g, h, extra=0.0: shrunk(g, p) ** 2 / (h + p.reg_lambda + extra + 1e-12)
    penalty = np.repeat(np.where(nominal[columns], CATEGORY_PENALTY, 0.0), width)

    def sums(rows: np.ndarray) -> np.ndarray:
        """Slope, curve and rows in each bin of each column."""
        out = np.zeros((3, len(columns), width))
        for part in np.array_split(rows, len(rows) // COUNTED_ROWS + 1):
            g, h = slope[part], curve[part]
            if len(part) < LONG_COLUMN:
                place = (own[:, part] + offset[:, None]).ravel()
                for k, weights in enumerate((np.tile(g, len(columns)), np.tile(h, len(columns)), None)):
                    out[k] += np.bincount(place, weights, len(columns) * width).reshape(len(columns), width)
                continue
            for i, column in enumerate(own):
                place = column[part].astype(np.intp)
                out[0, i] += np.bincount(place, g, width)
                out[1, i] += np.bincount(place, h, width)
                out[2, i] += np.bincount(place, minlength=width)
        return out

    def best_split(counted: np.ndarray) -> tuple[float, int, np.ndarray] | None:
        ordered = counted
        if len(by_category):
            ratio = np.where(counted[2, by_category] > 0, counted[0, by_category] / (counted[1, by_category] + CATEGORY_SMOOTHING), np.inf)
            order = np.argsort(ratio, axis=1, kind="stable")
            ordered = counted.copy()
            ordered[:, by_category] = np.take_along_axis(counted[:, by_category], order[None], axis=2)
        left, whole = np.cumsum(ordered, axis=2).reshape(3, -1), counted[:, 0].sum(axis=1)
        allowed = np.flatnonzero((left[2] >= p.min_child_samples) & (whole[2] - left[2] >= p.min_child_samples))
        if not len(allowed):
            return None
        g, h = left[0, allowed], left[1, allowed]
        extra = penalty[allowed]
        gains = quality(g, h, extra) + quality(whole[0] - g, whole[1] - h, extra)
        best = int(np.argmax(gains))
        gain = gains[best] - quality(whole[0], whole[1])
        if gain <= max(p.min_split_gain, 1e-9):
            return None
        column, last = divmod(int(allowed[best]), width)
        chosen = np.zeros(256, bool)
        nth = np.searchsorted(by_category, column)
        is_category = nth < len(by_category) and by_category[nth] == column
        chosen[order[nth, :last + 1] if is_category else slice(0, last + 1)] = True
        return float(gain), column, chosen

    nodes: list[list] = []
    waiting: list[tuple] = []

    def add(rows: np.ndarray, counted: np.ndarray, depth: int) -> None:
        g, h = slope[rows].sum(), curve[rows].sum()
        nodes.append([-1, np.zeros(256, bool), -1, -p.learning_rate * shrunk(g, p) / (h + p.reg_lambda + 1e-12), 0.0, len(rows)])
        split = best_split(counted) if depth < p.max_depth and len(rows) >= 2 * p.min_child_samples else None
        if split:
            heapq.heappush(waiting, (-split[0], len(nodes) - 1, split, rows, counted, depth))

    everything = np.arange(len(bins))
    add(everything, sums(everything), 0)
    for _ in range(p.num_leaves - 1):
        if not waiting:
            break
        _, at, (gain, column, chosen), rows, counted, depth = heapq.heappop(waiting)
        nodes[at][:3], nodes[at][4] = [int(columns[column]), chosen, len(nodes)], gain
        goes_left = chosen[own[column, rows]]
        left, right = rows[goes_left], rows[~goes_left]
        # Only the smaller side is counted; the other one is the difference.
        left_first = len(left) <= len(right)
        small = sums(left if left_first else right)
        add(left, small if left_first else counted - small, depth + 1)
        add(right, counted - small if left_first else small, depth + 1)
    return Tree(*[np.array(c) for c in zip(*nodes)])


@dataclass
class Fold:
    """The model that leaves one fold out, while it grows."""

    train: np.ndarray
    valid: np.ndarray
    margin: np.ndarray
    start: float
    weight: np.ndarray
    trees: list[Tree] = field(default_factory=list)
    train_auc: list[float | None] = field(default_factory=list)
    valid_auc: list[float | None] = field(default_factory=list)


def best_round(aucs: list[float | None]) -> int:
    """Number (from 1) of the highest value, the earliest on ties; a missing value is the lowest."""
    return max(range(len(aucs)), key=lambda i: (-1.0 if aucs[i] is None else aucs[i], -i)) + 1


def boost(bins: np.ndarray, label: np.ndarray, valid: list[np.ndarray], nominal: np.ndarray, p: BoostingParams) -> list[Fold]:
    """Grow one model for each mask in ``valid`` on the rows outside it, all of them round by round.

    Training ends ``patience`` rounds after the last gain in the mean
    validation AUC of the models.
    """
    random = np.random.default_rng(p.seed)
    folds = []
    for mask in valid:
        train = np.flatnonzero(~mask)
        share = np.clip(label[train].mean() if len(train) else 0.5, 1e-6, 1 - 1e-6)
        weight = np.where(label == 1, (1 - share) / share, 1.0) if p.is_unbalance else np.ones(len(label))
        start = 0.0 if p.is_unbalance else float(np.log(share / (1 - share)))
        folds.append(Fold(train, np.flatnonzero(mask), np.full(len(label), start), start, weight))
    means: list[float] = []
    best = 0
    while len(means) - best < p.patience:
        number = len(means)
        for fold in folds:
            probability = 1 / (1 + np.exp(-fold.margin[fold.train]))
            slope = (probability - label[fold.train]) * fold.weight[fold.train]
            curve = probability * (1 - probability) * fold.weight[fold.train]
            rows = np.arange(len(fold.train))
            if p.boosting_type == "goss" and number >= 1 / p.learning_rate:
                order = np.argsort(-np.abs(slope * curve), kind="stable")
                top = int(len(rows) * TOP_SHARE)
                other = random.permutation(order[top:])[:int(len(rows) * OTHER_SHARE)]
                factor = np.ones(len(rows))
                factor[other] = (1 - TOP_SHARE) / OTHER_SHARE
                slope, curve, rows = slope * factor, curve * factor, np.sort(np.concatenate((order[:top], other)))
            elif p.subsample < 1:
                rows = np.sort(random.permutation(rows)[:int(np.ceil(len(rows) * p.subsample))])
            columns = np.sort(random.permutation(bins.shape[1])[:max(1, round(bins.shape[1] * p.colsample_bytree))])
            tree = grow(bins[fold.train[rows]], slope[rows], curve[rows], columns, nominal, p)
            fold.trees.append(tree)
            fold.margin += tree.predict(bins)
            fold.train_auc.append(auc(label[fold.train], fold.margin[fold.train]))
            fold.valid_auc.append(auc(label[fold.valid], fold.margin[fold.valid]))
        known = [f.valid_auc[-1] for f in folds if f.valid_auc[-1] is not None]
        means.append(float(np.mean(known)) if known else -1.0)
        best = best_round(means)
    return folds
