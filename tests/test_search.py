"""Hyperparameter search logging and the early-stopping rule."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from ledgerline.modeling.trees import BoostingParams, auc, best_round, boost


def test_best_round_rule():
    assert best_round([0.60, 0.62, 0.65, 0.64, 0.63, 0.66, 0.61]) == 6
    assert best_round([0.5, 0.5, 0.5]) == 1      # ties keep the earliest round
    assert best_round([None, 0.4, None]) == 2


@pytest.mark.parametrize("kind", ["gbdt", "goss"])
def test_training_ends_by_patience_alone(kind):
    random_ = np.random.default_rng(4)
    bins = random_.integers(0, 20, (600, 5)).astype(np.uint8)
    label = (bins[:, 2] + random_.normal(0, 4, 600) > 10).astype(float)
    fold = np.arange(600) % 3
    params = BoostingParams(boosting_type=kind, learning_rate=0.05, patience=30, colsample_bytree=0.8, reg_alpha=0.1, reg_lambda=0.2)
    for found in boost(bins, label, [fold == 1], np.zeros(5, bool), params):
        assert len(found.trees) == best_round(found.valid_auc) + 30
        assert max(found.valid_auc) > 0.85
        margin = found.start + sum(t.predict(bins) for t in found.trees)
        assert np.allclose(margin, found.margin)
        assert all(0 <= t.rows[0] <= 400 and t.rows[t.feature < 0].min() >= params.min_child_samples for t in found.trees)


def test_auc_counts_ties_half():
    assert auc(np.array([0, 0, 1, 1.0]), np.array([0.1, 0.5, 0.5, 0.9])) == 0.875
    assert auc(np.ones(3), np.arange(3)) is None
