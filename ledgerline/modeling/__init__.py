"""Folds, boosted-tree training, scoring, importances and hyperparameter search."""
