"""Generic DataFrame operators; none of them knows about credit."""

from ledgerline.operators.auc import auc, auc_by_group
from ledgerline.operators.cohorts import attach_cohort_stats, cohort_stats
from ledgerline.operators.picks import By, first_row, first_value, last_value, rank_key, top_k
from ledgerline.operators.recipes import Segment, group, merge_recipes, segmented, trailing_segments
from ledgerline.operators.shape import attach, conform, stack_by_name

__all__ = ["By", "Segment", "attach", "attach_cohort_stats", "auc", "auc_by_group",
           "cohort_stats", "conform", "first_row", "first_value", "group", "last_value",
           "merge_recipes", "rank_key", "segmented", "stack_by_name", "top_k",
           "trailing_segments"]
