"""Row-level column expressions (ratios, flags, bands, row statistics)."""

from ledgerline.functions.expressions import (differences, flag, null_if_equal, null_sentinels,
                                              positive_part, product, ratios, row_count,
                                              row_kurtosis, row_max, row_mean, row_median,
                                              row_min, row_sum, row_variance, safe_div,
                                              simple_interest, upper_inclusive_band, value_if,
                                              weighted_sum)

__all__ = ["differences", "flag", "null_if_equal", "null_sentinels", "positive_part", "product",
           "ratios", "row_count", "row_kurtosis", "row_max", "row_mean", "row_median", "row_min",
           "row_sum", "row_variance", "safe_div", "simple_interest", "upper_inclusive_band",
           "value_if", "weighted_sum"]
