"""Aggregation recipes and segmented aggregation.

A *recipe* maps a column to the statistics wanted for it, e.g.
``{"AMT_CREDIT": ["min", "max", "mean"]}``; its outputs are named
``{prefix}{column}_{STAT}``.  A *segment* applies a recipe to the rows that
satisfy a predicate (active loans, the last 12 months, ...).

All segments over one grouping key compile into a single ``groupBy().agg()``:
each statistic reads ``when(predicate, value)``, so Spark scans and shuffles
the input once, with map-side partial aggregation, however many segments
there are.

Missing-value rules, per statistic:

* ``min``, ``max``, ``mean``, ``var`` (sample), ``std`` (sample) skip NULLs
  and are NULL when nothing is left;
* ``sum`` skips NULLs and is 0 when the segment has rows that are all NULL;
* ``size`` counts rows, ``count`` counts non-null values, ``nunique``
  counts distinct non-null values;
* ``median`` (exact, mean of the middle two) skips NULLs; ``skew`` and
  ``kurt`` (population skewness and excess kurtosis) and ``iqr`` (75th minus
  25th percentile, interpolated) are NULL when any value of the group is
  NULL, and skew/kurt are NULL when all values are equal.  ``median`` and
  ``iqr`` keep a map of the group's distinct values, so use them on
  measures with a bounded number of distinct values (days, counts);
* every statistic of a segment with no rows for the key is NULL, counts
  included.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Recipe = Mapping[str, Sequence[str]]

SUPPORTED = ("min", "max", "mean", "sum", "var", "std", "size", "count", "nunique",
             "median", "skew", "kurt", "iqr")


@dataclass(frozen=True)
class Segment:
    """A recipe applied to the rows where ``predicate`` holds (all rows if None)."""

    prefix: str
    recipe: Recipe
    predicate: Column | None = None
    suffix_case: str = "upper"
    unique_columns: frozenset = field(default_factory=frozenset)


def output_name(prefix: str, column: str, stat: str, suffix_case: str = "upper") -> str:
    stat_name = stat.upper() if suffix_case == "upper" else stat
    return f"{prefix}{column}_{stat_name}"


def _stat(stat: str, value: Column, rows: Column | None, column_is_unique: bool) -> Column:
    """One statistic over ``value`` (already masked by the segment predicate).

    ``rows`` is the segment's row indicator (1 for member rows, NULL
    otherwise), or None for the whole group.
    """
    if stat == "min":
        return F.min(value)
    if stat == "max":
        return F.max(value)
    if stat == "mean":
        return F.avg(value)
    if stat == "var":
        return F.var_samp(value)
    if stat == "std":
        return F.stddev_samp(value)
    if stat == "count":
        return F.count(value)
    if stat == "sum":
        return F.coalesce(F.sum(value), F.lit(0))
    if stat == "size":
        return F.count(rows) if rows is not None else F.count(F.lit(1))
    if stat == "nunique":
        # A column that is the row key of its table (as the table
        # guarantees) needs no distinct aggregation.
        return F.count(value) if column_is_unique else F.countDistinct(value)
    if stat == "median":
        return F.median(value)
    if stat in ("skew", "kurt", "iqr"):
        complete = F.count(value) == (F.count(rows) if rows is not None else F.count(F.lit(1)))
        if stat == "skew":
            inner = F.skewness(value)
        elif stat == "kurt":
            inner = F.kurtosis(value)
        else:
            q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)))
            inner = q[1] - q[0]
        return F.when(complete, inner)
    raise ValueError(f"unsupported statistic {stat!r}; use one of {SUPPORTED}")


def segment_columns(seg: Segment) -> list[Column]:
    """Aggregate expressions for one segment."""
    rows = None if seg.predicate is None else F.when(seg.predicate, F.lit(1))
    has_rows = None if rows is None else F.count(rows) > 0
    out = []
    for column, stats in seg.recipe.items():
        base = F.col(column)
        value = base if seg.predicate is None else F.when(seg.predicate, base)
        for stat in stats:
            expr = _stat(stat, value, rows, column in seg.unique_columns)
            if has_rows is not None and stat in ("sum", "size", "count", "nunique"):
                expr = F.when(has_rows, expr)
            out.append(expr.alias(output_name(seg.prefix, column, stat, seg.suffix_case)))
    return out


def segmented(df: DataFrame, key: str | Sequence[str], segments: Iterable[Segment],
              extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key with every segment's statistics, in one aggregation."""
    keys = [key] if isinstance(key, str) else list(key)
    exprs = [c for seg in segments for c in segment_columns(seg)] + list(extra)
    return df.groupBy(*keys).agg(*exprs)


def group(df: DataFrame, key: str | Sequence[str], prefix: str, recipe: Recipe,
          unique_columns: Iterable[str] = ()) -> DataFrame:
    """A recipe over all rows of each key."""
    return segmented(df, key, [Segment(prefix, recipe, None,
                                       unique_columns=frozenset(unique_columns))])


def trailing_segments(prefix_format: str, time_column: str, horizons: Sequence[int],
                      unit: float, recipe: Recipe, unique_columns: Iterable[str] = ()
                      ) -> list[Segment]:
    """Segments for the rows of the last ``m`` units, for each ``m`` in horizons.

    A row belongs to horizon ``m`` when ``time >= -unit * m`` (inclusive, no
    upper bound); a NULL time belongs to none.  ``prefix_format`` contains
    ``{m}``.
    """
    return [Segment(prefix_format.format(m=m), recipe, F.col(time_column) >= -unit * m,
                    unique_columns=frozenset(unique_columns)) for m in horizons]


def recipe_columns(recipe: Recipe) -> list[str]:
    return list(recipe)


def merge_recipes(*recipes: Recipe) -> dict[str, list[str]]:
    """Union of recipes; a column's statistics keep their first-seen order."""
    out: dict[str, list[str]] = {}
    for r in recipes:
        for column, stats in r.items():
            bucket = out.setdefault(column, [])
            for s in stats:
                if s not in bucket:
                    bucket.append(s)
    return out
