"""Categorical encoders and schema narrowing.

* one-hot indicators ``{column}_{value}`` for a fixed or fitted vocabulary;
* label codes 0, 1, 2, ... in order of first appearance, -1 for NULL;
* per-column value ranges and the narrowest type that holds them.

Vocabularies are fitted by one distributed aggregation over all columns at
once (unpivot, then distinct).  Only the vocabulary reaches the driver, and
only after its size is checked against ``max_vocabulary``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_VOCABULARY = 100_000


def indicator(column: str, value: str) -> Column:
    """1 where ``column`` equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.when(F.col(column) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def indicator_name(column: str, value: str) -> str:
    """Column name for a value: spaces become underscores."""
    return f"{column}_{value.replace(' ', '_')}"


def unique_names(names: Sequence[str]) -> list[str]:
    """Make names unique under Spark's case-insensitive resolution.

    Values that differ only in case or surrounding spaces would otherwise map
    to the same column; later ones get a ``__2``, ``__3`` ... suffix.
    """
    seen: dict[str, int] = {}
    out = []
    for n in names:
        clean = re.sub(r"[`.]", "_", n)
        key = clean.lower()
        if key in seen:
            seen[key] += 1
            clean = f"{clean}__{seen[key]}"
            key = clean.lower()
        seen.setdefault(key, 1)
        out.append(clean)
    return out


def fit_vocabularies(df: DataFrame, columns: Sequence[str],
                     max_vocabulary: int = DEFAULT_MAX_VOCABULARY) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column, fitted in one job."""
    if not columns:
        return {}
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.column_name", "kv.value")
    vocab = stacked.where(F.col("value").isNotNull()).distinct()
    rows = vocab.limit(max_vocabulary + 1).collect()
    if len(rows) > max_vocabulary:
        raise ValueError(f"vocabulary of {columns} exceeds {max_vocabulary} values")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def one_hot_columns(vocabularies: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Indicator columns for each (column, value), named ``{column}_{value}``."""
    pairs = [(c, v) for c, values in vocabularies.items() for v in values]
    names = unique_names([indicator_name(c, v) for c, v in pairs])
    return {n: indicator(c, v) for n, (c, v) in zip(names, pairs)}


def fit_codes(df: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``column_name, value, code``: 0, 1, 2, ... in order of first appearance, for each column on its own.

    ``order`` gives the row order (e.g. source table, then id).  Values
    compare exactly; NULL has no code.
    """
    stacked = df.select(F.struct(*order).alias("_pos"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("kv")).select("_pos", "kv.column_name", "kv.value")
    first_seen = (stacked.where(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.min("_pos").alias("_first")))
    number = F.row_number().over(Window.partitionBy("column_name").orderBy("_first")) - 1
    return first_seen.select("column_name", "value", number.alias("code"))


def apply_codes(df: DataFrame, columns: Sequence[str], codes: DataFrame,
                max_vocabulary: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Replace each string column by its codes; NULL and values without a code become -1.

    The codes are applied as a map literal, after a size check.
    """
    rows = codes.select("column_name", "value", "code").limit(max_vocabulary + 1).collect()
    if len(rows) > max_vocabulary:
        raise ValueError(f"vocabulary of {columns} exceeds {max_vocabulary} values")
    found: dict[str, dict[str, int]] = {c: {} for c in columns}
    for r in sorted(rows):
        found[r["column_name"]][r["value"]] = int(r["code"])
    replaced = {}
    for c in columns:
        if found[c]:
            lookup = F.create_map(*[x for v, code in found[c].items()
                                    for x in (F.lit(v), F.lit(code))])
            replaced[c] = F.coalesce(lookup[F.col(c)], F.lit(-1)).cast("int")
        else:
            replaced[c] = F.lit(-1).cast("int")
    return df.withColumns(replaced)


def label_encode(df: DataFrame, columns: Sequence[str], order: Sequence[Column],
                 max_vocabulary: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Replace each string column by codes fitted on ``df`` itself."""
    return apply_codes(df, columns, fit_codes(df, columns, order), max_vocabulary) if columns else df


_INT_BOUNDS = [("tinyint", -128, 127), ("smallint", -32768, 32767),
               ("int", -2147483648, 2147483647),
               ("bigint", -9223372036854775808, 9223372036854775807)]
_FLOAT32_MAX = 3.4028235e38


def column_ranges(df: DataFrame) -> DataFrame:
    """Per numeric column: ``column_name, min_value, max_value, narrow_type``.

    One aggregation computes every column's minimum and maximum into a single
    row; that row is unpivoted, so nothing is collected.  An integer column
    narrows to the first of tinyint, smallint, int, bigint whose range
    strictly contains its values; a floating column to float when strictly
    inside float's range, else double; an all-NULL column keeps its type.
    """
    numeric = [(f.name, f.dataType.simpleString()) for f in df.schema.fields
               if f.dataType.simpleString() in ("tinyint", "smallint", "int", "bigint",
                                                "float", "double")]
    aggs = []
    for name, _ in numeric:
        aggs += [F.min(name).cast("double").alias(f"{name}__min"),
                 F.max(name).cast("double").alias(f"{name}__max")]
    one_row = df.agg(*aggs)
    stacked = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}__min`").alias("min_value"),
                 F.col(f"`{name}__max`").alias("max_value"), F.lit(t).alias("declared"))
        for name, t in numeric])).alias("r")).select("r.*")
    lo, hi = F.col("min_value"), F.col("max_value")
    int_type = None
    for t, tmin, tmax in _INT_BOUNDS:
        cond = (lo > float(tmin)) & (hi < float(tmax))
        int_type = F.when(cond, F.lit(t)) if int_type is None else int_type.when(cond, F.lit(t))
    int_type = int_type.otherwise(F.lit("bigint"))
    float_type = F.when((lo > -_FLOAT32_MAX) & (hi < _FLOAT32_MAX), F.lit("float")).otherwise(
        F.lit("double"))
    is_int = F.col("declared").isin("tinyint", "smallint", "int", "bigint")
    narrow = (F.when(lo.isNull(), F.col("declared"))
              .when(is_int, int_type).otherwise(float_type))
    return stacked.select("column_name", "min_value", "max_value", narrow.alias("narrow_type"))


def narrow_columns(df: DataFrame, ranges: DataFrame, include_float: bool = False) -> DataFrame:
    """Cast each column to its narrow type (floats only when asked).

    ``ranges`` is the small output of :func:`column_ranges`.
    """
    casts = {r["column_name"]: r["narrow_type"] for r in ranges.collect()}
    out = {}
    for name, t in casts.items():
        if t in ("float", "double") and not include_float:
            continue
        out[name] = F.col(name).cast(t)
    return df.withColumns(out)
