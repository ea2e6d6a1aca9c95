"""Learner input: predictor columns, missing values and the feature vector.

Spark's tree learners reject NULL, NaN and infinity, so every predictor is
cast to double with those replaced by one out-of-range constant, which
trees can split off like a category.  Label-encoded categorical columns
(codes from -1) are shifted to start at 0 and carry nominal metadata, so the
learner splits on category sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Columns never used as predictors: label, ids and index leftovers.
NON_PREDICTORS = ["TARGET", "SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV", "index", "level_0"]
MISSING_VALUE = -1.0e10


def predictor_columns(matrix: DataFrame) -> list[str]:
    skip = {c.lower() for c in NON_PREDICTORS}
    return [c for c in matrix.columns if c.lower() not in skip]


def _filled(c: str):
    x = F.col(f"`{c}`").cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(bad, F.lit(MISSING_VALUE)).otherwise(x)


def assemble(matrix: DataFrame, categorical: Sequence[str] = (),
             features_col: str = "features") -> tuple[DataFrame, list[str]]:
    """``SK_ID_CURR, TARGET, is_labelled, features`` and the predictor names.

    One small aggregation finds each categorical column's largest code; the
    rest is a single projection.
    """
    predictors = predictor_columns(matrix)
    cats = [c for c in categorical if c in predictors]
    sizes = {}
    if cats:
        row = matrix.agg(*[F.max(F.col(c)).alias(c) for c in cats]).first()
        sizes = {c: int(row[c]) + 2 for c in cats if row[c] is not None}
    cols = []
    for c in predictors:
        if c in sizes:
            code = F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(-1.0)) + 1.0
            meta = {"ml_attr": {"type": "nominal", "num_vals": sizes[c], "name": c}}
            cols.append(code.alias(c, metadata=meta))
        else:
            cols.append(_filled(c).alias(c))
    prepared = matrix.select(F.col(KEY), F.col(LABEL).cast("double").alias(LABEL), *cols)
    assembler = VectorAssembler(inputCols=predictors, outputCol=features_col,
                                handleInvalid="keep")
    out = assembler.transform(prepared).select(
        KEY, LABEL, F.col(LABEL).isNotNull().alias("is_labelled"), features_col)
    return out, predictors


def learner_rows(matrix: DataFrame, predictors: Sequence[str], categorical: Sequence[str] = (), others: Sequence[str] = ()) -> DataFrame:
    """``SK_ID_CURR, TARGET``, the ``others`` and ``features``: all predictors as one array of doubles, in their order.

    Codes of ``categorical`` predictors are shifted to start at 0, which
    stands for a missing value; in the others that is NaN.
    """
    # Neither NULL nor NaN is less than infinity.
    plain = "if(abs(cast(`{0}` as double)) < double('inf'), cast(`{0}` as double), double('nan'))"
    code = "cast(coalesce(`{0}`, -1) + 1 as double)"
    values = ", ".join((code if c in categorical else plain).format(c) for c in predictors)
    return matrix.selectExpr(KEY, f"cast({LABEL} as double) as {LABEL}", *others, f"array({values}) as features")
