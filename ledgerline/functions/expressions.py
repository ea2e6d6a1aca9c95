"""Null-safe row-level expressions.

All helpers return ``Column`` objects built from ``pyspark.sql.functions``,
so they stay inside whole-stage code generation.  Conventions:

* a quotient with a null side or a zero denominator is NULL
  (``try_divide``), never an error or an infinity;
* a flag is 1 when its condition holds and 0 otherwise, including when the
  condition is NULL;
* row statistics skip NULL inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as double; NULL for a NULL side or a zero denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def ratios(spec: Mapping[str, tuple[ColumnOrName, ColumnOrName]]) -> dict[str, Column]:
    """Named quotients, ready for ``withColumns``."""
    return {name: safe_div(num, den) for name, (num, den) in spec.items()}


def differences(spec: Mapping[str, tuple[ColumnOrName, ColumnOrName]]) -> dict[str, Column]:
    """Named differences ``a - b`` (NULL if either side is)."""
    return {name: col(a) - col(b) for name, (a, b) in spec.items()}


def flag(condition: Column) -> Column:
    """1 when ``condition`` is true, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def positive_part(x: ColumnOrName) -> Column:
    """``x`` when positive, 0 when ``x <= 0``; NULL stays NULL."""
    x = col(x)
    return F.when(x <= 0, F.lit(0).cast("double")).otherwise(x)


def value_if(indicator: ColumnOrName, x: ColumnOrName) -> Column:
    """``x`` where ``indicator == 1``, else 0."""
    return F.when(col(indicator) == 1, col(x)).otherwise(F.lit(0.0))


def null_if_equal(x: ColumnOrName, sentinel) -> Column:
    """NULL where ``x`` equals the sentinel value, else ``x``."""
    return F.nullif(col(x), F.lit(sentinel))


def null_sentinels(spec: Mapping[str, object]) -> dict[str, Column]:
    """``{column: sentinel}`` to columns with the sentinel replaced by NULL."""
    return {name: null_if_equal(name, value) for name, value in spec.items()}


def upper_inclusive_band(x: ColumnOrName, edges: Sequence[float], otherwise: int,
                         when_null: int | None = None) -> Column:
    """Band number 1..len(edges) of ``x`` against upper-inclusive edges.

    A value above the last edge gets ``otherwise``; NULL gets ``when_null``
    (``otherwise`` when not given).
    """
    x = col(x)
    expr = None
    for i, edge in enumerate(edges, start=1):
        expr = (F.when(x <= edge, F.lit(i)) if expr is None
                else expr.when(x <= edge, F.lit(i)))
    expr = expr.otherwise(F.lit(otherwise))
    if when_null is not None:
        expr = F.when(x.isNull(), F.lit(when_null)).otherwise(expr)
    return expr.cast("int")


def simple_interest(annuity: ColumnOrName, payments: ColumnOrName,
                    credit: ColumnOrName) -> Column:
    """Simple yearly-free interest ``(annuity * n / credit - 1) / n``."""
    total = col(annuity) * col(payments)
    return safe_div(safe_div(total, credit) - F.lit(1.0), payments)


def product(cols: Sequence[ColumnOrName]) -> Column:
    """Product of the columns; NULL if any is NULL."""
    out = col(cols[0])
    for c in cols[1:]:
        out = out * col(c)
    return out


def weighted_sum(cols: Sequence[ColumnOrName], weights: Sequence[float]) -> Column:
    """``sum(w_i * c_i)``; NULL if any input is NULL."""
    out = None
    for c, w in zip(cols, weights):
        term = col(c) * F.lit(float(w))
        out = term if out is None else out + term
    return out


def _present(cols: Sequence[ColumnOrName]) -> Column:
    """Array of the non-null values of the columns, as doubles."""
    return F.filter(F.array(*[col(c).cast("double") for c in cols]), lambda v: v.isNotNull())


def row_count(cols: Sequence[ColumnOrName]) -> Column:
    """Number of non-null values across the columns."""
    return F.size(_present(cols))


def row_sum(cols: Sequence[ColumnOrName]) -> Column:
    """Sum of the non-null values across the columns (0 if all are NULL)."""
    return F.aggregate(_present(cols), F.lit(0.0), lambda acc, v: acc + v)


def row_mean(cols: Sequence[ColumnOrName]) -> Column:
    """Mean of the non-null values; NULL when all are NULL."""
    arr = _present(cols)
    n = F.size(arr)
    return F.when(n > 0, F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / n)


def _central_sum(arr: Column, mean: Column, power: int) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + F.pow(v - mean, F.lit(float(power))))


def row_variance(cols: Sequence[ColumnOrName]) -> Column:
    """Population variance (divided by the count) of the non-null values."""
    arr = _present(cols)
    n = F.size(arr)
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / n
    return F.when(n > 0, _central_sum(arr, mean, 2) / n)


def row_median(cols: Sequence[ColumnOrName]) -> Column:
    """Median of the non-null values (mean of the middle two for an even count)."""
    arr = F.array_sort(_present(cols))
    n = F.size(arr)
    lo = F.try_element_at(arr, (F.floor((n - 1) / 2) + 1).cast("int"))
    hi = F.try_element_at(arr, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def row_min(cols: Sequence[ColumnOrName]) -> Column:
    """Smallest non-null value (``least`` skips NULLs)."""
    return F.least(*[col(c).cast("double") for c in cols])


def row_max(cols: Sequence[ColumnOrName]) -> Column:
    """Largest non-null value (``greatest`` skips NULLs)."""
    return F.greatest(*[col(c).cast("double") for c in cols])


def row_kurtosis(cols: Sequence[ColumnOrName]) -> Column:
    """Bias-corrected excess kurtosis of the non-null values of a row.

    With mean m and ``s_k = sum((x - m)^k)`` over n values:
    ``(n-1)/((n-2)(n-3)) * (n(n+1) s4/s2^2 - 3(n-1))``; 0 when all values are
    equal; NULL for fewer than four values.
    """
    arr = _present(cols)
    n = F.size(arr).cast("double")
    mean = F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / n
    s2 = _central_sum(arr, mean, 2)
    s4 = _central_sum(arr, mean, 4)
    value = ((n - 1) / ((n - 2) * (n - 3))
             * (n * (n + 1) * s4 / (s2 * s2) - 3 * (n - 1)))
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(s2 == 0, F.lit(0.0))
            .otherwise(value))
