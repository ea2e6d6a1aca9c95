"""Order-insensitive comparison of two result tables with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str]) -> None:
    """Same multiset of rows over ``columns``, floats within tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got[columns].itertuples(index=False)),
               key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want[columns].itertuples(index=False)),
               key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\nwant {b}"
