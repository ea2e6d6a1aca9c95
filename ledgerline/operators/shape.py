"""Output shaping: fixed column lists and types, union by name, joins of blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_columns(spec: str) -> list[tuple[str, str]]:
    """``"A bigint, B double"`` -> ``[("A", "bigint"), ("B", "double")]``.

    Names may start with a digit (``12_TREND_DPD``), so this is a plain split
    rather than a DDL parse.
    """
    out = []
    for part in spec.split(","):
        part = part.strip()
        if part:
            name, _, typ = part.rpartition(" ")
            out.append((name.strip(), typ.strip()))
    return out


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select exactly the columns of ``spec``, in order, cast to their types."""
    return df.select(*[F.col(f"`{name}`").cast(typ).alias(name)
                       for name, typ in parse_columns(spec)])


def column_names(spec: str) -> list[str]:
    return [name for name, _ in parse_columns(spec)]


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; a column missing from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def attach(base: DataFrame, blocks: Sequence[DataFrame], key: str = "SK_ID_CURR") -> DataFrame:
    """Left-join feature blocks (each unique on ``key``) to ``base``.

    Duplicate feature names across blocks are rejected rather than silently
    suffixed.
    """
    seen = {c.lower() for c in base.columns}
    out = base
    for b in blocks:
        new = [c for c in b.columns if c != key]
        clash = [c for c in new if c.lower() in seen]
        if clash:
            raise ValueError(f"feature names already present: {clash[:5]}")
        seen.update(c.lower() for c in new)
        out = out.join(b, on=key, how="left")
    return out
