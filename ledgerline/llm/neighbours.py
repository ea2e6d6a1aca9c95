"""Exact search for the vectors with the highest inner product, by Voronoi cells.

Queries are grouped by the nearest of a few pivots, which are themselves
rows of the table.  Two figures describe a cell: the largest distance of a
query to its pivot, and a score that each of its queries is known to reach
K times, found among the pivots.  The inner product of a row with any query
of the cell is at most its product with the pivot plus its length times that
distance, so a row is sent only to cells where this bound reaches the known
score.  Each cell is solved on its own, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import save

PIVOTS = 32
DATA_SLICE = 50_000
QUERY_SLICE = 2_000


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one column as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, in floating point wherever that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2.0**52 else a @ b.T


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for every query row.

    ``vector`` is an array of integers.  Rows that lack an id, a vector or a
    component take no part, and no row of a query's own id is among its
    results.  Ties go to the smaller id.  With fewer than ``k`` other rows
    all are returned.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = save(rows.where("id is not null and v is not null and forall(v, x -> x is not null)")
                .withColumn("key", F.xxhash64("id", "v")), "vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    chosen = rows.groupBy("v").agg(F.min("id").alias("id")).orderBy(F.xxhash64("v"), "v").limit(PIVOTS).collect()
    pivot_ids = np.array([r["id"] for r in chosen], np.int64)
    pivots = np.array([r["v"] + [0] * (width - len(r["v"])) for r in chosen], np.int64).reshape(len(chosen), width)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["v"], width)
            scores = products(own, pivots)
            away = (own.astype(float) ** 2).sum(1)[:, None] - 2.0 * scores + (pivots.astype(float) ** 2).sum(1)
            cell = away.argmin(axis=1)
            others = np.where(batch["id"].to_numpy()[:, None] == pivot_ids, -np.inf, scores.astype(float))
            reached = np.sort(others, axis=1)[:, -k] if len(pivots) >= k else np.full(len(own), -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], batch["v"], pa.array(cell.astype(np.int32)),
                 pa.array(np.sqrt(np.maximum(away.min(axis=1), 0.0))), pa.array(reached)],
                names=["id", "key", "v", "cell", "away", "reached"])

    queries = save(rows.where("asks").select("id", "key", "v")
                   .mapInArrow(describe, "id long, key long, v array<long>, cell int, away double, reached double"), "queries")
    cells = queries.groupBy("cell").agg(F.max("away").alias("radius"), F.min("reached").alias("reached")).orderBy("cell").collect()
    numbers = np.array([c["cell"] for c in cells], np.int32)
    radius, reached = np.array([c["radius"] for c in cells]), np.array([c["reached"] for c in cells])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["v"], width)
            length = np.sqrt((own.astype(float) ** 2).sum(1))[:, None]
            bound = products(own, pivots[numbers]) + length * radius
            row, at = np.nonzero(bound + 1e-6 * (1.0 + np.abs(bound)) >= reached)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), batch["key"].take(pa.array(row)), batch["v"].take(pa.array(row)),
                                              pa.array(numbers[at], pa.int32())], names=["id", "key", "v", "cell"])

    slices, blocks = max(1, -(-n // DATA_SLICE)), max(1, -(-n_queries // QUERY_SLICE))
    spread = lambda count: F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = (rows.select("id", "key", "v").mapInArrow(route, "id long, key long, v array<long>, cell int")
            .withColumn("slice", spread(slices)).withColumn("block", every(blocks)))
    asked = queries.select("id", "key", "v", "cell").withColumn("block", spread(blocks)).withColumn("slice", every(slices))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        if len(left) and len(right):
            right = right.sort_by("id")
            ids, theirs = right["id"].to_numpy(), matrix(right["v"].combine_chunks(), width)
            own_ids, own_keys, own = left["id"].to_numpy(), left["key"].to_numpy(), matrix(left["v"].combine_chunks(), width)
            for at in range(0, len(own), 64):
                for i, scores in enumerate(products(own[at:at + 64], theirs), at):
                    other = np.flatnonzero(ids != own_ids[i])
                    found.extend((own_ids[i], own_keys[i], ids[j], scores[j]) for j in other[best(scores[other], k)])
        return pa.table({name: pa.array([int(f[c]) for f in found], pa.int64()) for c, name in enumerate(("query_id", "key", "vec_id", "score"))})

    near = (asked.groupBy("cell", "slice", "block").cogroup(data.groupBy("cell", "slice", "block"))
            .applyInArrow(solve, "query_id long, key long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
