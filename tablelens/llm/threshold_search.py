"""Exact top-k search by inner product with the threshold algorithm.

For each dimension the vectors are kept in a list sorted by that component.
A query goes down all lists together, from the end where its own component
makes products large, and scores each vector when it first meets it. The
products at the current depth add up to a bound that no vector further down
can pass; once the k-th best score is above it, the search is complete.

Vectors are held in blocks of up to ``BLOCK`` rows with their sorted lists,
queries in blocks as well, and each pair of blocks is a unit of work. Only
the best ``k`` of each block go on to the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.store import work_root

BLOCK = 8192


def usable(vector: Column) -> Column:
    """True for vectors that can be compared: not NULL, not empty, all components finite."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, wrong), F.lit(False))


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> tuple[DataFrame, int]:
    """One row per block: (dim, {prefix}, {prefix}_ids, {prefix}_values), the last two as packed numbers;
    and the number of blocks, which are counted from 0."""
    count = max(1, math.ceil(vectors.count() / rows))

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy().astype(np.int64)
        values = np.array(table.column("vector").to_pylist(), np.float64)
        order = np.argsort(ids, kind="stable")
        return pa.table(
            {
                "dim": pa.array([values.shape[1]], pa.int32()),
                prefix: table.column("block")[:1].combine_chunks(),
                f"{prefix}_ids": pa.array([ids[order].tobytes()], pa.binary()),
                f"{prefix}_values": pa.array([values[order].tobytes()], pa.binary()),
            }
        )

    blocks = (
        vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
        .groupBy(F.size("vector").alias("dim"), "block")
        .applyInArrow(pack, f"dim int, {prefix} long, {prefix}_ids binary, {prefix}_values binary")
    )
    return blocks, count


class SortedLists:
    """The vectors of a block with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.rising = np.ascontiguousarray(np.argsort(values, axis=0, kind="stable").T)
        self.sorted = np.take_along_axis(values.T, self.rising, axis=1)

    def top(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the ``k`` best vectors but the one with id ``own``,
        best first, ties by smaller id. Rows are in order of id."""
        n = len(self.ids)
        dims = np.flatnonzero(query)
        up = query[dims] < 0  # these lists are read from their small end
        seen = self.ids == own
        rows, scores = np.empty(0, np.int64), np.empty(0)
        depth, step = 0, max(8, n // 256)
        while depth < n:
            end = min(n, depth + step) if len(dims) else n
            met = ~seen
            if end < n:
                met = np.zeros(n, bool)
                met[self.rising[dims[up], depth:end]] = True
                met[self.rising[dims[~up], n - end : n - depth]] = True
                met &= ~seen
            new = np.flatnonzero(met)
            seen |= met
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.values[new] @ query])
            if len(rows) > k:
                cut = np.partition(scores, len(scores) - k)[len(scores) - k]
                rows, scores = rows[scores >= cut], scores[scores >= cut]
                edge = np.where(up, self.sorted[dims, end - 1], self.sorted[dims, n - end])
                if cut > edge @ query[dims] or seen.all():
                    break
            depth, step = end, 4 * step
        best = np.lexsort((rows, -scores))[:k]
        return rows[best], scores[best]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Returns query_id, rank (from 1), ``id_col`` and score (double). Both
    frames have an integer id and an array of numbers; a query does not find
    the vector with its own id. Equal scores rank by smaller id. Rows that
    are not :func:`usable` or have a NULL id take no part, and only vectors
    with as many components as the query are compared. Repeated ids must not
    occur among the queries.
    """
    work_root(vectors.sparkSession)
    clean = lambda df: df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    held, count = _blocks(clean(vectors), BLOCK, "block")
    asked = _blocks(clean(queries), 512, "query")[0].checkpoint()
    # Every block of vectors meets every block of queries, as rows of packed numbers.
    # The queries are repeated for it, so that a task gets some blocks of vectors only.
    repeated = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))
    pairs = held.join(repeated, ["dim", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for dim, block, ids, values, query_ids, query_values in zip(*batch.columns):
                d = dim.as_py()
                if last != (d, block.as_py()):
                    last = d, block.as_py()
                    lists = SortedLists(np.frombuffer(ids.as_py(), np.int64), np.frombuffer(values.as_py()).reshape(-1, d))
                own = np.frombuffer(query_ids.as_py(), np.int64)
                found = [lists.top(q, k, i) for i, q in zip(own.tolist(), np.frombuffer(query_values.as_py()).reshape(-1, d))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(r) for r, _ in found])),
                        pa.array(lists.ids[np.concatenate([r for r, _ in found])]),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["query_id", "id", "score"],
                )

    best = (
        pairs.select("dim", "block", "block_ids", "block_values", "query_ids", "query_values")
        .repartition("block", "query_ids")
        .mapInArrow(search, "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
