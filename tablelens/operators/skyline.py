"""Rows that no other row beats when several columns count at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.sizing import checked_broadcast
from tablelens.sources.store import work_root

#: Points that a task holds on each side of a comparison.
BLOCK = 8192


def unbeaten_points(points: np.ndarray) -> np.ndarray:
    """The different rows of a finite 2-D array that no other row equals or exceeds in all columns."""
    # A row comes after all that beat it: its scaled sum is no larger, and where
    # rounding makes sums equal, it is smaller in the first column that differs.
    scale = np.abs(points).max(axis=0, initial=1)
    rest = points[np.lexsort((*points.T, (points / scale).sum(axis=1)))[::-1]]
    found = []
    while len(rest):
        found.append(rest[0])
        rest = rest[(rest > rest[0]).any(axis=1)]
    return np.array(found).reshape(-1, points.shape[1])


def _not_beaten_by(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Rows of ``points`` that exceed each row of ``others``, which holds none of them, in some column."""
    for other in others:
        points = points[(points > other).any(axis=1)]
    return points


def unbeaten(df: DataFrame, *, least: Sequence[str] = (), most: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` that no other row beats.

    A row beats another if it is at least as good in all the columns, lower
    being better in ``least`` and higher in ``most``, and better in one.
    Equal rows don't beat each other, so all of them stay or go. Rows with a
    NULL, NaN or infinite value in one of the columns take no part. Values
    are compared as doubles.

    Each task first drops what is beaten among the rows it reads, which
    leaves few. These are cut into blocks and each block is compared with
    every other, so no task holds more than two blocks, even where hardly any
    row is beaten.
    """
    work_root(df.sparkSession)
    value = {f"_v{i}": F.col(c).cast("double") for i, c in enumerate(least)}
    value |= {f"_v{i}": -F.col(c).cast("double") for i, c in enumerate(most, len(least))}
    names = list(value)
    schema = ", ".join(f"{n} double" for n in names)
    finite = df
    for v in value.values():
        finite = finite.where(F.abs(v) < float("inf"))  # false for NaN, which is the greatest number

    def table(points: np.ndarray) -> pa.Table:
        return pa.table({n: pa.array(-points[:, i], pa.float64()) for i, n in enumerate(names)})

    def array(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return -np.column_stack([rows.column(n).to_numpy(zero_copy_only=False) for n in names])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, len(names)))
        for batch in batches:
            best = unbeaten_points(np.concatenate([best, array(batch)]))
            if len(best) > BLOCK:
                yield from table(best).to_batches()
                best = best[:0]
        yield from table(best).to_batches()

    points = finite.select(*(v.alias(n) for n, v in value.items())).mapInArrow(within, schema).distinct().checkpoint()
    blocks = -(-points.count() // BLOCK) or 1
    own = F.pmod(F.xxhash64(*names), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = points.withColumn("own", own.cast("int")).withColumn("other", every)
    wanted = sides.select(*names, F.col("own").alias("a"), F.col("other").alias("b"), F.lit(True).alias("wanted"))
    against = sides.where("own != other").select(*names, F.col("other").alias("a"), F.col("own").alias("b"), F.lit(False).alias("wanted"))

    def compare(rows: pa.Table) -> pa.Table:
        mine = rows.column("wanted")
        points, others = array(rows.filter(mine)), array(rows.filter(pc.invert(mine)))
        return table(_not_beaten_by(unbeaten_points(points), unbeaten_points(others)))

    # What stays in every comparison is beaten by nothing.
    stays = wanted.union(against).groupBy("a", "b").applyInArrow(compare, schema)
    best = stays.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == blocks).drop("_n")
    return finite.withColumns(value).join(checked_broadcast(best), names, "left_semi").select(*df.columns)
