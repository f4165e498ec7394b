"""The most similar earlier rows of a group, for every row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.store import work_root

#: Rows on each side that a task compares at a time.
BLOCK = 1 << 17
#: Rows of a leaf, and leaves that are compared at a time.
_LEAF, _LEAVES = 64, 16


def _leaves(at: np.ndarray, day: np.ndarray) -> list[np.ndarray]:
    """Row numbers in groups that are close in time and place."""
    found = []
    rest = np.array_split(np.argsort(day, kind="stable"), min(16, len(day) // _LEAF + 1))
    while rest:
        rows = rest.pop()
        if len(rows) > _LEAF:
            here = at[rows]
            widest = np.argmax(here.max(axis=0) - here.min(axis=0))
            rest += np.split(rows[np.argpartition(here[:, widest], len(rows) // 2)], [len(rows) // 2])
        elif len(rows):
            found.append(rows)
    return found


def _closest(wanted: pa.Table, others: pa.Table, k: int, days: int) -> pa.Table:
    """The ``k`` best of ``others`` for each row of ``wanted``.

    Leaves of ``others`` are compared nearest first, until the next one is
    farther away than what has been found.
    """
    kinds = {"id": pa.int64(), "other": pa.int64(), "day": pa.int32(), "distance": pa.float64()}
    if not len(wanted) or not len(others):
        return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})
    column = lambda table, name: table.column(name).combine_chunks().to_numpy(zero_copy_only=False)
    place = lambda table: pc.list_flatten(table.column("place")).to_numpy().reshape(len(table), -1)
    day, ids = column(others, "day"), column(others, "id")
    order = np.lexsort((ids, -day))  # equal distances keep this order
    day, ids, apart, at = day[order], ids[order], column(others, "apart")[order], place(others)[order]
    leaves = _leaves(at, day)
    low, high = (np.array([f(at[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    oldest, latest = (np.array([f(day[x]) for x in leaves]) for f in (np.min, np.max))
    own_id, own_day, own_apart, own_at = column(wanted, "id"), column(wanted, "day"), column(wanted, "apart"), place(wanted)
    found = []
    for rows in _leaves(own_at, own_day):
        here, d = own_at[rows], own_day[rows, None]
        gap = np.maximum(0, np.maximum(low - here.max(axis=0), here.min(axis=0) - high)).sum(axis=1)
        near = np.flatnonzero((oldest < d.max()) & (latest >= d.min() - days))
        near = near[np.argsort(gap[near], kind="stable")]
        # Complex numbers are ordered by distance, then by place in the order above.
        best = np.full((len(rows), k), complex(np.inf, 0))
        for i in range(0, len(near), _LEAVES):
            # Distances are rounded, so a little more may still be equal.
            if gap[near[i]] > best[:, -1].real.max() + 1e-5:
                break
            some = np.concatenate([leaves[x] for x in near[i : i + _LEAVES]])
            distance = np.round(sum(np.abs(at[some, f] - here[:, f, None]) for f in range(at.shape[1])), 6)
            distance[(day[some] >= d) | (day[some] < d - days) | (apart[some] == own_apart[rows, None])] = np.inf
            # What is farther than the worst so far need not be ordered.
            some, distance = (x[..., (distance <= best[:, -1:].real).any(axis=0)] for x in (some, distance))
            both = np.empty((len(rows), k + len(some)), complex)
            both[:, :k], both[:, k:].real, both[:, k:].imag = best, distance, some
            best = np.sort(np.partition(both, k - 1, axis=1)[:, :k], axis=1)
        row, rank = np.nonzero(best.real < np.inf)
        other = best[row, rank].imag.astype(np.int64)
        found.append((own_id[rows[row]], ids[other], day[other], best[row, rank].real))
    return pa.table({name: pa.array(np.concatenate(x), kind) for (name, kind), x in zip(kinds.items(), zip(*found))})


def nearest_earlier(
    df: DataFrame,
    id_col: str,
    group: Sequence[str],
    date: str,
    apart: str,
    features: Sequence[str],
    *,
    k: int = 5,
    days: int = 365,
) -> DataFrame:
    """(id, rank, other, distance): the ``k`` rows most similar to each row among
    those of its ``group`` dated 1 to ``days`` days before it.

    The distance is the sum over ``features`` of the absolute differences,
    rounded to six places; equal ones rank by later date, then lower id. Rows
    of equal ``apart`` are not compared, nor are those with a NULL in any of
    the columns. Ids are whole numbers that do not repeat.

    Time is cut into periods of ``days``, so all candidates lie in a row's
    own period or the one before. Where they are many, both sides are cut
    into blocks, each pair of which gives its best ``k``. Within a block only
    rows near enough in time and place are compared.
    """
    work_root(df.sparkSession)
    rows = df.dropna(subset=[id_col, *group, date, apart, *features]).select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(*group).alias("group"),
        F.unix_date(date).alias("day"),
        F.xxhash64(apart).alias("apart"),
        F.array(*(F.col(c).cast("double") for c in features)).alias("place"),
    )
    rows = rows.withColumn("period", F.floor(F.col("day") / days)).checkpoint()
    own = rows.withColumn("wanted", F.lit(True))
    later = F.explode(F.array(F.col("period"), F.col("period") + 1)).alias("period")
    both = own.unionByName(rows.select("id", "group", "day", "apart", "place", later).withColumn("wanted", F.lit(False)))
    # Groups and periods are far fewer than rows; only those with several blocks are looked up.
    sizes = both.groupBy("group", "period").agg(F.ceil(F.count("id") / (2 * BLOCK)).alias("blocks")).where("blocks > 1")
    cut = both.join(sizes, ["group", "period"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cut = cut.withColumn("own", block).withColumn("other", number)
    key = F.when(F.col("wanted"), F.struct(F.col("own").alias("a"), F.col("other").alias("b"))).otherwise(
        F.struct(F.col("other").alias("a"), F.col("own").alias("b"))
    )

    def compare(table: pa.Table) -> pa.Table:
        mine = table.column("wanted")
        return _closest(table.filter(mine), table.filter(pc.invert(mine)), k, days)

    best = (
        cut.select(F.xxhash64("group", "period", key).alias("key"), "wanted", "id", "day", "apart", "place")
        .groupBy("key")
        .applyInArrow(compare, "id long, other long, day int, distance double")
    )
    order = Window.partitionBy("id").orderBy("distance", F.desc("day"), "other")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("id", "rank", "other", "distance")
