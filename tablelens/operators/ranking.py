"""Ordered positions and prefix sums without funnelling rows into one task.

``Window.orderBy`` without ``partitionBy`` (or a window over one huge group)
moves every row into a single task. :func:`prefix_sum` instead range-
partitions the rows on the ordering, takes running sums inside each range
partition, and adds the totals of all earlier partitions, which form a
table with one row per (partition, group).

Small groups skip the range machinery: when the largest group (the whole
input if there is no grouping) has at most ``max_local_rows`` rows (Spark
setting ``tablelens.ranking.maxLocalRows``, default 200,000), a plain
window partitioned by the groups is used, since no task then holds more
than that many rows of one group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.store import work_root

_LOCAL_ROWS_KEY = "tablelens.ranking.maxLocalRows"
_DEFAULT_LOCAL_ROWS = 200_000
# Target rows per range partition in the distributed path.
_ROWS_PER_PARTITION = 1_000_000


def _max_local_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(_LOCAL_ROWS_KEY, None)
    return int(value) if value is not None else _DEFAULT_LOCAL_ROWS


def prefix_sum(
    df: DataFrame,
    order_by: list[str | Column],
    weight: str | None = None,
    partition_by: list[str] | tuple[str, ...] = (),
    *,
    output: str = "before",
    max_local_rows: int | None = None,
    rows_at_most: int | None = None,
) -> DataFrame:
    """Add ``output`` = sum of ``weight`` over the rows that come strictly
    before each row in ``order_by`` order, within its ``partition_by`` group.

    Without ``weight`` each row weighs 1, so ``output`` is the row's 0-based
    position. Rows should be unique on ``partition_by`` + ``order_by``;
    ties get positions in an arbitrary but consistent order. NULL weights
    count as 0. ``rows_at_most`` is an upper bound on the size of the
    largest group known to the caller; it saves counting to choose the
    method.
    """
    partition_by = list(partition_by)
    w = F.coalesce(F.col(weight), F.lit(0)) if weight else F.lit(1)
    limit = _max_local_rows(df) if max_local_rows is None else max_local_rows
    if rows_at_most is not None:
        largest = rows_at_most
    elif partition_by:
        sizes = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_n"))
        largest = sizes.agg(F.max("_n")).first()[0] or 0
    else:
        largest = df.count()
    if largest <= limit:
        win = Window.partitionBy(*partition_by).orderBy(*order_by)
        frame = win.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(output, F.coalesce(F.sum(w).over(frame), F.lit(0)))
    return _distributed_prefix_sum(df, order_by, w, partition_by, output, df.count())


def _distributed_prefix_sum(
    df: DataFrame,
    order_by: list[str | Column],
    w: Column,
    partition_by: list[str],
    output: str,
    n: int,
) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)  # makes sure reliable checkpoints have a shared folder
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n / _ROWS_PER_PARTITION))
    # Pin the range partitioning: its boundaries come from a sample, so a
    # recomputation (after a lost executor, or in a second branch of the
    # plan) could place rows differently. A reliable checkpoint fixes them.
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(parts, *partition_by, *order_by)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_win = (
        Window.partitionBy("_pid", *partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local_win), F.lit(0)))
    totals = ranged.groupBy("_pid", *partition_by).agg(F.sum("_w").alias("_part"))
    offset_win = (
        Window.partitionBy(*partition_by)
        .orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_part").over(offset_win), F.lit(0))
    ).drop("_part")
    # Group keys may be NULL (a NULL group is a group), so match them null-safely.
    renamed = offsets.select(
        F.col("_pid").alias("_opid"),
        *[F.col(f"`{k}`").alias(f"_o{i}") for i, k in enumerate(partition_by)],
        "_offset",
    )
    if not partition_by:
        # One row per range partition: a size bounded by ``parts``.
        renamed = F.broadcast(renamed)
    cond = local["_pid"] == renamed["_opid"]
    for i, k in enumerate(partition_by):
        cond = cond & local[k].eqNullSafe(renamed[f"_o{i}"])
    joined = local.join(renamed, cond)
    return joined.withColumn(output, F.col("_offset") + F.col("_local")).drop(
        "_w", "_pid", "_local", "_offset", "_opid", *[f"_o{i}" for i in range(len(partition_by))]
    )


def row_position(
    df: DataFrame,
    order_by: list[str | Column],
    partition_by: list[str] | tuple[str, ...] = (),
    *,
    output: str = "position",
    max_local_rows: int | None = None,
    rows_at_most: int | None = None,
) -> DataFrame:
    """0-based position of each row in ``order_by`` order within its group."""
    return prefix_sum(
        df,
        order_by,
        None,
        partition_by,
        output=output,
        max_local_rows=max_local_rows,
        rows_at_most=rows_at_most,
    )
