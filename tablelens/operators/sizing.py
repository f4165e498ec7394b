"""Sizes of broadcasts and of the parts that tasks work on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.store import work_root

_BROADCAST_BYTES_KEY = "tablelens.join.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
#: Rows that a task groups at a time.
ROWS_PER_TASK = 1_000_000


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes that a broadcast join side may have (``tablelens.join.maxBroadcastBytes``)."""
    return int(spark.conf.get(_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def checked_broadcast(df: DataFrame) -> DataFrame:
    """``df`` pinned with a reliable checkpoint, marked for broadcast when it
    holds at most ``tablelens.join.maxBroadcastBytes`` (default 64 MB),
    measured as the length of its rows written as JSON.

    Meant for the usually small side of a join whose other side is large:
    once broadcast, the large side is joined where it is read instead of
    being shuffled. Above the limit the frame is joined normally. The
    checkpoint computes the frame once for both the measuring and the join.
    """
    spark = df.sparkSession
    work_root(spark)
    pinned = df.checkpoint(eager=True)
    size = pinned.agg(F.sum(F.length(F.to_json(F.struct(*pinned.columns))))).first()[0] or 0
    return F.broadcast(pinned) if size <= broadcast_limit(spark) else pinned


def dealt_by(df: DataFrame, key: str | list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``key`` to as many tasks as its number of rows asks for.

    For grouping by ``key`` (and more), or joining by exactly ``key``, where most groups are small. Files and
    shuffled rows of few different values compress so well that parts of a
    usual number of bytes hold more groups than a task has memory for.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    keys = [key] if isinstance(key, str) else key
    return df.repartition(max(least, math.ceil(df.count() / rows_per_task)), *keys)
