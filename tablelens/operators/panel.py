"""Per-entity time series over a panel keyed by (entity, time)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    daily: DataFrame,
    keys: list[str],
    order: str,
    value: str | Column,
    output: str,
) -> DataFrame:
    """Cumulative sum of ``value`` per ``keys`` in ``order`` order.

    ``daily`` must hold one row per (keys, order) value, so the window sees
    at most one row per time step of an entity (a daily series of a few
    years is a few thousand rows, however many raw rows a location has).
    Rows sharing an ``order`` value were summed beforehand, which gives the
    SQL ``RANGE ... CURRENT ROW`` meaning: equal times share one total. The
    total is NULL until the first non-NULL value and carries forward over
    later NULLs.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(output, F.sum(v).over(w))


def group_peaks(
    df: DataFrame, keys: list[str], measures: dict[str, Column]
) -> DataFrame:
    """Maximum of each measure expression per ``keys`` (NULLs skipped)."""
    return df.groupBy(*keys).agg(*[F.max(e).alias(n) for n, e in measures.items()])


def without_weekly_rhythm(df: DataFrame, entity: str, date: str, value: str, *, fewest: int = 5) -> DataFrame:
    """Add weekday_factor and adjusted: how a weekday's ``value`` usually compares
    with an average day, and ``value`` divided by that.

    Given one row per entity and day. Each day is compared with the mean of
    the seven days around it, in which every weekday occurs once, so growth
    plays little part. A weekday's factor is the median over its days, which
    single late bookings don't move; an entity's seven factors average 1.

    Both are NULL where a weekday has fewer than ``fewest`` days amid a full
    week with a positive mean; ``adjusted`` also where ``value`` is NULL or
    nothing is ever reported on that weekday. All windows share one shuffle.
    """
    day = F.unix_date(F.col(date).cast("date"))
    around = Window.partitionBy(entity).orderBy(day).rangeBetween(-3, 3)
    weekday, whole = Window.partitionBy(entity, F.weekday(date)), Window.partitionBy(entity)
    mean = F.when(F.count(value).over(around) == 7, F.avg(value).over(around))
    total = F.sum(F.col("_usual") / F.col("_rows")).over(whole)  # each weekday counts once
    known = F.min("_known").over(whole) >= fewest
    return (
        df.withColumn("_mean", mean)
        .withColumn("_ratio", F.when(F.col("_mean") > 0, F.col(value) / F.col("_mean")))
        .withColumns(
            {
                "_usual": F.median("_ratio").over(weekday),
                "_known": F.count("_ratio").over(weekday),
                "_rows": F.count(F.lit(1)).over(weekday),
            }
        )
        .withColumn("weekday_factor", F.when(known & (total > 0), 7 * F.col("_usual") / total))
        .withColumn("adjusted", F.try_divide(F.col(value), F.col("weekday_factor")))
        .drop("_mean", "_ratio", "_usual", "_known", "_rows")
    )
