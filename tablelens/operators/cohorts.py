"""Cohorts and rates: membership, shares, weighted means, completion rates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_ids(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``df``.

    Duplicates collapse in a map-side partial aggregate, so a key repeated
    in a third of the rows costs one row per task in the shuffle.
    """
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def any_of(frames: list[DataFrame], key: str) -> DataFrame:
    """Distinct ``key`` values present in any of ``frames``."""
    return member_ids(reduce(DataFrame.unionByName, [f.select(key) for f in frames]), key)


def flag_membership(df: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``key`` is in ``members``.

    ``members`` must be distinct on ``key`` (see :func:`member_ids`) so the
    left join neither drops nor repeats rows.
    """
    marked = members.select(key, F.lit(True).alias(flag))
    return df.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def split_cohorts(
    base: DataFrame,
    key: str,
    include: DataFrame,
    exclude: list[DataFrame],
    *,
    status: str = "status",
    inside: str = "current",
    outside: str = "former",
) -> DataFrame:
    """Rows of ``base`` whose ``key`` occurs in ``include``, labelled
    ``inside`` unless the key is in any of ``exclude`` (then ``outside``).

    NULL keys match nothing; NULLs in the lists exclude nobody.
    """
    enrolled = base.join(member_ids(include, key), key, "left_semi")
    flagged = flag_membership(enrolled, any_of(exclude, key), key, "_left")
    return flagged.withColumn(
        status, F.when(F.col("_left"), F.lit(outside)).otherwise(F.lit(inside))
    ).drop("_left").select(*base.columns, status)


def share_of_total(
    grouped: DataFrame, count_col: str, output: str, places: int, total: str | None = None
) -> DataFrame:
    """Add ``output`` = ``count_col`` / total, rounded half up to ``places``.

    ``total`` names a column holding the denominator; by default it is the
    sum of ``count_col`` over all groups, computed as a one-row aggregate
    and broadcast to the groups (a size fixed at one row).
    """
    if total is None:
        sums = grouped.agg(F.sum(count_col).alias("_total"))
        grouped = grouped.join(F.broadcast(sums))
        total = "_total"
        drop = ["_total"]
    else:
        drop = []
    ratio = F.try_divide(F.col(count_col).cast("double"), F.col(total).cast("double"))
    return grouped.withColumn(output, F.round(ratio, places)).drop(*drop)


def weighted_mean(
    df: DataFrame,
    keys: list[str],
    value: Column,
    weight: Column,
    output: str,
    places: int | None = 2,
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """sum(weight x value) / sum(weight) per ``keys``.

    A row with a weight but no value adds its weight to the denominator
    only (it counts like a zero), unless ``skip_missing``. NULL when no
    product exists or the weights sum to 0.
    """
    w = F.when(value.isNotNull(), weight) if skip_missing else weight
    stats = df.groupBy(*keys).agg(
        F.sum(weight * value).alias("_num"), F.sum(w).alias("_den")
    )
    ratio = F.try_divide(F.col("_num").cast("double"), F.col("_den").cast("double"))
    if places is not None:
        ratio = F.round(ratio, places)
    return stats.withColumn(output, ratio).drop("_num", "_den")


def completion_rate(
    df: DataFrame, group: str, flag: str, places: int = 4, *, keep_empty: bool = False
) -> DataFrame:
    """Per non-NULL ``group``: n_alumni (rows with ``flag``), n_former (all
    rows), grad_rate = n_alumni / n_former rounded half up.

    Groups without a flagged row are dropped unless ``keep_empty``.
    """
    rates = (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count_if(F.col(flag)).alias("n_alumni"),
            F.count(F.lit(1)).alias("n_former"),
        )
    )
    if not keep_empty:
        rates = rates.where(F.col("n_alumni") > 0)
    return rates.withColumn(
        "grad_rate", F.round(F.col("n_alumni") / F.col("n_former"), places)
    )


def category_shares(
    df: DataFrame, key: str, category: str, values: list[str], places: int = 2
) -> DataFrame:
    """Per ``key``: N = rows, and for each value v in ``values`` the
    share prop<v> = (rows whose ``category`` equals v exactly) / N."""
    counts = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("N"),
        *[F.count_if(F.col(category) == F.lit(v)).alias(f"count{v}") for v in values],
    )
    return counts.select(
        key,
        "N",
        *[F.round(F.col(f"count{v}") / F.col("N"), places).alias(f"prop{v}") for v in values],
    )
