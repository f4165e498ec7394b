"""Arithmetic that never raises and never yields NaN or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL if either is NULL, ``den`` is 0, or
    the result is not finite."""
    r = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.when(~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))), r)


def percent(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` with the guarantees of :func:`safe_ratio`."""
    return safe_ratio(num, den) * F.lit(100.0)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Spark rounds the shortest decimal form of a double, so a ratio of whole
    numbers such as 57/200 rounds as the exact fraction would (0.29).
    """
    return F.round(_col(c), places)
