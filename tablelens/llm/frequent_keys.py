"""Looking up a value per key when one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one in so many rows are looked up by broadcast, so there are fewer of them than this.
SHARE = 1000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key``.

    ``lookup`` also tells in ``size`` how many rows have the key. The few
    keys that hold more than a thousandth of all rows are broadcast, so their
    rows stay where they are; the others are joined by a shuffle. ``size`` is
    not returned. Both frames are read twice and should be stored ones.
    """
    total = lookup.agg(F.sum(size)).first()[0] or 0
    often = F.col(size) * SHARE > total
    frequent, rare = F.broadcast(lookup.where(often).drop(size)), lookup.where(~often).drop(size)
    others = rows.join(F.broadcast(lookup.where(often).select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(rare, key))
