"""Categorical encoding: replace values by integer codes.

The columns to encode are unpivoted into one long frame (id, column,
value), from which a single dictionary (column, value) -> code is built,
numbered per column with the distributed prefix sum. Columns with few
different values are then looked up where their rows are read, by broadcast
within a checked size. The others are joined by value in their long form and
pivoted back, all at once. NULL becomes -1.

Values are compared through their text form, which for numbers is exact
(distinct numbers print differently once -0.0 is folded into 0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablelens.operators.ranking import row_position
from tablelens.operators.sizing import broadcast_limit, checked_broadcast
from tablelens.sources.store import work_root

# Safety factor over the sketch's distinct-count estimate (its typical
# relative error is 5%), so the bound handed to the ranking is an upper one.
_ESTIMATE_MARGIN = 2.0
#: Different values that a column looked up by broadcast may have. In memory an
#: entry takes several times the bytes of a short text, on the driver as well.
FEW_VALUES = 20_000


def _dictionary_size(df: DataFrame, cols: list[str]) -> int:
    """Upper bound on the dictionary size: distinct non-NULL values summed
    over ``cols``, from one pass of mergeable distinct-count sketches."""
    row = df.agg(*[F.approx_count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    return int(sum(row[f"d{i}"] for i in range(len(cols))) * _ESTIMATE_MARGIN) + 16


def value_text(df: DataFrame, c: str) -> Column:
    """Column ``c`` as text that differs exactly where its values do."""
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        col = col + F.lit(0.0)
    return col.cast("string")


def _long(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(c).alias("_col"), value_text(df, c).alias("_val")) for c in cols]
    )
    return df.select(id_col, F.inline(entries))


def _small_columns(dictionary: DataFrame) -> tuple[set[str], int]:
    """Columns whose entries may be broadcast together, smallest first, and
    the largest number of values that a column has."""
    sizes = dictionary.groupBy("_col").agg(
        F.sum(F.octet_length("_val") + 16).alias("bytes"), F.sum("_n").alias("n"), F.count("_val").alias("different")
    ).orderBy("bytes").collect()  # one row per column
    left, small = broadcast_limit(dictionary.sparkSession), set()
    for row in sizes:
        left -= row["bytes"]
        if left >= 0 and row["different"] <= FEW_VALUES:
            small.add(row["_col"])
    return small, max((row["n"] for row in sizes), default=0)


def _apply_large(df: DataFrame, cols: list[str], id_col: str, dictionary: DataFrame, n: int) -> DataFrame:
    """(``id_col``, a code per column of ``cols``), joined by value.

    Values that hold over a thousandth of a column are matched by broadcast,
    so none of them gathers its rows in one task. The others are joined by
    merging: packed as shuffled rows they may look small enough to broadcast.
    """
    keys = ["_col", "_val"]
    entries = dictionary.where(F.col("_col").isin(cols)).select(*keys, "_code", (F.col("_n") * 1000 > n).alias("_common"))
    common = checked_broadcast(entries.where("_common").drop("_common"))
    looked_up = _long(df, cols, id_col).join(common, keys, "left")
    missing = F.col("_code").isNull() & F.col("_val").isNotNull()
    rare = looked_up.where(missing).drop("_code").join(entries.where("not _common").drop("_common").hint("merge"), keys)
    coded = looked_up.where(~missing).unionByName(rare)
    return coded.groupBy(id_col).pivot("_col", cols).agg(F.first("_code"))


def _apply(df: DataFrame, cols: list[str], id_col: str, dictionary: DataFrame) -> DataFrame:
    """``df`` with ``cols`` replaced by their codes from (_col, _val, _code, _n)."""
    work_root(df.sparkSession)
    dictionary = dictionary.checkpoint()
    small, n = _small_columns(dictionary)
    large = [c for c in cols if c not in small]
    place = {c: i for i, c in enumerate(cols)}
    rest = [c for c in df.columns if c not in large]
    coded = df.select(*[(value_text(df, c) if c in small else F.col(f"`{c}`")).alias(c) for c in rest])
    for c in small:
        entries = dictionary.where(F.col("_col") == c).select(F.col("_val").alias(c), F.col("_code").alias(f"_code{place[c]}"))
        coded = coded.join(F.broadcast(entries), c, "left")
    if large:
        names = {c: f"_code{place[c]}" for c in large}
        coded = coded.join(_apply_large(df, large, id_col, dictionary, n).withColumnsRenamed(names).hint("merge"), id_col)
    code = lambda c: F.coalesce(F.col(f"_code{place[c]}"), F.lit(-1)).cast("bigint").alias(c)
    return coded.select(*[code(c) if c in place else F.col(f"`{c}`") for c in df.columns])


def encode_sorted(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Replace each of ``cols`` by the 0-based position of its value among
    the column's distinct non-NULL values in ascending order (text by code
    point, case-sensitive); NULL becomes -1.

    ``id_col`` must be unique; it carries each row through the unpivot.
    Meant for text columns: numbers would be ordered as text.
    """
    long = _long(df, cols, id_col)
    values = long.where(F.col("_val").isNotNull()).groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("_n"))
    dictionary = row_position(
        values, ["_val"], ["_col"], output="_code", rows_at_most=_dictionary_size(df, cols)
    )
    return _apply(df, cols, id_col, dictionary)


def encode_first_seen(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Replace each of ``cols`` by the 0-based rank of its value's first
    appearance when rows are read in ``id_col`` order; NULL becomes -1.

    ``id_col`` must be unique (Spark has no row order of its own).
    """
    long = _long(df, cols, id_col)
    first = (
        long.where(F.col("_val").isNotNull())
        .groupBy("_col", "_val")
        .agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n"))
    )
    dictionary = row_position(
        first, ["_first"], ["_col"], output="_code", rows_at_most=_dictionary_size(df, cols)
    ).drop("_first")
    return _apply(df, cols, id_col, dictionary)
