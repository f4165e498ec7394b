"""Table-level updates expressed as new frames (Spark tables are immutable)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def update_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Overwrite column ``name`` with ``value``, keeping the column's type
    (the value is converted, NULL where it does not fit)."""
    return df.withColumn(name, value.try_cast(df.schema[name].dataType))


def transform_columns(
    df: DataFrame,
    transform: Callable[[Column], Column],
    types: tuple[type[DataType], ...] | None = None,
) -> DataFrame:
    """Apply ``transform`` to every column, or to the columns whose type is
    one of ``types``, in one projection; other columns pass unchanged."""
    chosen = [
        f.name for f in df.schema.fields if types is None or isinstance(f.dataType, types)
    ]
    return df.withColumns({c: transform(F.col(f"`{c}`")) for c in chosen})
