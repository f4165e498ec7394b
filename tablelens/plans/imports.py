"""Typed tables from CSV files: the exports of the film and university systems,
whose types are declared, and film catalogues from elsewhere, whose types are not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.encoding import value_text
from tablelens.operators.table import transform_columns
from tablelens.sources.store import fresh_path, stage_table
from tablelens.sources.tables import MOVIE_SCHEMA, UNIVERSITY_SCHEMAS, read_csv, table_path

SCHEMAS = {"movies": MOVIE_SCHEMA, **UNIVERSITY_SCHEMAS}
#: Catalog table that holds the latest film catalogue of undeclared types.
FILM_TABLE = "film_catalogue"
_WHOLE = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A CSV export with its declared types; empty text, NaN and cells that don't fit are NULL.

    Quoted text may hold line breaks, so a file is read by one task: large
    exports should come in parts. A blank line is no row; a table of one
    column needs "" for an empty cell.
    """
    df = read_csv(spark, path, ddl, null_values=("",), multi_line=True)
    numbers = [f.name for f in df.schema if f.dataType.simpleString() == "double"]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in numbers})


def import_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Import ``<name>.csv`` (a file or a folder of parts) of every table in ``data_dir``.

    Returns the new folder that holds the tables; every job takes it as its
    ``data_dir``. The temporary views ``imported_<name>`` show the latest import.
    """
    folder = fresh_path(spark, "imported", root)
    for name, ddl in SCHEMAS.items():
        path = table_path(folder, name)
        read_export(spark, f"{data_dir.rstrip('/')}/{name}.csv", ddl).write.parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(f"imported_{name}")
    return folder


def column_report(df: DataFrame, table: str) -> DataFrame:
    """(table, column_name, n_rows, n_filled, n_distinct) of every column."""
    numbered = list(enumerate(df.columns))
    figures = df.agg(
        F.count(F.lit(1)).alias("n"),
        *(F.count(c).alias(f"filled{i}") for i, c in numbered),
        *(F.count_distinct(c).alias(f"distinct{i}") for i, c in numbered),
    )
    rows = (
        F.struct(
            F.lit(table).alias("table"),
            F.lit(c).alias("column_name"),
            F.col("n").alias("n_rows"),
            F.col(f"filled{i}").alias("n_filled"),
            F.col(f"distinct{i}").alias("n_distinct"),
        )
        for i, c in numbered
    )
    return figures.select(F.inline(F.array(*rows)))


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports in ``data_dir`` and report how full each column is."""
    folder = import_tables(spark, data_dir)
    reports = [column_report(spark.read.parquet(table_path(folder, name)), name) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, reports)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Type of each text column of ``df``, judged by all its cells in one pass.

    ``bigint`` if every cell is a whole number of 64 bits, else ``double`` if
    every one is a decimal number, else ``string``, as for a column without
    values. Dates and numbers with units or separators stay text.
    """
    cells = list(enumerate(F.col(f"`{c}`") for c in df.columns))
    fits = df.agg(
        *(F.bool_and(c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull()).alias(f"whole{i}") for i, c in cells),
        *(F.bool_and(c.rlike(_DECIMAL)).alias(f"decimal{i}") for i, c in cells),
    ).first()
    kind = lambda i: "bigint" if fits[f"whole{i}"] else "double" if fits[f"decimal{i}"] else "string"
    return {c: kind(i) for i, c in enumerate(df.columns)}


def content_report(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, n_rows, n_filled, n_distinct) of every column.

    Equal values are counted together before they are shuffled, so a value
    that fills a column is one row per task.
    """
    cells = (F.struct(F.lit(i).alias("position"), value_text(df, c).alias("value")) for i, c in enumerate(df.columns, 1))
    values = df.select(F.inline(F.array(*cells))).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    figures = values.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"),
        F.count("value").alias("n_distinct"),
    )
    columns = [(i, *column) for i, column in enumerate(df.dtypes, 1)]
    names = df.sparkSession.createDataFrame(columns, "position int, column_name string, data_type string")
    return names.join(figures, "position", "left").na.fill(0, ["n_rows", "n_filled", "n_distinct"])


def import_film_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Import a film catalogue from CSV files of undeclared types and report its columns.

    ``data_dir`` is a folder of parts with equal headers, or one file. Spaces around a
    cell are removed, and an empty cell is NULL. The typed rows replace table
    ``film_catalogue``, from which later analyses start.
    """
    raw = read_csv(spark, data_dir, multi_line=True, infer=False)
    text = transform_columns(raw, lambda c: F.nullif(F.trim(c), F.lit("")))
    types = infer_types(text)
    typed = text.select(*(F.col(f"`{c}`").cast(kind).alias(c) for c, kind in types.items()))
    ddl = ", ".join(f"`{c}` {kind}" for c, kind in types.items())
    return content_report(stage_table(typed, FILM_TABLE, ddl, root))
