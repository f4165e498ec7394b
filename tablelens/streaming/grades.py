"""Instructors' letter-grade shares kept current as grade rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import UNIVERSITY_SCHEMAS, read_declared, table_path
from tablelens.streaming.common import (
    compact_when_due,
    current_table,
    run_to_upsert_log,
    stream_folder,
    stream_source,
)

LETTERS = ["A", "B", "C", "D", "F"]
COLUMNS = ["fid", "first_name", "last_name", "dept", "N", *[f"prop{x}" for x in LETTERS]]
SCHEMA = (
    "fid bigint, first_name string, last_name string, dept string, N bigint, "
    + ", ".join(f"prop{x} double" for x in LETTERS)
)


def grade_counts(grades: DataFrame) -> DataFrame:
    """Per instructor: all rows (N) and rows of each exact letter."""
    return grades.groupBy("fid").agg(
        F.count(F.lit(1)).alias("N"),
        *[F.count_if(F.col("grade") == F.lit(x)).alias(f"count{x}") for x in LETTERS],
    )


def shares_with_faculty(counts: DataFrame, faculty: DataFrame) -> DataFrame:
    """Counts matched to faculty listings, letters as rounded shares of N."""
    return counts.join(faculty, "fid").select(
        "fid",
        "first_name",
        "last_name",
        "dept",
        "N",
        *[F.round(F.col(f"count{x}") / F.col("N"), 2).alias(f"prop{x}") for x in LETTERS],
    )


def streaming_instructor_grade_distribution(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = 100,
) -> DataFrame:
    """Consume ``grades`` as a stream (faculty as a fixed table) and return
    the current distribution per instructor listing."""
    source = stream_source(spark, table_path(data_dir, "grades"))
    reader = spark.readStream.schema(UNIVERSITY_SCHEMAS["grades"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    faculty = read_declared(spark, table_path(data_dir, "faculty"), UNIVERSITY_SCHEMAS["faculty"])
    folder = stream_folder(spark, "instructor_grade_distribution", source, root)
    run_to_upsert_log(
        grade_counts(reader.parquet(source)),
        folder,
        per_batch=lambda batch: shares_with_faculty(batch, faculty),
    )
    compact_when_due(spark, folder, ["fid", "dept"], compact_every)
    return current_table(spark, folder, ["fid", "dept"], COLUMNS, SCHEMA)
