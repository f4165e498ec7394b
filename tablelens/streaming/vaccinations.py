"""Per-location vaccination totals kept current as daily rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import parse_long
from tablelens.sources.tables import PANEL_SCHEMAS, table_path
from tablelens.streaming.common import (
    compact_when_due,
    current_table,
    run_to_upsert_log,
    stream_folder,
    stream_source,
)

COLUMNS = ["location", "vaccinations", "last_report_date", "n_rows"]
SCHEMA = "location string, vaccinations bigint, last_report_date timestamp_ntz, n_rows bigint"


def vaccination_totals(rows: DataFrame) -> DataFrame:
    """Per location (country rows only): summed whole-number doses, latest
    date with a parsable dose, and rows received. Works on a static or a
    streaming frame."""
    dose = parse_long("new_vaccinations")
    return (
        rows.where(F.col("continent").isNotNull())
        .groupBy("location")
        .agg(
            F.sum(dose).alias("vaccinations"),
            F.max(F.when(dose.isNotNull(), F.col("date"))).alias("last_report_date"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def streaming_vaccination_totals(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int | None = 100,
) -> DataFrame:
    """Consume ``vaccinations`` as a stream and return the current totals.

    New files in the table's folder are picked up on the next run; a run
    after a stop resumes from its checkpoint.
    """
    source = stream_source(spark, table_path(data_dir, "vaccinations"))
    reader = spark.readStream.schema(PANEL_SCHEMAS["vaccinations"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = stream_folder(spark, "vaccination_totals", source, root)
    run_to_upsert_log(vaccination_totals(reader.parquet(source)), folder)
    compact_when_due(spark, folder, ["location"], compact_every)
    return current_table(spark, folder, ["location"], COLUMNS, SCHEMA)
