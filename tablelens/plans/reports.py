"""Writing a suite of reports, each to its own Parquet output."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.store import fresh_path

# Reports are independent jobs; several are planned and written at once so
# the cluster is not idle while one report's driver-side planning or last
# stage runs.
_PARALLEL_WRITES = 6


def export_reports(
    spark: SparkSession,
    suite: str,
    reports: dict[str, Callable[[], DataFrame]],
    root: str | None = None,
) -> DataFrame:
    """Build and write each report to ``<new run folder>/<report name>``.

    ``reports`` maps names to functions returning the report's DataFrame, so
    building (which may run small sizing jobs) also happens concurrently.
    Returns one row per report: report, path, n_rows (counted from the
    written files).
    """
    base = fresh_path(spark, f"reports/{suite}", root)
    paths = {name: f"{base}/{name}" for name in reports}

    def write(name: str) -> None:
        reports[name]().write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=_PARALLEL_WRITES) as pool:
        list(pool.map(write, list(reports)))
    counts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("report"),
            F.lit(path).alias("path"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
