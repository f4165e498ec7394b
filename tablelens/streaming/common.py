"""Running a streaming aggregate into an upsert log."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from tablelens.sources.store import latest_rows, work_root


def stream_source(spark: SparkSession, path: str) -> str:
    """Path for a file stream: a folder as it is, a single file as a glob
    matching only that file (file streams list folders)."""
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and not _is_dir(spark, stripped):
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return stripped


def _is_dir(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))


def stream_folder(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Stable folder for the state and output of ``job`` reading ``source``."""
    key = hashlib.sha256(source.encode()).hexdigest()[:16]
    base = (root or f"{work_root(spark)}/tablelens").rstrip("/")
    # The log is partitioned by batch number; the folder name marks that
    # layout, so state written with another layout is never appended to.
    return f"{base}/streams/{job}/by-batch-{key}"


def run_to_upsert_log(
    aggregated: DataFrame,
    folder: str,
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Run streaming aggregate ``aggregated`` over all available input.

    Each micro-batch's updated groups (optionally passed through
    ``per_batch``) are appended to ``<folder>/table`` with their batch
    number; progress and state live in ``<folder>/checkpoint``. Returns the
    log's path.
    """
    log = f"{folder}/table"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = per_batch(batch) if per_batch else batch
        tagged = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(log)

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def _snapshots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Complete snapshots of ``folder`` as (last batch covered, path)."""
    sc = spark.sparkContext
    jvm = sc._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{folder}/snapshots")
    fs = base.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            found.append((int(name[5:].split("-")[0]), status.getPath().toString()))
    return sorted(found)


def _current_with_version(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame | None:
    log = f"{folder}/table"
    if not _exists(spark, log):
        return None
    rows = spark.read.parquet(log)
    snaps = _snapshots(spark, folder)
    if snaps:
        upto, path = snaps[-1]
        # Batches up to ``upto`` are in the snapshot; only later batch
        # folders are read (partition pruning on batch_id).
        rows = spark.read.parquet(path).unionByName(rows.where(F.col("batch_id") > upto))
    return latest_rows(rows, keys)


def current_table(
    spark: SparkSession, folder: str, keys: list[str], columns: list[str], schema: str
) -> DataFrame:
    """Latest row per key of the upsert log in ``folder``, with ``columns`` in
    order; an empty frame of ``schema`` when no batch has produced rows."""
    current = _current_with_version(spark, folder, keys)
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*columns)


def compact_upsert_log(spark: SparkSession, folder: str, keys: list[str]) -> str | None:
    """Write the current table of ``folder`` as a snapshot covering every
    batch so far; later reads start from it and skip the older batches.

    The snapshot is a new folder; the log itself is left as it is.
    """
    current = _current_with_version(spark, folder, keys)
    if current is None:
        return None
    upto = spark.read.parquet(f"{folder}/table").agg(F.max("batch_id")).first()[0]
    path = f"{folder}/snapshots/upto={int(upto):012d}-{uuid.uuid4().hex[:12]}"
    current.write.mode("errorifexists").parquet(path)
    return path


def compact_when_due(spark: SparkSession, folder: str, keys: list[str], every: int | None) -> str | None:
    """Compact the log of ``folder`` once at least ``every`` batches have
    been appended since the newest snapshot (never when ``every`` is None)."""
    log = f"{folder}/table"
    if not every or not _exists(spark, log):
        return None
    snaps = _snapshots(spark, folder)
    upto = snaps[-1][0] if snaps else -1
    newest = spark.read.parquet(log).agg(F.max("batch_id")).first()[0]
    if newest is not None and newest - upto >= every:
        return compact_upsert_log(spark, folder, keys)
    return None
