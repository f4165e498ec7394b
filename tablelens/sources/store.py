"""Where jobs write: outputs, staging tables, published views.

Every job writes into a shared work folder taken from the session setting
``spark.checkpoint.dir`` (the same folder Spark uses for reliable
checkpoints), so outputs and checkpoints survive the loss of an executor.
Each run writes a new, uniquely named folder and then points a name (a
temporary view or a catalog table) at it. A rerun therefore replaces what
the name shows without appending to, or deleting, an earlier run's files.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROOT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting (a test or a laptop run) gets a fresh private folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_ROOT_KEY} to a folder on shared storage; jobs write "
                "their outputs and checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="tablelens-")
        spark.conf.set(_ROOT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, never used folder for one run of ``job``."""
    base = (root or f"{work_root(spark)}/tablelens").rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/{job}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def write_fresh(
    df: DataFrame,
    job: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as Parquet into a new run folder of ``job``; return it."""
    path = fresh_path(df.sparkSession, job, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Tables materialised in this process: (application, key) -> path.
_MATERIALISED: dict[tuple[str, str], str] = {}


def materialise_once(
    spark: SparkSession, key: str, job: str, build, root: str | None = None, *, refresh: bool = False
) -> str:
    """Write ``build()`` once per session and ``key`` (for example a job
    name plus its input folder) and return where it is stored; later calls
    return the same location.

    Intermediate tables that several jobs start from are computed once this
    way instead of once per job. ``refresh`` writes a new copy.
    """
    slot = (spark.sparkContext.applicationId, key)
    if refresh or slot not in _MATERIALISED:
        _MATERIALISED[slot] = write_fresh(build(), job, root)
    return _MATERIALISED[slot]


def _quote_path(path: str) -> str:
    return path.replace("`", "``")


def publish(
    df: DataFrame, name: str, root: str | None = None
) -> DataFrame:
    """Materialise ``df`` and make temporary view ``name`` read it.

    Returns the stored rows read back, which cuts the lineage of ``df``.
    """
    spark = df.sparkSession
    path = write_fresh(df, name, root)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS "
        f"SELECT * FROM parquet.`{_quote_path(path)}`"
    )
    return spark.table(f"`{name}`")


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace temporary view ``name`` defined by ``sql``.

    The view keeps its SQL text, so each read re-plans it against the
    current contents of the tables it names.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
    return spark.table(f"`{name}`")


def stage_table(
    df: DataFrame, name: str, columns_ddl: str, root: str | None = None
) -> DataFrame:
    """Store ``df`` in a typed staging table ``name`` and read it back.

    Drops ``name`` if it exists, creates it with ``columns_ddl`` at a new
    location, inserts ``df`` by column position and returns the table. A
    rerun creates a fresh location, so rows are never doubled.
    """
    spark = df.sparkSession
    path = fresh_path(spark, f"staging/{name}", root)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(
        f"CREATE TABLE `{name}` ({columns_ddl}) USING parquet "
        f"LOCATION '{path}'"
    )
    df.write.insertInto(name)
    return spark.table(f"`{name}`")


def latest_rows(log: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Current rows of an upsert log frame: per key, the row of the highest
    version (the version column is kept).

    A streaming job appends each micro-batch's changed rows tagged with the
    batch number; replayed batches repeat identical rows, so any copy of the
    highest version is the current value.
    """
    values = [c for c in log.columns if c not in keys and c != version]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(version)).alias("_row"),
        F.max(version).alias(version),
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], version)


def read_latest(
    spark: SparkSession, path: str, keys: list[str], version: str = "batch_id"
) -> DataFrame:
    """Current rows of the upsert log stored at ``path`` (without the version)."""
    return latest_rows(spark.read.parquet(path), keys, version).drop(version)
