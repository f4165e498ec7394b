"""Table readers.

Tables live as Parquet (a file or a folder of part files) named
``<data_dir>/<name>.parquet``. Raw exports may also arrive as CSV; both
readers apply a declared schema so that a cell that does not fit its type
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column names and types of the university record tables.
UNIVERSITY_SCHEMAS = {
    "accepted": "acc_term_id STRING, sid BIGINT, first_name STRING, last_name STRING, major STRING",
    "alumni": "sid BIGINT",
    "courses": "dept STRING, course STRING, prereq STRING, credits STRING",
    "expelled": "sid BIGINT",
    "faculty": "fid BIGINT, first_name STRING, last_name STRING, dept STRING",
    "grades": "term_id STRING, course STRING, sid BIGINT, fid BIGINT, grade STRING",
    "unretained": "sid BIGINT",
}

# Declared column names and types of the film catalogue.
MOVIE_SCHEMA = (
    "row_id BIGINT, name STRING, rating STRING, genre STRING, year INT, released STRING, score DOUBLE, "
    "votes DOUBLE, director STRING, writer STRING, star STRING, country STRING, budget DOUBLE, "
    "gross DOUBLE, company STRING, runtime DOUBLE"
)

# Declared column names and types of the daily panel tables.
PANEL_SCHEMAS = {
    "deaths": (
        "iso_code STRING, continent STRING, location STRING, date TIMESTAMP_NTZ, "
        "population DOUBLE, total_cases DOUBLE, new_cases DOUBLE, total_deaths STRING, "
        "new_deaths STRING, reproduction_rate DOUBLE"
    ),
    "vaccinations": (
        "iso_code STRING, continent STRING, location STRING, date TIMESTAMP_NTZ, "
        "total_tests DOUBLE, positive_rate DOUBLE, total_vaccinations DOUBLE, "
        "new_vaccinations STRING, people_vaccinated DOUBLE"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim stray spaces from column names (``'UniqueID '`` -> ``'UniqueID'``)."""
    renamed = {c: c.strip() for c in df.columns if c != c.strip()}
    return df.withColumnsRenamed(renamed) if renamed else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``data_dir`` with clean column names."""
    return normalize_names(spark.read.parquet(table_path(data_dir, name)))


def _schema(ddl: str | StructType) -> StructType:
    return ddl if isinstance(ddl, StructType) else StructType.fromDDL(ddl)


def read_declared(
    spark: SparkSession, path: str, ddl: str | StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` with the declared schema ``ddl``.

    Parquet columns are matched by name and converted with ``try_cast``, so a
    value that does not fit the declared type is NULL; a declared column the
    file lacks is all NULL. CSV is read with a header, columns bound by
    position, in permissive mode (bad cells become NULL).
    """
    schema = _schema(ddl)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raw = normalize_names(spark.read.format(fmt).load(path))
    present = set(raw.columns)
    return raw.select(
        *[
            (
                F.col(f.name).try_cast(f.dataType)
                if f.name in present
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in schema.fields
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str | StructType | None = None,
    *,
    sep: str = ",",
    null_values: tuple[str, ...] = (),
    multi_line: bool = False,
    infer: bool = True,
) -> DataFrame:
    """Read a CSV export with a header row.

    With ``ddl`` the columns take the declared names and types by position
    and unparsable cells become NULL; without it types are inferred (one
    extra pass over the file), or all columns are text if ``infer`` is off. Doubled quotes inside quoted fields are
    accepted. ``null_values`` lists extra tokens to read as NULL (for
    example ``("NA", "N/A")``); they are applied to text columns. With
    ``multi_line`` quoted text may hold line breaks.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
    )
    if ddl is None:
        reader = reader.option("inferSchema", infer)
    else:
        reader = reader.schema(_schema(ddl))
    df = normalize_names(reader.csv(path))
    if null_values:
        tokens = list(null_values)
        df = df.withColumns(
            {
                f.name: F.when(~F.col(f.name).isin(tokens), F.col(f.name))
                for f in df.schema.fields
                if f.dataType.simpleString() == "string"
            }
        )
    return df
