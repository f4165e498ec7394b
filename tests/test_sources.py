"""Reading CSV exports and Parquet tables with declared schemas; table updates."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablelens.operators.table import transform_columns, update_column
from tablelens.plans import imports
from tablelens.sources.tables import normalize_names, read_csv, read_declared


def _write(text):
    folder = tempfile.mkdtemp(prefix="tablelens-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_with_declared_schema_nulls_bad_cells(spark):
    # Made-up rows for the test: a non-numeric id, a quoted comma, a doubled quote.
    path = _write('sid,name\n1,"Ann, B"\nx,"say ""hi"""\n3,NA\n')
    df = read_csv(spark, path, "sid BIGINT, name STRING", null_values=("NA",))
    assert [tuple(r) for r in df.collect()] == [(1, "Ann, B"), (None, 'say "hi"'), (3, None)]


def test_csv_inferred(spark):
    path = _write("a,b\n1,2.5\n2,3.5\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"a": "int", "b": "double"}


def test_parquet_declared_types_and_names(spark):
    folder = tempfile.mkdtemp(prefix="tablelens-pq-")
    raw = spark.createDataFrame([("7", "x"), ("bad", "y")], "`sid ` string, extra string")
    raw.write.parquet(os.path.join(folder, "t.parquet"))
    df = read_declared(spark, os.path.join(folder, "t.parquet"), "sid BIGINT, missing STRING")
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted([(7, None), (None, None)], key=str)
    assert normalize_names(raw).columns == ["sid", "extra"]


def test_update_and_transform_columns(spark):
    df = spark.createDataFrame([(1, " a ", 2.5)], "n int, s string, x double")
    updated = update_column(df, "n", F.lit("12"))
    assert updated.dtypes[0] == ("n", "int") and updated.first().n == 12
    trimmed = transform_columns(df, F.trim, (StringType,))
    assert trimmed.first().s == "a" and trimmed.first().x == 2.5


def test_film_csv_of_undeclared_types(spark, tmp_path):
    text = 'id,"big",price,code,note,none, day\n 1 ,9223372036854775808,1.5,7,"a ""b"",\nc", ,2020-01-01\n'
    (tmp_path / "part1.csv").write_text(text + '+2,3,-2e3,7x,A,,"2020-01-02"\n')
    (tmp_path / "part2.csv").write_text('id,big,price,code,note,none,day\n-3,,.5,7,a,"",\n1,3.0,1.50,,a,,\n')
    for _ in range(2):  # a rerun replaces the table
        found = imports.import_film_csv(spark, str(tmp_path)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [
        (1, "id", "bigint", 4, 4, 3),
        (2, "big", "double", 4, 3, 2),
        (3, "price", "double", 4, 4, 3),
        (4, "code", "string", 4, 3, 2),
        (5, "note", "string", 4, 4, 3),
        (6, "none", "string", 4, 0, 0),
        (7, "day", "string", 4, 2, 2),
    ]
    stored = {tuple(r) for r in spark.table(imports.FILM_TABLE).select("id", "note").collect()}
    assert stored == {(1, 'a "b",\nc'), (2, "A"), (-3, "a"), (1, "a")}


def test_film_csv_without_rows(spark, tmp_path):
    (tmp_path / "films.csv").write_text("name,year\n")
    found = imports.import_film_csv(spark, str(tmp_path / "films.csv")).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, "name", "string", 0, 0, 0), (2, "year", "string", 0, 0, 0)]
