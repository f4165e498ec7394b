"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


# DuckDB type names and the Spark names of the same types.
_TYPE_NAMES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def duck_types(con, sql: str) -> list[str]:
    return [_TYPE_NAMES.get(str(t), str(t).lower().replace(" ", "")) for t in con.sql(sql).types]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    names, expected = duck_rows(con, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != names:
        return f"columns differ: {spark_df.columns} vs {names}"
    types = [t for _, t in spark_df.dtypes]
    if types != duck_types(con, sql):
        return f"types differ: {types} vs {duck_types(con, sql)}"
    a, b = norm_rows(got), norm_rows(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return (
        f"rows {sum(a.values())} vs {sum(b.values())}; "
        f"only in spark {extra}; only in sql {missing}"
    )
