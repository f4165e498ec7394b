"""Grade points and GPA bands, as column expressions and as SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Points per letter grade; any other grade (lower case, padded, W, I, P,
# NULL) has no points.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}

# GPA band labels, lowest first: [0,1), [1,2), [2,3) and the closed [3,4].
GPA_BANDS = ["[0,1)", "[1,2)", "[2,3)", "[3,4]"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_points(grade: str | Column) -> Column:
    """Points of an exact, case-sensitive letter grade; NULL otherwise."""
    g = _col(grade)
    expr = None
    for letter, points in GRADE_POINTS.items():
        cond = g == F.lit(letter)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr


def gpa_band(gpa: str | Column) -> Column:
    """Band of a GPA: [0,1), [1,2), [2,3) or [3,4]; NULL outside 0..4 or for NULL."""
    g = _col(gpa)
    return (
        F.when((g >= 0) & (g < 1), F.lit(GPA_BANDS[0]))
        .when((g >= 1) & (g < 2), F.lit(GPA_BANDS[1]))
        .when((g >= 2) & (g < 3), F.lit(GPA_BANDS[2]))
        .when((g >= 3) & (g <= 4), F.lit(GPA_BANDS[3]))
    )


def gpa_band_legacy(gpa: str | Column) -> Column:
    """The band labels of older reports, shifted by one band.

    0 and 4 fall in [3,4]; above 0 and below 2 in [0,1); 2 to below 3 in
    [1,2); 3 to below 4 in [2,3). Kept only to reproduce past figures.
    """
    g = _col(gpa)
    return (
        F.when(g == 0, F.lit(GPA_BANDS[3]))
        .when((g > 0) & (g < 2), F.lit(GPA_BANDS[0]))
        .when((g >= 2) & (g < 3), F.lit(GPA_BANDS[1]))
        .when((g >= 3) & (g < 4), F.lit(GPA_BANDS[2]))
        .when(g == 4, F.lit(GPA_BANDS[3]))
    )


def _points_sql(arg: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN {v}" for k, v in GRADE_POINTS.items())
    return f"CASE {arg} {cases} END"


def _band_sql(arg: str) -> str:
    b = GPA_BANDS
    return (
        f"CASE WHEN {arg} >= 0 AND {arg} < 1 THEN '{b[0]}' "
        f"WHEN {arg} >= 1 AND {arg} < 2 THEN '{b[1]}' "
        f"WHEN {arg} >= 2 AND {arg} < 3 THEN '{b[2]}' "
        f"WHEN {arg} >= 3 AND {arg} <= 4 THEN '{b[3]}' END"
    )


def _band_legacy_sql(arg: str) -> str:
    b = GPA_BANDS
    return (
        f"CASE WHEN {arg} = 0 THEN '{b[3]}' "
        f"WHEN {arg} > 0 AND {arg} < 2 THEN '{b[0]}' "
        f"WHEN {arg} >= 2 AND {arg} < 3 THEN '{b[1]}' "
        f"WHEN {arg} >= 3 AND {arg} < 4 THEN '{b[2]}' "
        f"WHEN {arg} = 4 THEN '{b[3]}' END"
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``grade_points``, ``gpa_band`` and ``gpa_band_legacy`` callable in SQL.

    They are SQL functions, inlined into plans like built-in expressions, so
    no Python worker runs.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION grade_points(grade STRING) "
        f"RETURNS INT RETURN {_points_sql('grade')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION gpa_band(gpa DOUBLE) "
        f"RETURNS STRING RETURN {_band_sql('gpa')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION gpa_band_legacy(gpa DOUBLE) "
        f"RETURNS STRING RETURN {_band_legacy_sql('gpa')}"
    )
