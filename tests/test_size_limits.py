"""Jobs that choose a plan by size return the same rows on both sides of the limits."""

import re

import pytest
from pyspark.sql import functions as F

from tablelens.operators.sizing import dealt_by
from tablelens.plans import housing, movies, university

LIMITS = ("tablelens.ranking.maxLocalRows", "tablelens.join.maxBroadcastBytes")


def rows(df):
    """Rows as sorted text, floating-point figures to nine digits."""
    show = lambda v: f"{v:.9g}" if isinstance(v, float) else repr(v)
    return sorted("|".join(map(show, r)) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [
        housing.fill_property_address,
        housing.find_duplicate_sales,
        housing.housing_sales_by_city,
        movies.gross_box_stats,
        movies.encode_first_seen_movies,
        movies.movie_corr_spearman,
        university.grade_change_audit,
        university.prerequisite_audit,
    ],
)
def test_same_rows_on_both_sides_of_the_limits(spark, small, job):
    usual = rows(job(spark, small))
    for limit in LIMITS:
        spark.conf.set(limit, "0")
    try:
        assert rows(job(spark, small)) == usual and usual
    finally:
        for limit in LIMITS:
            spark.conf.unset(limit)


def test_rows_are_dealt_to_as_many_tasks_as_they_need(spark):
    rows = spark.range(10_000).select((F.col("id") % 1000).alias("k"), "id")
    tasks = dealt_by(rows, "k", rows_per_task=100).select("k", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.task for r in tasks}) > 50
    assert len(tasks) == 1000


def test_grades_are_dealt_by_rows_before_they_meet_admissions(spark, small):
    plan = university.first_term_gpa(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(sid#\d+L?, term_id#\d+, \d+\), REPARTITION_BY_NUM", plan)
