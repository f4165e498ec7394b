"""The course of an outbreak in each country: its waves, and how deaths follow cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.panel import without_weekly_rhythm
from tablelens.operators.series import delays, growth_phases
from tablelens.plans.panel import consolidated_days, country_trends


def outbreak_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's outbreak divided into phases of steady growth or decline.

    A phase is a run of three weeks or more in which the logarithm of new
    cases follows a straight line; a new one begins only where that explains
    the numbers clearly better. ``weekly_growth`` is the factor from one week
    to the next: 2 is a weekly doubling, below 1 the outbreak recedes.
    """
    weeks = (
        consolidated_days(spark, data_dir)
        .where("continent IS NOT NULL")
        .groupBy("location", F.date_trunc("week", "date").cast("date").alias("week"))
        .agg(F.avg("new_cases").alias("mean"))
        .where("mean IS NOT NULL")
        .select("location", "week", F.log1p(F.greatest("mean", F.lit(0.0))).alias("size"))
    )
    phases = growth_phases(weeks, "location", "week", "size")
    return phases.select("location", "phase", "first_week", "last_week", F.exp("slope").alias("weekly_growth"))


def reporting_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases of each country without the weekly pattern of its reporting.

    Many offices report less at weekends and catch up afterwards, which hides
    how cases change from day to day. ``weekday_factor`` is what the country
    usually reports on that weekday compared with an average day.
    """
    days = consolidated_days(spark, data_dir).where("continent IS NOT NULL").select("location", "date", "new_cases")
    found = without_weekly_rhythm(days, "location", "date", "new_cases")
    return found.withColumnRenamed("adjusted", "adjusted_cases")


def delayed_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days deaths trail cases in each country, and the share of cases that die.

    Deaths of a day belong to the cases of an earlier one. The delay is the
    one, up to six weeks, at which both curves agree best, and
    ``fatality_pct`` compares deaths with the cases that long before.
    """
    found = delays(country_trends(spark, data_dir), "location", "date", "cases_7d", "deaths_7d")
    return found.select(
        "location",
        F.col("delay").alias("delay_days"),
        "correlation",
        F.col("n").alias("n_days"),
        F.try_divide(100 * F.col("second_sum"), F.col("first_sum")).alias("fatality_pct"),
    )
