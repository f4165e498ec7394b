"""Daily outbreak panel reports: rates, peaks, global totals and running
vaccination totals over tables ``deaths`` and ``vaccinations``.

Country rows are those with a continent; rows without one are aggregates
(World, continents, income groups) that would double-count if summed with
countries. Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.numeric import percent, safe_ratio
from tablelens.functions.text import WHOLE_NUMBER, parse_decimal, parse_long, parse_number
from tablelens.operators.panel import running_total
from tablelens.plans.reports import export_reports
from tablelens.sources.store import publish, publish_view, stage_table
from tablelens.sources.tables import read_table, table_path

DEFAULT_PATTERN = "%islands%"
VIEW_NAME = "PercentPopulationVaccinated"
STAGING_TABLE = "PercentPopulationVaccinatedStage"
STAGING_COLUMNS = (
    "continent STRING, location STRING, date TIMESTAMP_NTZ, population DECIMAL(18,0), "
    "new_vaccinations DECIMAL(18,0), RollingPeopleVaccinated DECIMAL(18,0)"
)
_KEYS = ["location", "date"]


def _countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deaths").where(F.col("continent").isNotNull())


def panel_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country rows: location, date, cases, deaths (text as stored), population,
    ordered by location and date."""
    return (
        _countries(spark, data_dir)
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def case_fatality_rate(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Deaths as a percentage of cases per day, for country rows whose
    location matches the LIKE ``pattern`` ignoring case."""
    return (
        _countries(spark, data_dir)
        .where(F.col("location").ilike(pattern))
        .select(
            "location",
            "date",
            "total_deaths",
            "total_cases",
            percent(parse_number("total_deaths"), "total_cases").alias("DeathPercentage"),
        )
        .orderBy("location", "date")
    )


def infection_rate(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Cumulative cases as a percentage of population per day, for country
    rows whose location matches ``pattern`` ignoring case."""
    return (
        _countries(spark, data_dir)
        .where(F.col("location").ilike(pattern))
        .select(
            "location",
            "date",
            "total_cases",
            "population",
            percent("total_cases", "population").alias("ContractionPercentage"),
        )
        .orderBy("location", "date")
    )


def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (location, population): highest case count and highest share of
    the population infected, highest share first."""
    return (
        _countries(spark, data_dir)
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("HighestInfectionCount"),
            (F.max(safe_ratio("total_cases", "population")) * 100.0).alias("InfectionPercentage"),
        )
        .orderBy(F.desc_nulls_last("InfectionPercentage"))
    )


def _peak_deaths(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("location")
        .agg(F.max(parse_long("total_deaths")).alias("TotalDeathCount"))
        .orderBy(F.desc_nulls_last("TotalDeathCount"))
    )


def peak_deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count per country (deaths read as whole
    numbers), highest first."""
    return _peak_deaths(_countries(spark, data_dir))


def peak_deaths_by_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count per aggregate location (no continent)."""
    deaths = read_table(spark, data_dir, "deaths")
    return _peak_deaths(deaths.where(F.col("continent").isNull()))


def _global_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum(parse_long("new_deaths")).alias("total_deaths"),
    ).withColumn("DeathPercentage", percent("total_deaths", "total_cases"))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of new cases and new deaths over all country rows, with deaths as
    a percentage of cases; one row."""
    return _global_sums(_countries(spark, data_dir), [])


def global_totals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`global_totals`, per date."""
    return _global_sums(_countries(spark, data_dir), ["date"]).orderBy("date")


def vaccination_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccination totals per country over dates in both tables.

    Each country row of ``deaths`` pairs with every ``vaccinations`` row of
    the same location and date. RollingPeopleVaccinated sums the parsed
    doses of all pairs of the location up to and including the date.

    Only the output pairs need the raw join. The running total uses the
    fact that the pairs of one (location, date) sum to (country rows of that
    day) x (parsed doses of that day): both factors are per-table partial
    aggregates, so the raw rows are shuffled once, for the output join. The
    window then runs over one row per (location, date), which keeps a
    location with very many rows from loading one task with all of them.
    """
    d = deaths.where(F.col("continent").isNotNull()).select(
        "continent", "location", "date", "population"
    )
    v = vaccinations.select("location", "date", "new_vaccinations")
    day_rows = d.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    day_doses = v.groupBy(*_KEYS).agg(F.sum(parse_long("new_vaccinations")).alias("_doses"))
    daily = day_rows.join(day_doses, _KEYS).select(
        *_KEYS, (F.col("_rows") * F.col("_doses")).alias("_day")
    )
    running = running_total(daily, ["location"], "date", "_day", "RollingPeopleVaccinated")
    return d.join(v, _KEYS).join(running.drop("_day"), _KEYS).select(
        "continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated"
    )


def cumulative_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccination total per country and date present in both tables."""
    return vaccination_pairs(
        read_table(spark, data_dir, "deaths"), read_table(spark, data_dir, "vaccinations")
    )


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccinations as a percentage of population (not capped at 100)."""
    return cumulative_vaccinations(spark, data_dir).withColumn(
        "coverage_pct", percent("RollingPeopleVaccinated", "population")
    )


def vaccination_growth_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """New doses per country and week (Monday to Sunday), their running total
    and the new doses per 100 people.

    A day counts once, with the largest figure reported for it, so re-sent
    rows change nothing. Days are reduced per table before they are joined.
    """
    countries = read_table(spark, data_dir, "deaths").where(F.col("continent").isNotNull())
    people = countries.groupBy(*_KEYS).agg(F.max("population").alias("_people"))
    doses = read_table(spark, data_dir, "vaccinations").groupBy(*_KEYS).agg(
        F.max(parse_long("new_vaccinations")).alias("_doses")
    )
    weekly = (
        people.join(doses, _KEYS)
        .groupBy("location", F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(F.sum("_doses").alias("new_doses"), F.max("_people").alias("_people"))
        .where(F.col("new_doses").isNotNull())
    )
    return running_total(weekly, ["location"], "week_start", "new_doses", "total_doses").select(
        "location", "week_start", "new_doses", "total_doses", percent("new_doses", "_people").alias("doses_per_100")
    )


def vaccination_coverage_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: highest coverage percentage and the earliest date it was
    reached (both NULL when no coverage is known). One aggregate over the
    coverage rows; the earliest date comes with the maximum itself."""
    cov = vaccination_coverage(spark, data_dir)
    rank_key = F.struct(
        F.coalesce(-F.col("coverage_pct"), F.lit(float("inf"))).alias("k"), F.col("date")
    )
    return cov.groupBy("location").agg(
        F.max("coverage_pct").alias("peak_coverage_pct"),
        F.min_by("date", rank_key).alias("_date"),
    ).select(
        "location",
        "peak_coverage_pct",
        F.when(F.col("peak_coverage_pct").isNotNull(), F.col("_date")).alias("peak_date"),
    ).orderBy(F.desc_nulls_last("peak_coverage_pct"))


def stage_vaccination_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store the running vaccination rows in a typed staging table (whole
    numbers, halves rounded away from zero) and report coverage from the
    stored values."""
    rows = cumulative_vaccinations(spark, data_dir).select(
        "continent",
        "location",
        "date",
        F.round("population", 0).try_cast("decimal(18,0)").alias("population"),
        F.round(parse_decimal("new_vaccinations", scale=18), 0).try_cast("decimal(18,0)").alias("new_vaccinations"),
        F.col("RollingPeopleVaccinated").try_cast("decimal(18,0)").alias("RollingPeopleVaccinated"),
    )
    staged = stage_table(rows, STAGING_TABLE, STAGING_COLUMNS, root)
    return staged.withColumn(
        "coverage_pct", percent("RollingPeopleVaccinated", "population")
    )


# SQL of the published view; it reads the Parquet tables by path when read,
# so the view always reflects their current contents.
VACCINATION_VIEW_SQL = """
WITH d AS (
  SELECT continent, location, date, population
  FROM parquet.`{deaths}` WHERE continent IS NOT NULL
), v AS (
  SELECT location, date, new_vaccinations,
         CASE WHEN new_vaccinations RLIKE '{whole}'
              THEN try_cast(trim(new_vaccinations) AS BIGINT) END AS dose
  FROM parquet.`{vaccinations}`
), day_rows AS (
  SELECT location, date, COUNT(*) AS n FROM d GROUP BY location, date
), day_doses AS (
  SELECT location, date, SUM(dose) AS doses FROM v GROUP BY location, date
), daily AS (
  SELECT r.location, r.date, r.n * s.doses AS day_total
  FROM day_rows r JOIN day_doses s ON r.location = s.location AND r.date = s.date
), running AS (
  SELECT location, date,
         SUM(day_total) OVER (PARTITION BY location ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS RollingPeopleVaccinated
  FROM daily
)
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       r.RollingPeopleVaccinated
FROM d
JOIN v ON d.location = v.location AND d.date = v.date
JOIN running r ON d.location = r.location AND d.date = r.date
"""


def publish_vaccination_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace view PercentPopulationVaccinated over the panel
    tables and return one read of it (the cumulative_vaccinations rows)."""
    sql = VACCINATION_VIEW_SQL.format(
        deaths=table_path(data_dir, "deaths").replace("`", "``"),
        vaccinations=table_path(data_dir, "vaccinations").replace("`", "``"),
        whole=WHOLE_NUMBER,
    )
    return publish_view(spark, VIEW_NAME, sql)


def panel_dashboard_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every panel report to its own Parquet output for a dashboard;
    returns one row per report with its location and row count."""
    reports = {
        "panel_base": lambda: panel_base(spark, data_dir),
        "case_fatality_rate": lambda: case_fatality_rate(spark, data_dir),
        "infection_rate": lambda: infection_rate(spark, data_dir),
        "peak_infection_rate": lambda: peak_infection_rate(spark, data_dir),
        "peak_deaths_by_country": lambda: peak_deaths_by_country(spark, data_dir),
        "peak_deaths_by_rollup": lambda: peak_deaths_by_rollup(spark, data_dir),
        "global_totals": lambda: global_totals(spark, data_dir),
        "global_totals_by_date": lambda: global_totals_by_date(spark, data_dir),
        "vaccination_coverage": lambda: vaccination_coverage(spark, data_dir),
        "vaccination_coverage_peak": lambda: vaccination_coverage_peak(spark, data_dir),
    }
    return export_reports(spark, "panel_dashboard", reports, root)


# One row per location and day from both tables; of revised rows the largest
# value counts. Text other than a plain number, and NaN, is no value.
CONSOLIDATED_SQL = """
WITH reports AS (
  SELECT location, date, continent, population, total_cases, new_cases,
         CASE WHEN trim(total_deaths) RLIKE '{number}' THEN try_cast(trim(total_deaths) AS DOUBLE) END AS total_deaths,
         CASE WHEN trim(new_deaths) RLIKE '{number}' THEN try_cast(trim(new_deaths) AS DOUBLE) END AS new_deaths,
         CAST(NULL AS DOUBLE) AS new_vaccinations, CAST(NULL AS DOUBLE) AS people_vaccinated
  FROM parquet.`{deaths}`
  UNION ALL
  SELECT location, date, continent, NULL, NULL, NULL, NULL, NULL,
         CASE WHEN trim(new_vaccinations) RLIKE '{number}' THEN try_cast(trim(new_vaccinations) AS DOUBLE) END,
         people_vaccinated
  FROM parquet.`{vaccinations}`
), days AS (
  SELECT location, date, MAX(continent) AS continent, MAX(nullif(population, double('NaN'))) AS population,
         MAX(nullif(total_cases, double('NaN'))) AS total_cases, MAX(nullif(new_cases, double('NaN'))) AS new_cases,
         MAX(total_deaths) AS total_deaths, MAX(new_deaths) AS new_deaths, MAX(new_vaccinations) AS new_vaccinations,
         MAX(nullif(people_vaccinated, double('NaN'))) AS people_vaccinated
  FROM reports GROUP BY location, date
)
SELECT location, date, MAX(continent) OVER (PARTITION BY location) AS continent, population, total_cases,
       new_cases, total_deaths, new_deaths, new_vaccinations, people_vaccinated
FROM days
"""
TRENDS_VIEW = "CountryTrends"
TRENDS_SQL = """
SELECT location, date, AVG(new_cases) OVER week AS cases_7d, AVG(new_deaths) OVER week AS deaths_7d,
       AVG(new_vaccinations) OVER week AS doses_7d
FROM ({consolidated}) WHERE continent IS NOT NULL
WINDOW week AS (PARTITION BY location ORDER BY unix_date(CAST(date AS DATE)) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def _consolidated_sql(data_dir: str) -> str:
    paths = {n: table_path(os.path.abspath(data_dir) if "://" not in data_dir else data_dir, n).replace("`", "``")
             for n in ("deaths", "vaccinations")}
    return CONSOLIDATED_SQL.format(number="^[+-]?[0-9]+([.][0-9]+)?$", **paths)


def consolidated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per location and day from both tables, computed when read."""
    return spark.sql(_consolidated_sql(data_dir))


def country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day averages per country and day, computed when read."""
    return spark.sql(TRENDS_SQL.format(consolidated=_consolidated_sql(data_dir)))


def disagreeing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, location, date) of days with rows of one table that differ."""
    found = [
        read_table(spark, data_dir, name).distinct().groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").select(F.lit(name).alias("table"), *_KEYS)
        for name in ("deaths", "vaccinations")
    ]
    return found[0].union(found[1])


def consolidate_panel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One record per location and day from both tables, with the location's
    continent on every day.

    Writes it as view panel_consolidated, and the days whose reports disagree
    as view panel_disagreements; a rerun replaces both.
    """
    publish(disagreeing_days(spark, data_dir), "panel_disagreements", root)
    return publish(consolidated_days(spark, data_dir), "panel_consolidated", root)


def publish_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day averages of new cases, deaths and doses per country, as the
    catalog view CountryTrends.

    The view reads the source tables whenever it is read. With a persistent
    catalog, other sessions see it too.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {TRENDS_VIEW} AS {TRENDS_SQL.format(consolidated=_consolidated_sql(data_dir))}")
    return spark.table(TRENDS_VIEW)
