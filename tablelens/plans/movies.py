"""Film catalogue analysis over table ``movies``.

Preparation drops incomplete listings, truncates budget and gross to whole
numbers and adds the four-character release prefix ``yearcorrect``; it is
written once per session and data folder, and every later film job reads
the prepared table. Then: profiles, revenue rankings, quartiles and a
least-squares fit, three correlation methods, and categorical encodings
followed by correlation of every column pair. The sorted encoding and its
pair correlations are likewise written once per session and shared by the
jobs that list, filter or lay them out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablelens.functions.dates import release_date, release_year
from tablelens.functions.text import text_prefix
from tablelens.operators.cleaning import drop_duplicate_rows
from tablelens.operators.correlation import correlate, pearson, strong_pairs, to_matrix
from tablelens.operators.encoding import encode_first_seen, encode_sorted
from tablelens.operators.profiling import (
    approx_quartiles,
    box_stats,
    linear_fit,
    multiple_fit,
    null_profile,
    schema_profile,
)
from tablelens.operators.ranking import row_position
from tablelens.operators.skyline import unbeaten
from tablelens.plans.reports import export_reports
from tablelens.sources.store import materialise_once, publish_view
from tablelens.sources.tables import read_table

ID = "row_id"
PREPARED_VIEW = "movies_prepared"
TOP_K = 15
STRONG = 0.5

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def prepare(df: DataFrame) -> DataFrame:
    """Drop rows with any NULL or NaN, truncate budget and gross to 64-bit
    integers, add ``yearcorrect`` = first four characters of ``released``."""
    return (
        df.na.drop(how="any")
        .withColumns(
            {
                "budget": F.col("budget").cast("bigint"),
                "gross": F.col("gross").cast("bigint"),
                "yearcorrect": text_prefix("released", 4),
            }
        )
    )


def _key(name: str, data_dir: str) -> str:
    return f"{name}:{os.path.abspath(data_dir)}"


def prepare_movies(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the prepared catalogue to a new location, point view
    movies_prepared at it, and return it. A rerun replaces the view's
    contents with a fresh copy, which later film jobs of the session read."""
    path = materialise_once(
        spark, _key(PREPARED_VIEW, data_dir), PREPARED_VIEW,
        lambda: prepare(_raw(spark, data_dir)), root, refresh=True,
    )
    publish_view(spark, PREPARED_VIEW, f"SELECT * FROM parquet.`{path.replace('`', '``')}`")
    return spark.read.parquet(path)


def _prepared_path(spark: SparkSession, data_dir: str) -> str:
    return materialise_once(
        spark, _key(PREPARED_VIEW, data_dir), PREPARED_VIEW, lambda: prepare(_raw(spark, data_dir))
    )


def prepared_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared catalogue, written on first use in this session."""
    return spark.read.parquet(_prepared_path(spark, data_dir))


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than the row id, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != ID]


def text_columns(df: DataFrame) -> list[str]:
    """Text columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


# Profiles of the raw catalogue.

def movie_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing values per column of the raw catalogue."""
    return null_profile(_raw(spark, data_dir))


def movie_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the raw catalogue with its type."""
    return schema_profile(spark, _raw(spark, data_dir))


def drop_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue with repeated listings removed (lowest row_id kept)."""
    return drop_duplicate_rows(_raw(spark, data_dir), ignore=[ID], keep_min=ID)


def movie_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date and year parsed from the release text."""
    return _raw(spark, data_dir).select(
        ID,
        "released",
        release_date("released").alias("release_date"),
        release_year("released").alias("release_year"),
    )


# Revenue.

def movies_by_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared listings ranked by gross, highest first (ties by row_id)."""
    df = prepared_movies(spark, data_dir).select(ID, "name", "year", "company", "gross")
    ranked = row_position(df, [F.desc("gross"), F.asc(ID)], output="_pos")
    return ranked.select(
        ID, "name", "year", "company", "gross", (F.col("_pos") + 1).cast("int").alias("gross_rank")
    ).orderBy("gross_rank")


def gross_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of prepared gross."""
    return box_stats(prepared_movies(spark, data_dir), "gross")


def gross_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose gross lies outside the whiskers of the gross box plot, highest first."""
    films = prepared_movies(spark, data_dir)
    box = box_stats(films, "gross").first()
    gross = F.col("gross")
    side = F.when(gross < F.lit(box["whisker_low"]), "low").when(gross > F.lit(box["whisker_high"]), "high")
    found = films.select("row_id", "name", "company", "year", "gross", side.alias("side"))
    return found.where(F.col("side").isNotNull()).orderBy(F.desc("gross"), "row_id")


def approx_gross_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of prepared gross (rank error below n/10,000)."""
    return approx_quartiles(prepared_movies(spark, data_dir), "gross")


def budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of budget on gross over prepared listings."""
    return linear_fit(prepared_movies(spark, data_dir), "budget", "gross")


def company_year_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gross per (company, year)."""
    return (
        prepared_movies(spark, data_dir)
        .groupBy("company", "year")
        .agg(F.sum("gross").cast("bigint").alias("gross"))
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen companies with the highest total gross (ties: company descending)."""
    totals = (
        prepared_movies(spark, data_dir)
        .groupBy("company")
        .agg(F.sum("gross").cast("bigint").alias("gross"))
    )
    return totals.orderBy(F.desc("gross"), F.desc("company")).limit(TOP_K)


def top_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen (company, year) pairs with the highest gross."""
    return company_year_gross(spark, data_dir).orderBy(
        F.desc("gross"), F.desc("company"), F.desc("year")
    ).limit(TOP_K)


# Correlation of the numeric columns.

def _numeric_corr(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    df = prepared_movies(spark, data_dir)
    return correlate(df, numeric_columns(df), method)


def movie_corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns."""
    return _numeric_corr(spark, data_dir, "pearson")


def movie_corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho of every ordered pair of numeric columns."""
    return _numeric_corr(spark, data_dir, "spearman")


def movie_corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b of every ordered pair of numeric columns."""
    return _numeric_corr(spark, data_dir, "kendall")


def movie_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the numeric columns, one row per column."""
    df = prepared_movies(spark, data_dir)
    cols = numeric_columns(df)
    return to_matrix(pearson(df, cols), cols)


# Encodings and correlation of every column.

def encode_sorted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared catalogue with text columns replaced by sorted-order codes."""
    df = prepared_movies(spark, data_dir)
    return encode_sorted(df, text_columns(df), ID)


def encode_first_seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared catalogue with every column but row_id replaced by
    first-appearance codes."""
    df = prepared_movies(spark, data_dir)
    return encode_first_seen(df, [c for c in df.columns if c != ID], ID)


def _encoded(spark: SparkSession, data_dir: str, encode) -> DataFrame:
    """Result of the encoding job ``encode``, written once for each copy of the
    prepared catalogue; the correlation jobs over encoded columns start from it."""
    name = encode.__name__
    path = materialise_once(
        spark, f"{name}:{_prepared_path(spark, data_dir)}", name, lambda: encode(spark, data_dir)
    )
    return spark.read.parquet(path)


def _all_pairs(encoded: DataFrame) -> DataFrame:
    return pearson(encoded, [c for c in encoded.columns if c != ID])


def _encoded_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of sorted-encoded columns, computed
    once for each copy of the catalogue (256 rows); the flattened list, the strong pairs and the
    square matrix are all read from it."""
    path = materialise_once(
        spark, f"movies_encoded_pairs:{_prepared_path(spark, data_dir)}", "movies_encoded_pairs",
        lambda: _all_pairs(_encoded(spark, data_dir, encode_sorted_movies)),
    )
    return spark.read.parquet(path)


def encoded_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of sorted-encoded columns, ascending."""
    return _encoded_pairs(spark, data_dir).orderBy(F.asc_nulls_last("corr"))


def encoded_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sorted-encoded columns with r > 0.5, ascending."""
    return strong_pairs(_encoded_pairs(spark, data_dir), STRONG).orderBy("corr")


def factorized_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of first-appearance-encoded columns with |r| > 0.5, ascending."""
    pairs = _all_pairs(_encoded(spark, data_dir, encode_first_seen_movies))
    return strong_pairs(pairs, STRONG, absolute=True).orderBy("corr")


def encoded_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of all sorted-encoded columns, one row per column."""
    cols = [c for c in _encoded(spark, data_dir, encode_sorted_movies).columns if c != ID]
    return to_matrix(_encoded_pairs(spark, data_dir), cols)


def movie_correlation_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Whole film analysis written report by report; returns one row per
    report with its location and row count."""
    prepare_movies(spark, data_dir, root)
    reports = {
        "null_profile": lambda: movie_null_profile(spark, data_dir),
        "schema_profile": lambda: movie_schema_profile(spark, data_dir),
        "movies_by_gross": lambda: movies_by_gross(spark, data_dir),
        "gross_box_stats": lambda: gross_box_stats(spark, data_dir),
        "budget_gross_fit": lambda: budget_gross_fit(spark, data_dir),
        "corr_pearson": lambda: movie_corr_pearson(spark, data_dir),
        "corr_spearman": lambda: movie_corr_spearman(spark, data_dir),
        "corr_kendall": lambda: movie_corr_kendall(spark, data_dir),
        "encoded_correlations": lambda: encoded_correlations(spark, data_dir),
        "factorized_correlations": lambda: factorized_correlations(spark, data_dir),
        "top_companies": lambda: top_companies(spark, data_dir),
        "top_company_years": lambda: top_company_years(spark, data_dir),
    }
    return export_reports(spark, "movie_correlation", reports, root)


def unbeaten_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that no other film beats in cost, score and gross at once.

    For each film left out there is one that cost no more, scored and earned
    no less, and was better in one of the three; so these are the models for
    any budget. Films without one of the figures take no part.
    """
    films = _raw(spark, data_dir).select(ID, "name", "year", "company", "budget", "score", "gross")
    return unbeaten(films, least=["budget"], most=["score", "gross"])


def gross_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drives a film's gross: one fit on budget, votes, score, runtime and year together."""
    return multiple_fit(prepared_movies(spark, data_dir), "gross", ["budget", "votes", "score", "runtime", "year"])
