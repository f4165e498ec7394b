"""Property-sales cleaning over table ``housing``.

The cleaning chain: a true sale date, missing property addresses filled
from another sale of the parcel, addresses split into parts, the vacancy
flag recoded, raw columns dropped, and (optionally) sales recorded twice
removed. Text keys such as parcel ids compare ignoring case and trailing
spaces. The chain is one lazy plan written once to a new location.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.dates import calendar_date, midnight
from tablelens.functions.text import fold_key, part_from_right, split_at_first
from tablelens.operators.cleaning import (
    duplicate_rows,
    fill_from_siblings,
    keep_first,
    recode,
    sibling_candidates,
    value_counts,
)
from tablelens.operators.cohorts import share_of_total
from tablelens.operators.profiling import group_quantile, null_profile
from tablelens.sources.store import publish, work_root
from tablelens.sources.tables import read_table

# Flag spellings recoded to the full words.
VACANT_WORDS = {"Y": "Yes", "N": "No"}
# Columns identifying one sale; equal rows under another id are duplicates.
SALE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference"]
SALE_KEY_TEXT = {"ParcelID", "PropertyAddress", "LegalReference"}
RAW_COLUMNS = ["PropertyAddress", "OwnerAddress", "TaxDistrict", "SaleDate"]


def _housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing")


# Column transforms, usable with DataFrame.transform.

def with_sale_date(df: DataFrame) -> DataFrame:
    """SaleDate at midnight, plus SaleDateConverted, its calendar date."""
    return df.withColumns(
        {"SaleDate": midnight("SaleDate"), "SaleDateConverted": calendar_date("SaleDate")}
    )


def with_filled_address(df: DataFrame) -> DataFrame:
    """NULL PropertyAddress taken from the parcel's lowest-id sale that has one."""
    return fill_from_siblings(df, "ParcelID", "PropertyAddress", "UniqueID")


def with_property_split(df: DataFrame) -> DataFrame:
    """PropertySplitAddress / PropertySplitCity: text before / after the first comma."""
    street, city = split_at_first(F.col("PropertyAddress"), ",")
    return df.withColumns({"PropertySplitAddress": street, "PropertySplitCity": city})


def with_owner_split(df: DataFrame, *, legacy: bool = False) -> DataFrame:
    """OwnerSplitAddress / City / State: third, second and last comma-separated
    part of OwnerAddress.

    ``legacy`` reproduces the original split, where periods also end a part
    and an address of more than four parts yields no parts at all.
    """
    sep = "[,.]" if legacy else ","
    parts = F.split(F.col("OwnerAddress"), sep, -1)
    cols = {
        "OwnerSplitAddress": part_from_right(parts, 3),
        "OwnerSplitCity": part_from_right(parts, 2),
        "OwnerSplitState": part_from_right(parts, 1),
    }
    if legacy:
        cols = {k: F.when(F.size(parts) <= 4, v) for k, v in cols.items()}
    return df.withColumns(cols)


def with_recoded_vacancy(df: DataFrame) -> DataFrame:
    """SoldAsVacant Y -> Yes and N -> No (ignoring case and trailing spaces)."""
    return df.withColumn("SoldAsVacant", recode("SoldAsVacant", VACANT_WORDS))


def without_duplicate_sales(df: DataFrame) -> DataFrame:
    """Keep the lowest-UniqueID row of each sale (see SALE_KEY); the time of
    day in SaleDate plays no part."""
    keys = [fold_key(k) if k in SALE_KEY_TEXT else F.col(k) for k in SALE_KEY if k != "SaleDate"]
    keys.append(calendar_date("SaleDate"))
    return keep_first(df, keys, "UniqueID")


# Jobs.

def standardize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """UniqueID, SaleDate at midnight and its calendar date SaleDateConverted."""
    return with_sale_date(_housing(spark, data_dir)).select(
        "UniqueID", "SaleDate", "SaleDateConverted"
    )


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale lacking its address, every other sale of the parcel and
    the address it could donate."""
    return sibling_candidates(_housing(spark, data_dir), "ParcelID", "PropertyAddress", "UniqueID")


def fill_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """UniqueID, ParcelID and PropertyAddress with missing addresses filled."""
    return with_filled_address(_housing(spark, data_dir)).select(
        "UniqueID", "ParcelID", "PropertyAddress"
    )


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """PropertyAddress as stored, split at its first comma."""
    return with_property_split(_housing(spark, data_dir)).select(
        "UniqueID", "PropertyAddress", "PropertySplitAddress", "PropertySplitCity"
    )


def _owner_split(spark: SparkSession, data_dir: str, legacy: bool) -> DataFrame:
    return with_owner_split(_housing(spark, data_dir), legacy=legacy).select(
        "UniqueID", "OwnerAddress", "OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState"
    )


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """OwnerAddress split into street, city and state from the right."""
    return _owner_split(spark, data_dir, legacy=False)


def split_owner_address_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """OwnerAddress split the original way (periods split too; >4 parts: none)."""
    return _owner_split(spark, data_dir, legacy=True)


def sold_as_vacant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each vacancy-flag spelling group, rarest first."""
    return value_counts(_housing(spark, data_dir), "SoldAsVacant").orderBy("n")


def recode_sold_as_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """UniqueID and the recoded vacancy flag."""
    return with_recoded_vacancy(_housing(spark, data_dir)).select("UniqueID", "SoldAsVacant")


def find_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale row but the lowest-UniqueID one of each sale, numbered from 2,
    ordered by PropertyAddress."""
    return duplicate_rows(
        _housing(spark, data_dir), SALE_KEY, "UniqueID", fold_cols=SALE_KEY_TEXT
    ).orderBy("PropertyAddress", "UniqueID", "row_num")


def housing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing values per housing column."""
    return null_profile(_housing(spark, data_dir))


def cleaned_housing(df: DataFrame, *, dedupe: bool = False) -> DataFrame:
    """The full cleaning chain over a raw housing frame (lazy)."""
    out = df.withColumn("SaleDateConverted", calendar_date("SaleDate")).transform(
        with_filled_address
    )
    if dedupe:
        out = out.transform(without_duplicate_sales)
    return (
        out.transform(with_property_split)
        .transform(with_owner_split)
        .transform(with_recoded_vacancy)
        .drop(*RAW_COLUMNS)
    )


def clean_housing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the raw table and write it to a new location; returns the stored
    table (the raw table is left unchanged)."""
    return publish(cleaned_housing(_housing(spark, data_dir)), "housing_clean", root)


def clean_housing_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`clean_housing`, also keeping one row per sale."""
    return publish(
        cleaned_housing(_housing(spark, data_dir), dedupe=True), "housing_clean_dedup", root
    )


def housing_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city of the cleaned sales with duplicates removed (city text trimmed and upper-cased, so
    spelling variants meet; NULL when no address): number of sales, their
    share of all sales (4 places), total and exact median sale price;
    largest first.

    Counts and totals combine map-side; the median positions prices per
    city with a distributed prefix sum, so a city with most of the sales
    does not land on one task.
    """
    city = F.upper(F.trim(F.col("PropertySplitCity"))).alias("city")
    work_root(spark)
    # Stored once; counts, total share and medians all read it.
    sales = cleaned_housing(_housing(spark, data_dir), dedupe=True).select(city, "SalePrice").checkpoint()
    per_city = sales.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("SalePrice").alias("total_price")
    )
    medians = group_quantile(sales, ["city"], "SalePrice", 0.5, "median_price")
    shared = share_of_total(per_city, "n_sales", "share", 4)
    joined = shared.join(medians, shared["city"].eqNullSafe(medians["city"]), "left")
    return joined.select(
        shared["city"], "n_sales", "share", "total_price", "median_price"
    ).orderBy(F.desc("n_sales"), F.asc_nulls_last("city"))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel of the cleaned sales with duplicates removed: number of
    sales, first and last sale date, the prices of those sales (ties on a
    date broken by UniqueID) and the change from first to last price.

    Parcels compare ignoring case and trailing spaces and are labelled with
    their smallest spelling; one map-side aggregate per parcel, so a parcel
    with very many sales is combined before the shuffle.
    """
    sales = cleaned_housing(_housing(spark, data_dir), dedupe=True)
    order = F.struct("SaleDateConverted", "UniqueID")
    per_parcel = (
        sales.where(F.col("ParcelID").isNotNull())
        .groupBy(fold_key("ParcelID").alias("_parcel"))
        .agg(
            F.min("ParcelID").alias("ParcelID"),
            F.count(F.lit(1)).alias("n_sales"),
            F.min("SaleDateConverted").alias("first_sale_date"),
            F.max("SaleDateConverted").alias("last_sale_date"),
            F.min_by("SalePrice", order).alias("first_price"),
            F.max_by("SalePrice", order).alias("last_price"),
        )
    )
    return per_parcel.select(
        "ParcelID",
        "n_sales",
        "first_sale_date",
        "last_sale_date",
        "first_price",
        "last_price",
        (F.col("last_price") - F.col("first_price")).alias("price_change"),
    )


def sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price index (first year 100) from repeated sales of the same parcels.

    Each sale is compared with the one before it of its parcel, and the
    yearly levels fit all log price changes best. A year that no chain of
    such pairs links to the first has no index. Only counts and sums per pair of
    years leave Spark.
    """
    sales = cleaned_housing(_housing(spark, data_dir), dedupe=True).where(
        "SalePrice > 0 AND SalePrice < double('inf') AND SaleDateConverted IS NOT NULL"
    ).select("UniqueID", "SaleDateConverted", F.year("SaleDateConverted").alias("year"),
             fold_key("ParcelID").alias("parcel"), F.ln("SalePrice").alias("price"))
    before = Window.partitionBy("parcel").orderBy("SaleDateConverted", "UniqueID")
    # Sales without a parcel make no pairs, so they need no order.
    paired = sales.where("parcel IS NOT NULL").select(
        "year", F.lag("year").over(before).alias("earlier"), (F.col("price") - F.lag("price").over(before)).alias("change")
    ).unionByName(sales.where("parcel IS NULL").select("year"), allowMissingColumns=True)
    sums = paired.groupBy("year", "earlier").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("change")).collect()
    years = sorted({r.year for r in sums})
    place = {y: i for i, y in enumerate(years)}
    pairs = [(place[r.year], place[r.earlier], r.n, r.change) for r in sums if r.earlier is not None]
    linked = {0} if years else set()
    while more := {x for a, b, *_ in pairs if (a in linked) != (b in linked) for x in (a, b)} - linked:
        linked |= more
    normal, right = np.zeros((len(years), len(years))), np.zeros(len(years))
    for a, b, n, change in pairs:
        if a != b:
            normal[[a, b], [a, b]] += n
            normal[[a, b], [b, a]] -= n
            right[[a, b]] += change, -change
    free = sorted(linked - {0})
    level = {0: 0.0} | dict(zip(free, np.linalg.solve(normal[np.ix_(free, free)], right[free]).tolist() if free else []))
    rows = [
        (y, sum(n for a, _, n, _ in pairs if a == i), 100 * math.exp(level[i]) if i in level else None)
        for i, y in enumerate(years)
    ]
    return spark.createDataFrame(rows, "sale_year int, n_pairs long, price_index double")
