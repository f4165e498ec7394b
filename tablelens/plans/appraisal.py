"""Judging property prices and assessed values by recorded sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.nearest import nearest_earlier
from tablelens.operators.profiling import group_quantile
from tablelens.plans.housing import cleaned_housing, with_filled_address, without_duplicate_sales
from tablelens.sources.store import work_root
from tablelens.sources.tables import read_table

#: Lower prices are nominal, as between relatives.
LEAST_PRICE = 1000
#: What drives a price, besides place, use and date.
DRIVERS = ["Acreage", "YearBuilt", "Bedrooms", "FullBath"]


def _finite(c: str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar sales of the year before each sale, to judge its price.

    They are sales of other parcels in the same city and for the same use.
    Similarity weighs land, year of construction, bedrooms and bathrooms,
    each measured by how much it varies over all sales.
    """
    work_root(spark)
    plain = lambda c: F.lower(F.trim(c))
    sales = (
        cleaned_housing(read_table(spark, data_dir, "housing"), dedupe=True)
        .where((F.col("SalePrice") >= LEAST_PRICE) & _finite("SalePrice"))
        .where(_finite("Acreage") & F.col("YearBuilt").isNotNull() & F.col("Bedrooms").isNotNull() & F.col("FullBath").isNotNull())
        .select(
            "UniqueID", "SalePrice", "SaleDateConverted", *DRIVERS,
            plain("LandUse").alias("use"), plain("PropertySplitCity").alias("city"), plain("ParcelID").alias("parcel"),
        )
        .checkpoint()
    )
    spread = sales.agg(*(F.stddev_pop(c).alias(c) for c in DRIVERS)).first()
    # A column that does not vary tells nothing.
    scaled = {c: F.col(c) / spread[c] if spread[c] else F.lit(0.0) for c in DRIVERS}
    found = nearest_earlier(sales.withColumns(scaled), "UniqueID", ["use", "city"], "SaleDateConverted", "parcel", DRIVERS)
    prices = sales.select(F.col("UniqueID").alias("other"), F.col("SalePrice").alias("comparable_price"))
    return found.join(prices, "other").select(
        F.col("id").alias("UniqueID"), "rank", F.col("other").alias("comparable_id"), "comparable_price", "distance"
    )


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well assessed values follow sale prices in each tax district.

    ``dispersion`` is the usual percentage by which a property's ratio of
    value to price is off the district's median. ``price_bias`` is above 1
    where cheap properties are assessed relatively higher than expensive ones.
    """
    work_root(spark)
    sales = read_table(spark, data_dir, "housing").transform(with_filled_address).transform(without_duplicate_sales)
    rated = (
        sales.where((F.col("SalePrice") >= LEAST_PRICE) & _finite("SalePrice") & (F.col("TotalValue") > 0) & _finite("TotalValue"))
        .where(F.col("TaxDistrict").isNotNull())
        .select(F.upper(F.trim("TaxDistrict")).alias("tax_district"), "SalePrice", "TotalValue")
        .withColumn("ratio", F.col("TotalValue") / F.col("SalePrice"))
        .checkpoint()
    )
    # One row per district.
    medians = group_quantile(rated, ["tax_district"], "ratio", 0.5, "median_ratio")
    return (
        rated.join(medians, "tax_district")
        .groupBy("tax_district")
        .agg(
            F.count("ratio").alias("n_sales"),
            F.first("median_ratio").alias("median_ratio"),
            (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio")) / F.col("median_ratio"))).alias("dispersion"),
            (F.avg("ratio") / (F.sum("TotalValue") / F.sum("SalePrice"))).alias("price_bias"),
        )
    )
