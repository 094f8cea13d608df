"""Sales reports by customer and country, and the customer change feed.

Reports on current customers exclude sales that reference an expired SCD Type 2 version.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.model.conventions import UNKNOWN_ID, UNKNOWN_TEXT
from lakemart.model.entities import CUSTOMER
from lakemart.model.tables import CE_CUSTOMERS, CE_TRANSACTIONS
from lakemart.operators.history import differs_from_previous, with_previous_version
from lakemart.operators.lookup import join_lookup
from lakemart.operators.rows import top
from lakemart.reports.totals import (
    sale_year,
    sum_measures,
    aggregate_sales,
    with_current_members,
    with_members,
)
from lakemart.sources.tables import open_tables

_NAME_COLUMNS = ("customer_firstname", "customer_lastname")
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def _rank_customers(totals: DataFrame, count: int) -> DataFrame:
    by_customer = totals.groupBy("customer_id", *_NAME_COLUMNS).agg(
        *sum_measures("revenue")
    )
    return top(by_customer, count, F.desc("revenue"), "customer_id")


def top_customers(spark: SparkSession, location: str, count: int = 5) -> DataFrame:
    """Return the top current customers by revenue. The ranking includes the unknown customer."""
    tables = open_tables(spark, location)
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS), "customer_id")
    return _rank_customers(
        with_current_members(totals, tables, CUSTOMER, *_NAME_COLUMNS), count
    )


def top_customers_country_year(
    spark: SparkSession,
    location: str,
    country: str = "United States",
    year: int = 2023,
    count: int = 5,
) -> DataFrame:
    """Return the top current customers by revenue for the given country and calendar year."""
    tables = open_tables(spark, location)
    in_year = F.col("transaction_dt").between(date(year, 1, 1), date(year, 12, 31))
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS).where(in_year), "customer_id")
    active_in_country = F.col("is_active") & (F.col("customer_country") == country)
    return _rank_customers(
        totals.join(tables.read(CE_CUSTOMERS).where(active_in_country), "customer_id"),
        count,
    )


def country_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return sales count and revenue per country for current customers."""
    tables = open_tables(spark, location)
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS), "customer_id")
    enriched = with_current_members(totals, tables, CUSTOMER, "customer_country")
    return enriched.groupBy("customer_country").agg(
        *sum_measures("transactions", "revenue")
    )


def unique_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return three exact distinct counts of customers with at least one purchase.

    `active_versions` includes the unknown customer, `members` counts each person once per feed,
    and `people` deduplicates source IDs across feeds.
    """
    tables = open_tables(spark, location)
    buyers = tables.read(CE_TRANSACTIONS).select("customer_id").distinct()
    known_src_id = F.when(F.col("customer_id") != UNKNOWN_ID, F.col("customer_src_id"))
    is_known = F.col("customer_src_id").isNotNull()
    # Aggregate by natural key, then by source ID. Unknown customers collapse into one null-key row.
    by_src_id = (
        with_members(buyers, tables, CUSTOMER, "is_active", *CUSTOMER.natural_key)
        .withColumn("customer_src_id", known_src_id)
        .groupBy(*CUSTOMER.natural_key)
        .agg(F.count_if("is_active").alias("active"))
        .groupBy("customer_src_id")
        .agg(F.sum("active").alias("active"), F.count("*").alias("feeds"))
    )
    return by_src_id.agg(
        F.sum(F.when(is_known, F.col("active")).otherwise(1)).alias("active_versions"),
        F.sum(F.when(is_known, F.col("feeds"))).alias("members"),
        F.count_if(is_known).alias("people"),
    ).fillna(0)


def approx_unique_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct customers per year and channel, counting each once across versions."""
    tables = open_tables(spark, location)
    channel = F.col("transaction_sales_channel").alias("sales_channel")
    totals = aggregate_sales(
        tables.read(CE_TRANSACTIONS), sale_year(), channel, "customer_id"
    )
    customers = tables.read(CE_CUSTOMERS).where(F.col("customer_id") != UNKNOWN_ID)
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_src_id"), _SKETCH_BITS)
    return (
        totals.join(customers, "customer_id")
        .groupBy("year", "sales_channel")
        .agg(
            *sum_measures("transactions"),
            F.hll_sketch_estimate(sketch).alias("approx_customers")
        )
    )


def revenue_as_was_as_is(spark: SparkSession, location: str) -> DataFrame:
    """Return sales by customer country at the time of sale (as-was) and currently (as-is)."""
    tables = open_tables(spark, location)
    natural_key = CUSTOMER.natural_key
    versions = tables.read(CE_CUSTOMERS)
    latest_country = F.max_by("customer_country", F.struct("start_dt", "customer_id"))
    countries = join_lookup(
        versions.where(F.col("customer_id") != UNKNOWN_ID),
        versions.groupBy(*natural_key).agg(latest_country.alias("country_now")),
        natural_key,
    ).selectExpr("customer_id", "customer_country AS country_then", "country_now")
    return (
        aggregate_sales(tables.read(CE_TRANSACTIONS), "customer_id")
        .join(countries, "customer_id", "left")
        .fillna(UNKNOWN_TEXT)
        .groupBy("country_then", "country_now")
        .agg(*sum_measures("transactions", "revenue"))
    )


def customer_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return location, contact and name changes between consecutive customer versions."""
    versions = open_tables(spark, location).read(CE_CUSTOMERS)
    version_pairs = with_previous_version(
        versions, CUSTOMER.natural_key, CUSTOMER.id, *CUSTOMER.attributes
    )
    return version_pairs.select(
        "customer_id",
        "customer_src_id",
        "source_system",
        F.col("start_dt").alias("changed_on"),
        F.col("previous.customer_city").alias("old_city"),
        F.col("customer_city").alias("new_city"),
        differs_from_previous("customer_country", "customer_city").alias("moved"),
        differs_from_previous("customer_email", "customer_phone_number").alias(
            "contact_changed"
        ),
        differs_from_previous(*_NAME_COLUMNS).alias("name_changed"),
    )
