"""Data quality checks for the source feeds."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import expected_sale_amount
from lakemart.layers.staging import stage_new_sales, union_feeds
from lakemart.layers.validation import sale_id
from lakemart.model.feeds import FEEDS, Feed
from lakemart.plans.staging import compute_staged_sales
from lakemart.sources.tables import open_tables

AMOUNT_TOLERANCE = Decimal("0.01")


def staging_constraint_check(spark: SparkSession, location: str) -> DataFrame:
    """Count not-null and maximum length violations for each staged text column."""
    tables = open_tables(spark, location)

    def count_violations(feed: Feed) -> DataFrame:
        count_exprs = [
            f"struct('{field.name}' AS column_name,"
            f" count_if({field.required} AND {field.name} IS NULL) AS null_violations,"
            f" count_if(length({field.name}) > {field.limit}) AS length_violations)"
            for field in feed.fields
            if field.limit
        ]
        totals = stage_new_sales(tables.read(feed.raw), feed).agg(
            F.array(*map(F.expr, count_exprs)).alias("all")
        )
        return totals.select(F.inline("all"))

    return union_feeds({feed: count_violations(feed) for feed in FEEDS}).select(
        "source_system", "column_name", "null_violations", "length_violations"
    )


def duplicate_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate transaction ids in each raw feed; `variants` > 1 indicates conflicting rows.

    Rows are compared by a SHA-256 hash of their business columns to avoid shuffling full rows.
    """
    tables = open_tables(spark, location)

    def read_row_hashes(feed: Feed) -> DataFrame:
        row_hash = F.sha2(F.to_json(F.array(*feed.business_columns)), 256)
        return tables.read(feed.raw).select(
            sale_id().alias("transaction_id"),
            "batch_id",
            "src_id",
            row_hash.alias("content"),
        )

    return (
        union_feeds({feed: read_row_hashes(feed) for feed in FEEDS})
        .where("transaction_id != ''")
        .groupBy("source_system", "transaction_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("content").alias("variants"),
            F.min("src_id").alias("first_src_id"),
        )
        .where("copies > 1")
    )


def sale_amount_check(spark: SparkSession, location: str) -> DataFrame:
    """Find staged sales whose amount differs from quantity * price less discount by over a cent."""
    amount = F.col("transaction_sale_amount")
    expected = expected_sale_amount(
        F.col("transaction_quantity_sold"),
        F.col("product_unit_price"),
        F.col("transaction_discount_pct"),
    )
    return (
        compute_staged_sales(open_tables(spark, location))
        .select(
            "source_system",
            "transaction_id",
            amount.alias("sale_amount"),
            expected.cast("decimal(24,2)").alias("expected_amount"),
            (amount - expected).cast("decimal(24,2)").alias("difference"),
        )
        .where(F.abs("difference") > F.lit(AMOUNT_TOLERANCE))
    )
