"""Sales reports by payment and shipping attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.numbers import mean
from lakemart.model.conventions import MONEY_TOTAL_TYPE
from lakemart.model.entities import PRODUCT, SHIPPING
from lakemart.model.tables import CE_TRANSACTIONS, FLAGS
from lakemart.reports.totals import (
    sale_year,
    sum_measures,
    aggregate_sales,
    with_members,
)
from lakemart.sources.tables import open_tables


def _roll_up_by_attribute(
    totals: DataFrame, attributes: tuple[str, ...], *measures: str
) -> DataFrame:
    """Roll up totals by each attribute, unpivoting to avoid one scan of the sales per attribute."""
    unpivoted = totals.unpivot(
        list(measures), list(attributes), "attribute", "attribute_value"
    )
    return unpivoted.groupBy("attribute", "attribute_value").agg(
        *sum_measures(*measures)
    )


def flag_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return sales count and revenue by payment method, currency, channel and shipment status."""
    flags = [F.col(f"transaction_{flag}").alias(flag) for flag in FLAGS]
    totals = aggregate_sales(open_tables(spark, location).read(CE_TRANSACTIONS), *flags)
    return _roll_up_by_attribute(totals, FLAGS, "transactions", "revenue")


def year_payment_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per calendar year and payment method."""
    sales = open_tables(spark, location).read(CE_TRANSACTIONS)
    payment_method = F.col("transaction_payment_method").alias("payment_method")
    totals = aggregate_sales(sales, sale_year(), payment_method)
    return totals.select(
        "year", "payment_method", F.col("revenue").cast(MONEY_TOTAL_TYPE)
    )


def shipping_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by shipping method and by carrier. In-store sales appear under "n. a."."""
    tables = open_tables(spark, location)
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS), "shipping_id")
    enriched = with_members(totals, tables, SHIPPING, *SHIPPING.attributes)
    return _roll_up_by_attribute(enriched, SHIPPING.attributes, "revenue")


def shipping_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per shipping method and product category."""
    tables = open_tables(spark, location)
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS), "shipping_id", "product_id")
    by_category = (
        with_members(totals, tables, PRODUCT, "product_category")
        .groupBy("shipping_id", "product_category")
        .agg(*sum_measures("revenue"))
    )
    enriched = with_members(by_category, tables, SHIPPING, "shipping_method")
    return enriched.groupBy("shipping_method", "product_category").agg(
        *sum_measures("revenue")
    )


def delivery_lead_times(spark: SparkSession, location: str) -> DataFrame:
    """Return days from sale to shipment and days in transit, per ship year and carrier."""
    tables = open_tables(spark, location)
    ship_date = F.col("transaction_shipped_dt")
    transit_days = F.datediff("transaction_delivery_dt", ship_date)
    shipping_totals = (
        tables.read(CE_TRANSACTIONS)
        .where(ship_date.isNotNull())
        .groupBy(F.year(ship_date).alias("ship_year"), "shipping_id")
        .agg(
            F.count("*").alias("shipments"),
            F.count(transit_days).alias("deliveries"),
            F.sum(F.datediff(ship_date, "transaction_dt")).alias("days_to_ship"),
            F.sum(transit_days).alias("days_in_transit"),
            F.max(transit_days).alias("longest_transit"),
        )
    )
    return (
        with_members(shipping_totals, tables, SHIPPING, "shipping_carrier")
        .groupBy("ship_year", "shipping_carrier")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("deliveries").alias("deliveries"),
            mean(F.sum("days_to_ship"), F.sum("shipments")).alias("avg_days_to_ship"),
            mean(F.sum("days_in_transit"), F.sum("deliveries")).alias(
                "avg_days_in_transit"
            ),
            F.max("longest_transit").alias("max_days_in_transit"),
        )
    )
