"""Sales by product, category and supplier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import fiscal_quarter, fiscal_year
from lakemart.functions.measures import gross_profit, profit_margin
from lakemart.functions.numbers import mean
from lakemart.model.entities import PRODUCT, SUPPLIER
from lakemart.model.tables import CE_TRANSACTIONS
from lakemart.operators.rows import top
from lakemart.reports.totals import (
    sale_year,
    sum_measures,
    aggregate_sales,
    with_members,
    with_profit,
)
from lakemart.sources.tables import Tables, open_tables


def _compute_margins(tables: Tables, product_column: str) -> DataFrame:
    """Aggregate sales by product, quantity and amount, and add each group's per-sale `margin`."""
    quantity = F.col("transaction_quantity_sold")
    amount = F.col("transaction_sale_amount")
    totals_df = aggregate_sales(
        tables.read(CE_TRANSACTIONS), "product_id", quantity, amount
    )
    enriched_df = with_members(
        totals_df, tables, PRODUCT, "product_unit_cost", product_column
    )
    profit = gross_profit(amount, quantity, F.col("product_unit_cost"))
    return enriched_df.withColumn("margin", profit_margin(profit, amount))


def _mean_margin() -> Column:
    margin = F.col("margin")
    transaction_count = F.col("transactions")
    non_null_count = F.sum(F.when(margin.isNotNull(), transaction_count))
    return mean(F.sum(margin * transaction_count), non_null_count).alias(
        "avg_profit_margin"
    )


def category_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue, units sold and average per-sale margin by product category."""
    margins_df = _compute_margins(open_tables(spark, location), "product_category")
    return margins_df.groupBy("product_category").agg(
        *sum_measures("revenue", "quantity"), _mean_margin()
    )


def best_margin_product(spark: SparkSession, location: str) -> DataFrame:
    """Return the product with the highest average margin, breaking ties by lowest ID."""
    return (
        _compute_margins(open_tables(spark, location), "product_name")
        .groupBy("product_id", "product_name")
        .agg(_mean_margin())
        .where("avg_profit_margin IS NOT NULL")
        .orderBy(F.desc("avg_profit_margin"), "product_id")
        .limit(1)
    )


def top_products(spark: SparkSession, location: str, count: int = 5) -> DataFrame:
    """Return the top products by revenue, combining products that share a name."""
    tables = open_tables(spark, location)
    totals_df = aggregate_sales(tables.read(CE_TRANSACTIONS), "product_id")
    enriched_df = with_members(totals_df, tables, PRODUCT, "product_name")
    revenue_df = enriched_df.groupBy("product_name").agg(*sum_measures("revenue"))
    return top(revenue_df, count, F.desc("revenue"), "product_name")


def _sum_category_revenue_by(
    tables: Tables, key_name: str, key_expr: Column
) -> DataFrame:
    totals_df = aggregate_sales(
        tables.read(CE_TRANSACTIONS), key_expr.alias(key_name), "product_id"
    )
    enriched_df = with_members(totals_df, tables, PRODUCT, "product_category")
    return enriched_df.groupBy(key_name, "product_category").agg(
        *sum_measures("revenue")
    )


def year_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by calendar year and product category."""
    return _sum_category_revenue_by(open_tables(spark, location), "year", sale_year())


def channel_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by sales channel and product category."""
    channel = F.col("transaction_sales_channel")
    return _sum_category_revenue_by(
        open_tables(spark, location), "sales_channel", channel
    )


def fiscal_supplier_profit(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and gross profit by fiscal quarter and the product's supplier."""
    tables = open_tables(spark, location)
    product_totals_df = aggregate_sales(
        tables.read(CE_TRANSACTIONS),
        fiscal_year("transaction_dt").alias("fiscal_year"),
        fiscal_quarter("transaction_dt").alias("fiscal_quarter"),
        "product_id",
    )
    group_keys = ["fiscal_year", "fiscal_quarter", "supplier_id"]
    measures = sum_measures("revenue", "gross_profit")
    supplier_totals_df = (
        with_profit(product_totals_df, tables, "supplier_id")
        .groupBy(group_keys)
        .agg(*measures)
    )
    enriched_df = with_members(supplier_totals_df, tables, SUPPLIER, "supplier_name")
    return enriched_df.groupBy(*group_keys, "supplier_name").agg(*measures)
