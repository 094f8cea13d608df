"""Revenue and profit reports, overall and by time period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import is_weekend
from lakemart.functions.measures import money_total, sum_money_or_zero
from lakemart.functions.numbers import mean
from lakemart.model.tables import CE_TRANSACTIONS
from lakemart.reports.totals import (
    sale_year,
    sum_measures,
    aggregate_sales,
    with_profit,
)
from lakemart.sources.tables import open_tables

DEEP_DISCOUNT_PCT = 20


def sales_totals(
    spark: SparkSession, location: str, deep_discount_pct: int = DEEP_DISCOUNT_PCT
) -> DataFrame:
    """Return one row of KPIs, including revenue from sales discounted above `deep_discount_pct`."""
    tables = open_tables(spark, location)
    sales = tables.read(CE_TRANSACTIONS)
    totals = with_profit(
        aggregate_sales(sales, "product_id", "transaction_discount_pct"), tables
    )
    discount = F.col("transaction_discount_pct")
    sales_count = F.sum("transactions")
    deep_discount_revenue = F.when(discount > deep_discount_pct, F.col("revenue"))
    return totals.agg(
        F.coalesce(sales_count, F.lit(0)).alias("transactions"),
        *sum_measures("revenue", "gross_profit"),
        mean(F.sum("revenue"), sales_count).alias("avg_sale_amount"),
        mean(F.sum(discount * F.col("transactions")), sales_count).alias(
            "avg_discount_pct"
        ),
        money_total(deep_discount_revenue).alias("deep_discount_revenue"),
    )


def yearly_revenue_profit(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and gross profit per calendar year."""
    tables = open_tables(spark, location)
    totals = aggregate_sales(tables.read(CE_TRANSACTIONS), sale_year(), "product_id")
    return (
        with_profit(totals, tables)
        .groupBy("year")
        .agg(*sum_measures("revenue", "gross_profit"))
    )


def quarter_revenue(
    spark: SparkSession, location: str, year: int = 2024, quarter: int = 1
) -> DataFrame:
    """Return revenue for one calendar quarter, using a date range to allow predicate pushdown."""
    quarter_start = F.lit(date(year, 3 * quarter - 2, 1))
    sale_date = F.col("transaction_dt")
    sales = open_tables(spark, location).read(CE_TRANSACTIONS)
    return sales.where(
        (sale_date >= quarter_start) & (sale_date < F.add_months(quarter_start, 3))
    ).select(
        F.lit(year).alias("year"),
        F.lit(quarter).alias("quarter"),
        money_total("transaction_sale_amount").alias("revenue"),
    )


def monthly_revenue_profit(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and gross profit per month, flagging each year's most profitable month."""
    tables = open_tables(spark, location)
    month = F.trunc("transaction_dt", "month").alias("month")
    totals = with_profit(
        aggregate_sales(tables.read(CE_TRANSACTIONS), month, "product_id"), tables
    )
    profit_window = Window.partitionBy(F.year("month")).orderBy(
        F.desc("gross_profit"), "month"
    )
    return (
        totals.groupBy("month")
        .agg(*sum_measures("revenue", "gross_profit"))
        .select(
            F.year("month").alias("year"),
            F.month("month").alias("month_num"),
            F.date_format("month", "MMMM").alias("month_name"),
            "revenue",
            "gross_profit",
            (F.row_number().over(profit_window) == 1).alias("is_best_of_year"),
        )
    )


def weekend_split(spark: SparkSession, location: str) -> DataFrame:
    """Return one row comparing sales count and revenue on weekends and weekdays."""
    is_weekend_sale = is_weekend("transaction_dt")
    amount = F.col("transaction_sale_amount")
    sales = open_tables(spark, location).read(CE_TRANSACTIONS)
    return sales.agg(
        F.count_if(is_weekend_sale).alias("weekend_transactions"),
        F.count_if(~is_weekend_sale).alias("weekday_transactions"),
        sum_money_or_zero(F.when(is_weekend_sale, amount)).alias("weekend_revenue"),
        sum_money_or_zero(F.when(~is_weekend_sale, amount)).alias("weekday_revenue"),
    )
