"""Sales by store and state. Online sales have no store and are grouped under "n. a."."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.numbers import mean
from lakemart.model.entities import BRANCH
from lakemart.model.tables import CE_TRANSACTIONS
from lakemart.operators.keys import rank_descending
from lakemart.reports.totals import (
    sale_year,
    sum_measures,
    aggregate_sales,
    with_members,
    with_profit,
)
from lakemart.sources.tables import open_tables


def state_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and average sale amount by store state."""
    tables = open_tables(spark, location)
    totals_df = aggregate_sales(tables.read(CE_TRANSACTIONS), "store_branch_id")
    avg_sale_amount = mean(F.sum("revenue"), F.sum("transactions"))
    return (
        with_members(totals_df, tables, BRANCH, "store_branch_state")
        .groupBy("store_branch_state")
        .agg(*sum_measures("revenue"), avg_sale_amount.alias("avg_sale_amount"))
    )


def store_profit_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank all stores with at least one sale by gross profit."""
    tables = open_tables(spark, location)
    totals_df = aggregate_sales(
        tables.read(CE_TRANSACTIONS), "store_branch_id", "product_id"
    )
    profit_df = (
        with_profit(totals_df, tables)
        .groupBy("store_branch_id")
        .agg(*sum_measures("gross_profit"))
    )
    address_columns = ("store_branch_city", "store_branch_state")
    stores_df = (
        with_members(profit_df, tables, BRANCH, *address_columns)
        .groupBy("store_branch_id", *address_columns)
        .agg(*sum_measures("gross_profit"))
    )
    return rank_descending(stores_df, "gross_profit", "store_branch_id")


def year_state_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue and gross profit by calendar year and store state."""
    tables = open_tables(spark, location)
    totals_df = aggregate_sales(
        tables.read(CE_TRANSACTIONS), sale_year(), "store_branch_id", "product_id"
    )
    measures = sum_measures("revenue", "gross_profit")
    store_totals_df = (
        with_profit(totals_df, tables).groupBy("year", "store_branch_id").agg(*measures)
    )
    enriched_df = with_members(store_totals_df, tables, BRANCH, "store_branch_state")
    return enriched_df.groupBy("year", "store_branch_state").agg(*measures)
