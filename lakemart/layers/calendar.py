"""Date dimension transformations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key, fiscal_quarter, fiscal_year, is_weekend
from lakemart.model.conventions import UNKNOWN_ID

# Maps the fact table's three date keys to their source transaction columns.
DATE_ROLES = {
    "event_date_key": "transaction_dt",
    "shipped_date_key": "transaction_shipped_dt",
    "delivery_date_key": "transaction_delivery_dt",
}


def add_date_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension columns from `full_date`."""
    full_date = F.col("full_date")
    return dates.select(
        date_key(full_date).alias("date_key"),
        full_date,
        F.dayofmonth(full_date).alias("day_of_month"),
        F.month(full_date).alias("month_num"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.quarter(full_date).alias("quarter"),
        F.year(full_date).alias("year"),
        (F.weekday(full_date) + 1).alias("day_of_week_num"),
        F.date_format(full_date, "EEEE").alias("day_of_week_name"),
        is_weekend(full_date).alias("is_weekend"),
        fiscal_year(full_date).alias("fiscal_year"),
        fiscal_quarter(full_date).alias("fiscal_quarter"),
    )


def get_missing_dates(calendar: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the rows `calendar` needs to span its existing and transaction dates without gaps."""
    date_columns = DATE_ROLES.values()
    existing_dates = calendar.where(F.col("date_key") != UNKNOWN_ID).select("full_date")
    bounds = transactions.select(
        F.least(*date_columns).alias("first"), F.greatest(*date_columns).alias("last")
    )
    date_spine = (
        bounds.union(existing_dates.select("full_date", "full_date"))
        .agg(F.sequence(F.min("first"), F.max("last")).alias("days"))
        .select(F.explode("days").alias("full_date"))
    )
    return add_date_attributes(
        date_spine.join(existing_dates, "full_date", "left_anti")
    )
