"""Transform raw text into typed, cleaned sales with one row per transaction."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import read_date
from lakemart.functions.numbers import read_amount, read_count
from lakemart.functions.text import null_if_empty, phone_number, row_hash, title_case
from lakemart.layers.validation import get_valid_sales
from lakemart.model.conventions import PERCENT
from lakemart.model.feeds import Feed, FieldKind
from lakemart.operators.rows import union_all


def _amount_or_zero(text: Column) -> Column:
    return F.coalesce(read_amount(text), F.lit(0))


_CLEANERS: dict[FieldKind, Callable[[Column], Column]] = {
    FieldKind.CODE: F.trim,
    FieldKind.OPTIONAL_CODE: lambda text: null_if_empty(F.trim(text)),
    FieldKind.NAME: lambda text: title_case(F.trim(text)),
    FieldKind.OPTIONAL_NAME: lambda text: title_case(null_if_empty(F.trim(text))),
    FieldKind.EMAIL: lambda text: F.lower(null_if_empty(F.trim(text))),
    FieldKind.PHONE: phone_number,
    FieldKind.CURRENCY: lambda text: F.upper(F.trim(text)),
    FieldKind.MONEY: _amount_or_zero,
    FieldKind.PERCENT: lambda text: _amount_or_zero(text).try_cast(PERCENT),
    FieldKind.COUNT: read_count,
    FieldKind.DATE: read_date,
}

# Ordered input columns for each row hash; columns missing from a feed are skipped. These hashes
# are stored with the SCD2 versions, so any change here would create a new version of every member.
_ROW_HASH_COLUMNS = {
    "customer_row_hash": (
        "customer_firstname",
        "customer_lastname",
        "customer_email",
        "customer_country",
        "customer_city",
        "customer_phone_number",
        "customer_id",
    ),
    "employee_row_hash": (
        "employee_firstname",
        "employee_id",
        "employee_lastname",
        "employee_title",
        "employee_email",
        "employee_phone_number",
        "employee_salary",
        "store_branch_id",
    ),
}


@cache
def _cleaned_columns(feed: Feed) -> dict[str, Column]:
    return {
        field.name: _CLEANERS[field.kind](F.col(field.raw_name))
        for field in feed.fields
    }


def clean_sales(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean and cast every row to the feed's staging schema. Malformed values never raise."""
    cleaned_columns = _cleaned_columns(feed)
    hash_columns = {
        name: row_hash(*(column for column in columns if column in cleaned_columns))
        for name, columns in _ROW_HASH_COLUMNS.items()
    }
    return (
        raw_df.withColumns(cleaned_columns)
        .withColumns(hash_columns)
        .selectExpr(*feed.staged.columns)
    )


def stage_new_sales(
    raw_df: DataFrame, feed: Feed, earlier: DataFrame | None = None
) -> DataFrame:
    """Validate and clean one feed's sales, excluding those already staged in `earlier`.

    Cleaning runs only on the retained rows and columns.
    """
    return clean_sales(get_valid_sales(raw_df, earlier), feed)


def union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds, tagging each row with its `source_system` and `source_entity`."""
    return union_all(
        df.withColumns(
            {"source_system": F.lit(feed.system), "source_entity": F.lit(feed.entity)}
        )
        for feed, df in dfs_by_feed.items()
    )


def load_day() -> Column:
    """Return the date on which a row was staged."""
    return F.col("staged_at").cast("date")
