"""Validation rules and reject reasons for raw sales.

The clean and reject tables share one rule list, so every row is classified as passing or failing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import read_date
from lakemart.functions.formats import to_json_object
from lakemart.functions.numbers import read_amount, read_count, has_amount
from lakemart.model.feeds import Feed
from lakemart.operators.rows import deduplicate_keep_first, first_per_key

VALID = "valid"
DUPLICATE = "duplicate"
INVALID = "invalid"


@dataclass(frozen=True)
class ValidationRule:
    """A validation check on one raw column. A null result counts as a failure."""

    column: str
    test: Callable[[Column], Column]
    message: str
    quotes_value: bool = False

    def passes(self) -> Column:
        return self.test(F.col(self.column)).eqNullSafe(True)

    def reason(self) -> Column:
        if not self.quotes_value:
            return F.lit(self.message)
        return F.concat(F.lit(self.message), F.coalesce(self.column, F.lit("NULL")))


def _is_not_blank(text: Column) -> Column:
    return F.trim(text) != ""


def _is_valid_date(text: Column) -> Column:
    return read_date(text).isNotNull()


def _is_valid_discount(text: Column) -> Column:
    return (read_amount(text) <= 100) | ~has_amount(text)


# Rule messages are stored in the reject table verbatim and in this order.
RULES = (
    ValidationRule("customer_id", _is_not_blank, "NULL/EMPTY customer_id"),
    ValidationRule("product_id", _is_not_blank, "NULL/EMPTY product_id"),
    ValidationRule("transaction_id", _is_not_blank, "NULL/EMPTY transaction_id"),
    ValidationRule(
        "transaction_date",
        _is_valid_date,
        "INVALID transaction_date: ",
        quotes_value=True,
    ),
    ValidationRule(
        "quantity_sold", lambda text: read_count(text) > 0, "quantity_sold must be > 0"
    ),
    ValidationRule(
        "sales_amount", lambda text: read_amount(text) > 0, "sales_amount must be > 0"
    ),
    ValidationRule(
        "discount_applied", _is_valid_discount, "discount_applied out of range (0–100)"
    ),
)


def sale_id() -> Column:
    """Return the trimmed transaction id, which identifies a raw sale within its feed."""
    return F.trim("transaction_id")


@cache
def is_faultless() -> Column:
    """Return whether a raw row passes every validation rule. The result is never null."""
    return reduce(and_, (rule.passes() for rule in RULES))


@cache
def reject_reason() -> Column:
    """Return the messages of all failed rules joined by " | ", or an empty string if all pass."""
    return F.concat_ws(
        " | ", *(F.when(~rule.passes(), rule.reason()) for rule in RULES)
    )


def invalid_columns() -> Column:
    """Return the names of the columns that fail validation in a raw row."""
    return F.array_compact(
        F.array(*(F.when(~rule.passes(), rule.column) for rule in RULES))
    )


def get_valid_sales(raw_df: DataFrame, staged_df: DataFrame | None = None) -> DataFrame:
    """Return the first valid raw row per transaction in one feed, by ingestion order.

    Transactions already present in `staged_df` are excluded.
    """
    key = ["transaction_id"]
    valid_df = raw_df.where(is_faultless()).withColumn(*key, sale_id())
    # Raw ids identify potential duplicates as well as validated ids do, and are much cheaper.
    return deduplicate_keep_first(
        valid_df, key, "src_id", staged_df, raw_df.select(sale_id().alias(*key))
    )


def judge(raw_df: DataFrame) -> DataFrame:
    """Add `verdict` (valid, duplicate or invalid) and `reject_reason` to one feed's raw rows.

    The first valid rows are found by aggregation and joined back on the unique `src_id`, which
    avoids skew even when a transaction has millions of duplicates.
    """
    first_valid_ids = (
        raw_df.where(is_faultless())
        .groupBy(sale_id())
        .agg(F.min("src_id").alias("src_id"))
        .select("src_id", F.lit(True).alias("_first"))
    )
    is_invalid = F.col("_reason") != ""
    verdict = (
        F.when(is_invalid, INVALID).when(F.col("_first"), VALID).otherwise(DUPLICATE)
    )
    return (
        raw_df.withColumn("_reason", reject_reason())
        .join(first_valid_ids, "src_id", "left")
        .withColumns(
            {"verdict": verdict, "reject_reason": F.when(is_invalid, F.col("_reason"))}
        )
        .drop("_reason", "_first")
    )


def build_rejects(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first invalid row per transaction id, with reject reasons and raw data as JSON."""
    return first_per_key(raw_df.where(~is_faultless()), [sale_id()], "src_id").select(
        F.lit(feed.system).alias("source_system"),
        "src_id",
        sale_id().alias("transaction_id"),
        F.lit(feed.raw.qualified_name).alias("source_table"),
        reject_reason().alias("reject_reason"),
        to_json_object("*").alias("raw_data"),
    )
