"""Star schema queries that aggregate measures, grouped and filtered by dimension attributes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import money_total
from lakemart.functions.numbers import mean
from lakemart.model.conventions import FEED_KEY
from lakemart.model.tables import (
    DIM_DATES,
    DIMENSIONS,
    DM_CUSTOMERS,
    DM_EMPLOYEES,
    EMPLOYEES_PUBLIC,
    FCT_TRANSACTIONS,
    VALIDITY_COLUMNS,
    Table,
)
from lakemart.reports.periods import DEEP_DISCOUNT_PCT
from lakemart.sources.tables import Tables

_METADATA_COLUMNS = {*VALIDITY_COLUMNS, *FEED_KEY, "ta_insert_dt", "ta_update_dt"}
DIMENSION_BY_COLUMN = {
    column: table
    for table in DIMENSIONS
    for column in table.columns
    if column not in _METADATA_COLUMNS
}

# Partial aggregates per combination of dimension keys, computed before joining large dimensions.
_PARTIAL_SUMS = (
    "count(*) AS sales",
    "sum(transaction_sale_amount) AS amount",
    "sum(transaction_gross_profit) AS profit",
    "sum(transaction_quantity_sold) AS units",
    "sum(transaction_discount_pct) AS discounts",
    "sum(transaction_profit_margin) AS margins",
    "count(transaction_profit_margin) AS sales_with_margin",
    "sum(transaction_sale_amount)"
    f" FILTER (WHERE transaction_discount_pct > {DEEP_DISCOUNT_PCT}) AS deep_discount_amount",
)
# Distinct-count measures. A person with purchases in both feeds counts as two customers.
_DISTINCT_COUNT_COLUMNS = {"customers": "customer_src_id", "people": "customer_nk"}
MEASURES = {
    "transactions": lambda: F.coalesce(F.sum("sales"), F.lit(0)),
    "revenue": lambda: money_total("amount"),
    "gross_profit": lambda: money_total("profit"),
    "quantity": lambda: F.sum("units"),
    "deep_discount_revenue": lambda: money_total("deep_discount_amount"),
    "avg_sale_amount": lambda: mean(F.sum("amount"), F.sum("sales")),
    "avg_discount_pct": lambda: mean(F.sum("discounts"), F.sum("sales")),
    "avg_profit_margin": lambda: mean(F.sum("margins"), F.sum("sales_with_margin")),
    **{
        measure: partial(F.count_distinct, attribute)
        for measure, attribute in _DISTINCT_COUNT_COLUMNS.items()
    },
}


@dataclass(frozen=True)
class Slice:
    """A query for `measures`, grouped by the `by` attributes, with equality filters in `where`.

    `top` limits the result to the top N groups by the first measure. If the query uses a customer
    or employee attribute, only sales that reference an active version in that dimension count.
    """

    measures: tuple[str, ...]
    by: tuple[str, ...] = ()
    where: Mapping[str, Any] = field(default_factory=dict)
    top: int | None = None

    @property
    def attributes(self) -> list[str]:
        count_columns = [
            _DISTINCT_COUNT_COLUMNS[measure]
            for measure in self.measures
            if measure in _DISTINCT_COUNT_COLUMNS
        ]
        return [*self.by, *self.where, *count_columns]

    @property
    def member_dimensions(self) -> frozenset[Table]:
        return frozenset(_group_by_dimension(self.attributes)) - {DIM_DATES}


def _group_by_dimension(attributes: Iterable[str]) -> dict[Table, list[str]]:
    grouped: dict[Table, list[str]] = {}
    for attribute in dict.fromkeys(attributes):
        if attribute not in DIMENSION_BY_COLUMN:
            raise ValueError(f"No dimension has the attribute {attribute!r}.")
        grouped.setdefault(DIMENSION_BY_COLUMN[attribute], []).append(attribute)
    return grouped


def _join_dimension(
    facts_df: DataFrame, table: Table, dimension_df: DataFrame, attributes: list[str]
) -> DataFrame:
    join_key = "event_date_key" if table is DIM_DATES else table.id_column
    non_key_columns = [attribute for attribute in attributes if attribute != join_key]
    return facts_df.join(
        dimension_df.selectExpr(f"{table.id_column} AS {join_key}", *non_key_columns),
        join_key,
    )


def read_facts_with_attributes(tables: Tables, *attributes: str) -> DataFrame:
    """Read all facts with the given attributes from both active and inactive dimension rows."""
    return with_attributes(tables.read(FCT_TRANSACTIONS), tables, *attributes)


def with_attributes(facts_df: DataFrame, tables: Tables, *attributes: str) -> DataFrame:
    """Add dimension attributes to the facts, joining the dimensions in attribute order."""
    for table, columns in _group_by_dimension(attributes).items():
        facts_df = _join_dimension(facts_df, table, tables.read(table), columns)
    return facts_df


def _read_current_members(tables: Tables, table: Table) -> DataFrame:
    dimension_df = tables.read(EMPLOYEES_PUBLIC if table is DM_EMPLOYEES else table)
    return dimension_df.where("is_active") if table is DM_CUSTOMERS else dimension_df


def _build_partition_filter(filters: Mapping[str, Any]) -> Column:
    """Build a partition pruning predicate for the fact table from the year and quarter filters."""
    if "year" not in filters:
        return F.lit(True)
    quarter = filters.get("quarter")
    first_month, last_month = (3 * quarter - 2, 3 * quarter) if quarter else (1, 12)
    return F.col("event_month").between(
        filters["year"] * 100 + first_month, filters["year"] * 100 + last_month
    )


def compute_partial_sums(tables: Tables, slices: Sequence[Slice]) -> DataFrame:
    """Pre-aggregate the facts by the date attributes and dimension keys that the slices need."""
    dimensions = _group_by_dimension(
        attribute for spec in slices for attribute in spec.attributes
    )
    facts_df = tables.read(FCT_TRANSACTIONS).where(
        reduce(or_, (_build_partition_filter(spec.where) for spec in slices))
    )
    if date_attributes := dimensions.pop(DIM_DATES, []):
        facts_df = _join_dimension(
            facts_df, DIM_DATES, tables.read(DIM_DATES), date_attributes
        )
    join_keys = [table.id_column for table in dimensions]
    return facts_df.groupBy(*date_attributes, *join_keys).agg(
        *map(F.expr, _PARTIAL_SUMS)
    )


def slice_star(
    tables: Tables, spec: Slice, sums_df: DataFrame | None = None
) -> DataFrame:
    """Run a `Slice` against the star schema, returning its grouping columns, then its measures.

    Pass the same materialized `compute_partial_sums` result to share one fact scan across slices.
    """
    sums_df = compute_partial_sums(tables, [spec]) if sums_df is None else sums_df
    for table, attributes in _group_by_dimension(spec.attributes).items():
        if table is not DIM_DATES:
            sums_df = _join_dimension(
                sums_df, table, _read_current_members(tables, table), attributes
            )
    for attribute, value in spec.where.items():
        sums_df = sums_df.where(F.col(attribute).eqNullSafe(value))

    result_df = sums_df.groupBy(*spec.by).agg(
        *(MEASURES[m]().alias(m) for m in spec.measures)
    )
    if spec.top is None:
        return result_df
    return result_df.orderBy(F.desc(spec.measures[0]), *spec.by).limit(spec.top)
