"""Shared helpers for the core reports, which aggregate sales and then join entity attributes.

Aggregating before the join leaves only a few rows per key. This avoids join skew from the guest
customer and the unknown members, which account for much of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import gross_profit, money_total, sum_in_cents
from lakemart.model.conventions import UNKNOWN_ID, UNKNOWN_TEXT
from lakemart.model.entities import PRODUCT, Entity
from lakemart.sources.tables import Tables


def sale_year() -> Column:
    """Return the calendar year of a sale."""
    return F.year("transaction_dt").alias("year")


def aggregate_sales(sales_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group sales by `keys` and compute the `transactions`, `revenue` and `quantity` totals."""
    return sales_df.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        sum_in_cents(F.col("transaction_sale_amount")).alias("revenue"),
        F.sum("transaction_quantity_sold").alias("quantity"),
    )


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    count_measures = ("transactions", "quantity")
    return [
        (F.sum if name in count_measures else money_total)(name).alias(name)
        for name in measures
    ]


def with_members(
    totals_df: DataFrame, tables: Tables, entity: Entity, *columns: str
) -> DataFrame:
    """Left join the given columns from the entity's core table.

    Rows with an unknown (-1) or unmatched ID get ID -1, "n. a." for strings and null otherwise.
    """
    entity_df = tables.read(entity.core).where(f"{entity.id} != {UNKNOWN_ID}")
    defaults = {entity.id: UNKNOWN_ID} | {
        name: UNKNOWN_TEXT for name in columns if entity.core.columns[name] == "string"
    }
    is_unknown = F.col("_known").isNull()
    return (
        totals_df.join(
            entity_df.selectExpr(entity.id, *columns, "true AS _known"),
            entity.id,
            "left",
        )
        .withColumns(
            {c: F.when(is_unknown, v).otherwise(F.col(c)) for c, v in defaults.items()}
        )
        .drop("_known")
    )


def with_current_members(
    totals_df: DataFrame, tables: Tables, entity: Entity, *columns: str
) -> DataFrame:
    """Apply `with_members`, then drop rows that reference an expired SCD version."""
    enriched_df = with_members(totals_df, tables, entity, "is_active", *columns)
    return enriched_df.where("is_active IS NOT FALSE").drop("is_active")


def with_profit(
    totals_df: DataFrame, tables: Tables, *product_columns: str
) -> DataFrame:
    """Add `gross_profit` to totals grouped by product. It is null for unknown products."""
    profit = gross_profit(
        F.col("revenue"), F.col("quantity"), F.col("product_unit_cost")
    )
    enriched_df = with_members(
        totals_df, tables, PRODUCT, "product_unit_cost", *product_columns
    )
    return enriched_df.withColumn("gross_profit", profit)
