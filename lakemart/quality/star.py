"""Integrity checks for the stored star schema, and reconciliation against its upstream layers.

All checks are read-only. Facts are immutable once written, so findings need manual follow-up.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key, month_key
from lakemart.functions.measures import sum_money_or_zero
from lakemart.layers.core import to_core_transactions, lookup_member_ids
from lakemart.layers.star import build_dimension_lookup
from lakemart.model.conventions import UNKNOWN_ID, UNKNOWN_TEXT
from lakemart.model.entities import (
    ENTITIES,
    PRODUCT,
    SALE_ENTITIES,
    SALE_KEY,
    SUPPLIER,
    Entity,
)
from lakemart.model.tables import (
    CE_TRANSACTIONS,
    DM_JUNK,
    FACT_FOREIGN_KEYS,
    FCT_TRANSACTIONS,
    JUNK_ATTRIBUTES,
    STAR_TABLES,
)
from lakemart.operators.rows import split_by_bloom_filter, union_all
from lakemart.plans.staging import read_staged_sales
from lakemart.quality.constraints import sum_counts_where
from lakemart.sources.scratch import create_literal_df, materialize, materialized
from lakemart.sources.tables import Tables

# These may be null for a sale that was never shipped.
_NULLABLE_FOREIGN_KEYS = ("shipped_date_key", "delivery_date_key")
_AMOUNT_COLUMN = "transaction_sale_amount"
_RECONCILED_COLUMNS = (
    "event_date_key",
    "transaction_quantity_sold",
    "transaction_discount_pct",
    _AMOUNT_COLUMN,
)


def _check_foreign_keys(star: Tables) -> DataFrame:
    """Count referential integrity violations for each foreign key of the fact table.

    The facts are read once and pre-aggregated by value, so each id is joined once per column.
    """
    references = star.read(FCT_TRANSACTIONS).unpivot(
        [], list(FACT_FOREIGN_KEYS), "column_name", "id"
    )
    target_ids = union_all(
        star.read(table).selectExpr(
            f"'{column}' AS column_name", f"{table.id_column} AS id"
        )
        for column, table in FACT_FOREIGN_KEYS.items()
    )
    reference_counts = references.groupBy("column_name", "id").count()
    id_lookup = target_ids.distinct().withColumn("found", F.lit(True))
    placeholder_rows = ({"column_name": column} for column in FACT_FOREIGN_KEYS)
    parts = [
        reference_counts.join(id_lookup, ["column_name", "id"], "left"),
        create_literal_df(star.spark, placeholder_rows, "column_name string"),
    ]
    is_allowed_null = F.col("id").isNull() & F.col("column_name").isin(
        *_NULLABLE_FOREIGN_KEYS
    )
    group_columns = (
        F.lit(FCT_TRANSACTIONS.name).alias("table_name"),
        "column_name",
        F.lit("reference").alias("rule"),
    )
    return (
        union_all(parts)
        .groupBy(*group_columns)
        .agg(
            sum_counts_where(F.lit(True)).alias("checked_rows"),
            F.count("id").alias("distinct_values"),
            sum_counts_where(F.col("id") == UNKNOWN_ID).alias("unknown_rows"),
            sum_counts_where(F.col("found").isNull() & ~is_allowed_null).alias(
                "violations"
            ),
        )
    )


def _check_unique_keys(star: Tables) -> DataFrame:
    junk_key = F.struct(
        *(F.coalesce(flag, F.lit(UNKNOWN_TEXT)) for flag in JUNK_ATTRIBUTES)
    )
    unique_keys = [
        *((table, table.id_column, F.col(table.id_column)) for table in STAR_TABLES),
        *(
            (entity.dimension, entity.src_id, F.col(entity.src_id))
            for entity in ENTITIES
        ),
        (DM_JUNK, "combination", junk_key),
    ]
    return union_all(
        star.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit("unique").alias("rule"),
            F.count("*").alias("checked_rows"),
            F.count_distinct(key).alias("distinct_values"),
        )
        for table, name, key in unique_keys
    ).withColumn("violations", F.col("checked_rows") - F.col("distinct_values"))


def integrity(star: Tables) -> DataFrame:
    """Count the rows that violate each fact foreign key and each unique key of the star schema."""
    return union_all([_check_foreign_keys(star), _check_unique_keys(star)])


def _with_sale_key(facts: DataFrame, tables: Tables) -> DataFrame:
    sales = tables.read(CE_TRANSACTIONS).select(
        "transaction_id", *SALE_KEY, "transaction_dt"
    )
    facts = facts.withColumnRenamed("transaction_src_id", "transaction_id")
    return facts.join(sales, "transaction_id", "left")


def _materialize_reconciliation_facts(
    facts: DataFrame, staged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize facts that may match a staged sale, and totals by feed and month for the rest."""
    with materialized(facts, "booked") as all_facts:
        candidates, unmatched = split_by_bloom_filter(all_facts, staged, SALE_KEY)
        unmatched_totals = unmatched.groupBy("source_system", "event_month").agg(
            F.count("*").alias("sales"), F.sum(_AMOUNT_COLUMN).alias("total")
        )
        # Write both parts together so they share one scan of the staged keys.
        combined = materialize(union_all([candidates, unmatched_totals]), "condensed")
    is_total = F.col("sales").isNotNull()
    return combined.where(~is_total).select(candidates.columns), combined.where(
        is_total
    )


def reconciliation(tables: Tables) -> DataFrame:
    """Reconcile facts with staged sales, giving counts and sums by feed, sale month and `outcome`.

    The outcome is `agrees` if a fact matches its staged row, `differs` if the sale was resent with
    different values, `no_source` if a fact has no staged row, and `missing` if a staged sale has
    no fact because a load dropped it.
    """
    compared_values = F.struct("event_month", *_RECONCILED_COLUMNS)
    facts = _with_sale_key(tables.read(FCT_TRANSACTIONS), tables).select(
        *SALE_KEY, "event_month", *_RECONCILED_COLUMNS
    )
    staged = (
        to_core_transactions(read_staged_sales(tables))
        .withColumn("event_date_key", date_key("transaction_dt"))
        .withColumn("event_month", month_key("transaction_dt"))
        .select(*SALE_KEY, compared_values.alias("staged"))
    )

    candidates, unmatched_totals = _materialize_reconciliation_facts(facts, staged)
    # Use a left join plus an anti join, as Spark cannot split a skewed key in a full outer join.
    joined = candidates.join(staged, list(SALE_KEY), "left")
    missing_sales = staged.join(
        candidates.select(*SALE_KEY).distinct(), list(SALE_KEY), "left_anti"
    )
    outcome = (
        F.when(F.col("staged").isNull(), "no_source")
        .when(compared_values != F.col("staged"), "differs")
        .otherwise("agrees")
    )
    missing_sale_columns = {
        "event_month": F.col("staged.event_month"),
        "outcome": F.lit("missing"),
    }
    parts = [
        joined.withColumn("outcome", outcome),
        unmatched_totals.withColumn("outcome", F.lit("no_source")),
        missing_sales.withColumns(missing_sale_columns),
    ]
    return (
        union_all(parts)
        .groupBy("source_system", F.col("event_month").alias("month_key"), "outcome")
        .agg(
            F.sum(F.coalesce("sales", F.lit(1))).alias("sales"),
            sum_money_or_zero(F.coalesce("total", _AMOUNT_COLUMN)).alias(
                "booked_amount"
            ),
            sum_money_or_zero(f"staged.{_AMOUNT_COLUMN}").alias("staged_amount"),
        )
    )


def _is_unknown(entity: Entity) -> Column:
    return F.getbit("unknown", F.lit(ENTITIES.index(entity))) == 1


def _if_unknown(entity: Entity, column: str) -> Column:
    return F.when(_is_unknown(entity), F.col(column))


def _flag_unknown_references(tables: Tables) -> DataFrame:
    """Return facts that reference an unknown member, flagged per entity in the `unknown` bitmask.

    The product key is populated only when the supplier is unknown.
    """
    bits = (
        (F.col(entity.surr_id) == UNKNOWN_ID).eqNullSafe(True).cast("int")
        * 2**bit_index
        for bit_index, entity in enumerate(ENTITIES)
    )
    product_key = _if_unknown(SUPPLIER, PRODUCT.surr_id).alias(PRODUCT.surr_id)
    facts = (
        tables.read(FCT_TRANSACTIONS)
        .withColumn("unknown", sum(bits))
        .where("unknown > 0")
    )
    return facts.select("transaction_src_id", "unknown", product_key, _AMOUNT_COLUMN)


def repairable_links(tables: Tables) -> DataFrame:
    """Find fact references to the unknown member that can now be resolved from the core layer.

    Members are looked up by the staged sale's source ids, as of the fact's transaction date.
    Suppliers are resolved through the fact's existing product or its newly resolved product.
    """
    src_id_columns = [entity.src_id for entity in SALE_ENTITIES]
    staged = to_core_transactions(read_staged_sales(tables)).select(
        *SALE_KEY, *src_id_columns
    )
    candidates = (
        _with_sale_key(_flag_unknown_references(tables), tables)
        .join(staged, list(SALE_KEY), "left")
        .withColumns({e.src_id: _if_unknown(e, e.src_id) for e in SALE_ENTITIES})
        .where(F.coalesce(*src_id_columns).isNotNull() | _is_unknown(SUPPLIER))
    )
    # The lookups read this small subset three times; materialize it to join all facts only once.
    candidates = materialize(candidates, "unknown-links")
    product_lookup = build_dimension_lookup(
        PRODUCT, tables.read(PRODUCT.dimension)
    ).toDF("booked", PRODUCT.surr_id)
    supplier_lookup = tables.read(PRODUCT.core).selectExpr(
        f"{PRODUCT.id} AS supplied", SUPPLIER.id
    )
    resolved = (
        lookup_member_ids(
            candidates, {entity: tables.read(entity.core) for entity in SALE_ENTITIES}
        )
        .join(product_lookup, PRODUCT.surr_id, "left")
        .join(
            supplier_lookup,
            F.coalesce("booked", PRODUCT.id) == F.col("supplied"),
            "left",
        )
        .unpivot(
            ["transaction_id", F.col(_AMOUNT_COLUMN).alias("sale_amount")],
            [_if_unknown(entity, entity.id).alias(entity.name) for entity in ENTITIES],
            "entity",
            "id",
        )
        .where(F.col("id") != UNKNOWN_ID)
    )
    members = union_all(
        tables.read(entity.core).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.id} AS id",
            f"{entity.src_id} AS member_src_id",
            *(["start_dt AS member_start_dt"] if entity.versioned else []),
        )
        for entity in ENTITIES
    )
    return resolved.join(members, ["entity", "id"]).select(
        "transaction_id", "entity", "member_src_id", "member_start_dt", "sale_amount"
    )
