"""Core layer jobs: upserts, SCD Type 2 history, transaction loads and surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.jobs import DEFAULT_LOAD_DATE
from lakemart.layers.core import get_latest_members
from lakemart.layers.staging import union_feeds
from lakemart.layers.validation import sale_id
from lakemart.model.conventions import (
    ACTION_COLUMN,
    CORE_LAYER,
    FEED_KEY,
    STAGING_LAYER,
    UNKNOWN_ID,
    UNKNOWN_TEXT,
)
from lakemart.model.entities import (
    BRANCH,
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SALE_ENTITIES,
    SALE_KEY,
    SHIPPING,
    SUPPLIER,
    VERSIONED_ENTITIES,
    Entity,
)
from lakemart.model.feeds import FEEDS, RAW_TABLES
from lakemart.model.tables import CE_TRANSACTIONS, CORE_TABLES, VALIDITY_COLUMNS
from lakemart.operators.history import detect_changes
from lakemart.operators.keys import add_shuffled_row_numbers
from lakemart.operators.rows import union_all
from lakemart.plans.core import load_members
from lakemart.plans.layer_run import layer_run
from lakemart.plans.loads import run_load
from lakemart.plans.staging import compute_staged_sales, materialize_staged_sales
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import Tables, open_tables, create_shallow_clone


def _with_source_id(df: DataFrame, tables: Tables, entity: Entity) -> DataFrame:
    """Add the referenced member's source id and, for a versioned entity, its start date."""
    columns = [
        entity.src_id,
        *([f"start_dt AS {entity.name}_start_dt"] if entity.versioned else []),
    ]
    members = tables.read(entity.core).where(F.col(entity.id) != UNKNOWN_ID)
    joined = df.join(members.selectExpr(entity.id, *columns), entity.id, "left")
    return joined.fillna(UNKNOWN_TEXT, [entity.src_id])


def _load_entity(
    spark: SparkSession, location: str, entity: Entity, load_date: date
) -> DataFrame:
    """Load an entity directly from its source feeds, loading its parent first if it has one."""
    feeds = [feed for feed in FEEDS if entity.id in feed.staged.columns]
    entities = [entity.parent, entity] if entity.parent else [entity]
    required_tables = [feed.raw for feed in feeds] + [
        target.core for target in entities
    ]
    with layer_run(
        create_shallow_clone(spark, location, required_tables), CORE_LAYER, load_date
    ) as run:
        tables = run.tables
        sales = (
            materialize_staged_sales(tables, entities)
            if entity.parent
            else compute_staged_sales(tables, feeds)
        )
        load_members(run, sales, entities)

    merged = run.merged(entity.core)
    value_columns = list(entity.attributes)
    if entity.parent:
        merged = _with_source_id(merged, run.tables, entity.parent)
        value_columns.insert(0, entity.parent.src_id)
    if entity.versioned:
        value_columns += [*VALIDITY_COLUMNS, entity.row_hash]
    return merged.select(entity.id, *entity.natural_key, *value_columns, ACTION_COLUMN)


def merge_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Upsert suppliers from the feeds and return the merged table."""
    return _load_entity(spark, location, SUPPLIER, DEFAULT_LOAD_DATE)


def merge_store_branches(spark: SparkSession, location: str) -> DataFrame:
    """Upsert store branches from the offline feed and return the merged table."""
    return _load_entity(spark, location, BRANCH, DEFAULT_LOAD_DATE)


def merge_products(spark: SparkSession, location: str) -> DataFrame:
    """Upsert products from the feeds and return each with its supplier from the same feed."""
    return _load_entity(spark, location, PRODUCT, DEFAULT_LOAD_DATE)


def insert_shippings(spark: SparkSession, location: str) -> DataFrame:
    """Return all shipping options after an insert-only load from the online feed."""
    return _load_entity(spark, location, SHIPPING, DEFAULT_LOAD_DATE)


def version_customers(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Apply SCD Type 2 changes to customers and return the full history."""
    return _load_entity(spark, location, CUSTOMER, load_date)


def version_employees(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load and return employee history, adding a version for each promotion, raise or transfer."""
    return _load_entity(spark, location, EMPLOYEE, load_date)


def version_customers_by_load_type(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return customer history after two same-day loads: the initial batches, then all others.

    The second load overwrites versions created by the first instead of adding conflicting ones.
    """
    warehouse = create_shallow_clone(spark, location, [*RAW_TABLES, CUSTOMER.core])
    sales = materialize_staged_sales(warehouse.snapshot(), [CUSTOMER], "load_type")
    is_initial = F.col("load_type") == "INITIAL"
    for load_filter in (is_initial, ~is_initial):
        with layer_run(warehouse, CORE_LAYER, load_date) as run:
            load_members(run, sales.where(load_filter), [CUSTOMER])
    history = warehouse.read(CUSTOMER.core)
    return history.select(
        *CUSTOMER.natural_key, *VALIDITY_COLUMNS, "customer_email", CUSTOMER.row_hash
    )


def detect_member_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers and employees the next load would insert or version, without writing."""
    tables = open_tables(spark, location)
    sales = compute_staged_sales(tables)

    def detect_entity_changes(entity: Entity) -> DataFrame:
        versions = tables.read(entity.core)
        incoming = get_latest_members(sales, entity)
        return detect_changes(
            versions, incoming, entity.natural_key, entity.row_hash
        ).select(
            F.lit(entity.name).alias("entity"),
            "source_system",
            F.col(entity.src_id).alias("member_src_id"),
            "change_type",
            F.col(entity.row_hash).alias("incoming_hash"),
            "src_id",
        )

    return union_all(map(detect_entity_changes, VERSIONED_ENTITIES))


def load_transactions(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Load the core layer and return new sales with the members and versions they reference."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES + CORE_TABLES)
    run = run_load(warehouse, [STAGING_LAYER, CORE_LAYER], load_date)[CORE_LAYER]
    inserted = run.changes(CE_TRANSACTIONS)
    for entity in SALE_ENTITIES:
        inserted = _with_source_id(inserted, run.tables, entity)
    return inserted.select(
        "transaction_id",
        "source_system",
        "transaction_src_id",
        "transaction_dt",
        "transaction_sale_amount",
        "transaction_shipment_status",
        "product_src_id",
        "store_branch_src_id",
        "shipping_src_id",
        "customer_src_id",
        "customer_start_dt",
        "employee_src_id",
        "employee_start_dt",
    )


def core_layer_load(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Stage both feeds, load all seven core tables atomically and return per-table row counts."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES + CORE_TABLES)
    before = warehouse.snapshot()
    run = run_load(warehouse, [STAGING_LAYER, CORE_LAYER], load_date)[CORE_LAYER]
    after = warehouse.snapshot()
    return union_all(
        before.read(table)
        .selectExpr("true AS is_before")
        .union(after.read(table).selectExpr("false"))
        .select(
            F.lit(table.name).alias("table_name"),
            F.expr("count_if(is_before) AS rows_before"),
            F.lit(run.written[table].counts.inserted)
            .cast("bigint")
            .alias("rows_inserted"),
            F.lit(run.written[table].counts.updated)
            .cast("bigint")
            .alias("rows_updated"),
            F.expr("count_if(NOT is_before) AS rows_after"),
        )
        for table in CORE_TABLES
    )


def assign_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign each raw transaction its existing core id, or the next id in a gapless sequence."""
    tables = open_tables(spark, location)
    existing_keys = tables.read(CE_TRANSACTIONS).select(*SALE_KEY, "transaction_id")
    incoming_keys = (
        union_feeds({feed: tables.read(feed.raw) for feed in FEEDS})
        .select(
            sale_id().alias("transaction_src_id"),
            *FEED_KEY,
            F.lit(True).alias("delivered"),
        )
        .where("transaction_src_id != ''")
    )
    # A single aggregation deduplicates both sides and matches incoming keys to existing ones.
    keys = materialize(
        union_all([incoming_keys, existing_keys])
        .groupBy(*SALE_KEY)
        .agg(
            F.min("transaction_id").alias("known_id"),
            F.bool_or("delivered").alias("delivered"),
        )
        .where("delivered")
        .select("source_system", "transaction_src_id", "known_id"),
        "sale-keys",
    )
    max_id = existing_keys.agg(F.greatest(F.max("transaction_id"), F.lit(0))).first()[0]
    new_keys = keys.where("known_id IS NULL")
    numbered = add_shuffled_row_numbers(
        new_keys, "position", ["source_system", "transaction_src_id"]
    )
    return union_all([keys.where("known_id IS NOT NULL"), numbered]).select(
        *keys.columns,
        F.coalesce("known_id", F.col("position") + max_id).alias("surrogate_id"),
    )
