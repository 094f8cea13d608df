"""Warehouse-level jobs: setup and end-to-end loads from the raw feeds to the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.jobs import DEFAULT_LOAD_DATE
from lakemart.model.conventions import FEED_KEY, STAR_LAYER, UNKNOWN_ID
from lakemart.model.entities import SALE_KEY, VERSIONED_ENTITIES
from lakemart.model.feeds import RAW_TABLES
from lakemart.model.tables import (
    CE_TRANSACTIONS,
    CORE_TABLES,
    FCT_TRANSACTIONS,
    STAR_TABLES,
)
from lakemart.operators.rows import union_all
from lakemart.plans.loads import build_warehouse, run_load
from lakemart.plans.replay import replay_days
from lakemart.plans.setup import set_up_warehouse
from lakemart.quality.star import reconciliation, repairable_links
from lakemart.reports.star import with_attributes
from lakemart.sources.tables import create_shallow_clone
from lakemart.sources.warehouse import Snapshot

_MEMBER_COLUMNS = (
    "customer_email",
    "employee_title",
    "product_category",
    "supplier_name",
    "store_branch_city",
    "shipping_method",
)
_AMOUNTS = (
    "transaction_sale_amount AS sale_amount",
    "transaction_gross_profit AS gross_profit",
)
_SALE_COLUMNS = (
    "transaction_src_id",
    "event_date_key",
    *_MEMBER_COLUMNS,
    "junk_payment_method AS payment_method",
    *_AMOUNTS,
)


def _with_sale_key(facts: DataFrame, tables: Snapshot) -> DataFrame:
    """Look up each fact's natural key and `load_day` by its core transaction id."""
    load_day = F.to_date("ta_insert_dt").alias("load_day")
    keys = tables.read(CE_TRANSACTIONS).select("transaction_id", *SALE_KEY, load_day)
    renamed_facts = facts.withColumnRenamed("transaction_src_id", "transaction_id")
    return renamed_facts.join(keys, "transaction_id")


def _enrich_sales(tables: Snapshot) -> DataFrame:
    # Join the large tables first, adding short string columns before longer ones, so that the
    # shuffled rows contain little more than ids.
    facts = _with_sale_key(tables.read(FCT_TRANSACTIONS), tables)
    attributes = ("product_category", *_MEMBER_COLUMNS, "junk_payment_method")
    return with_attributes(facts, tables, *attributes)


def warehouse_setup(spark: SparkSession, location: str) -> DataFrame:
    """Set up a warehouse from existing core tables; count rows and unknown members per table.

    Setup runs twice before counting to show that it is idempotent.
    """
    warehouse = create_shallow_clone(spark, location, CORE_TABLES)
    set_up_warehouse(warehouse)
    set_up_warehouse(warehouse)
    tables = warehouse.snapshot()
    return union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({table.id_column} = {UNKNOWN_ID}) AS unknown_rows",
        )
        for table in CORE_TABLES + STAR_TABLES
    )


def initial_load(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Build a warehouse from the raw feeds alone and return all facts with dimension attributes."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES)
    build_warehouse(warehouse, load_date)
    return _enrich_sales(warehouse.snapshot()).selectExpr(
        "source_system", *_SALE_COLUMNS
    )


def _run_incremental_load(
    spark: SparkSession, location: str, load_date: date
) -> tuple[Snapshot, int]:
    """Run an incremental load; return the new snapshot and the baseline's last transaction id."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES + CORE_TABLES)
    baseline_run = run_load(warehouse, [STAR_LAYER], load_date)[STAR_LAYER]
    run_load(warehouse, load_date=load_date)
    return warehouse.snapshot(), baseline_run.tables.last_id(CE_TRANSACTIONS)


def incremental_load(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Publish the existing core tables, load the raw feeds incrementally and return all facts.

    `is_new` flags facts from the second load. Existing facts keep their foreign keys and profit.
    """
    tables, last_baseline_id = _run_incremental_load(spark, location, load_date)
    is_new = f"transaction_id > {last_baseline_id} AS is_new"
    return _enrich_sales(tables).selectExpr(*FEED_KEY, *_SALE_COLUMNS, is_new)


def load_reconciliation(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Run an incremental load and reconcile facts against staged sales by feed and month."""
    return reconciliation(_run_incremental_load(spark, location, load_date)[0])


def unknown_link_repair(
    spark: SparkSession, location: str, load_date: date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Run an incremental load and list unknown foreign keys with the members they now match."""
    return repairable_links(_run_incremental_load(spark, location, load_date)[0])


def replay_daily_loads(spark: SparkSession, location: str) -> DataFrame:
    """Backfill by arrival date and return each fact's load date and dimension versions."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES)
    set_up_warehouse(warehouse)
    replay_days(warehouse)

    tables = warehouse.snapshot()
    facts = tables.read(FCT_TRANSACTIONS)
    for entity in VERSIONED_ENTITIES:
        versions = tables.read(entity.dimension).where(
            F.col(entity.surr_id) != UNKNOWN_ID
        )
        start_dates = versions.selectExpr(
            entity.surr_id, f"start_dt AS {entity.name}_start_dt"
        )
        facts = facts.join(start_dates, entity.surr_id, "left")
    return _with_sale_key(facts, tables).selectExpr(
        "source_system",
        "transaction_src_id",
        "load_day",
        "customer_start_dt",
        "employee_start_dt",
        *_AMOUNTS,
    )
