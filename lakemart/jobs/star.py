"""Star schema jobs for individual dimensions, the fact table, and the full layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.layers.calendar import DATE_ROLES
from lakemart.model.conventions import (
    ACTION_COLUMN,
    CORE_LAYER,
    FEED_KEY,
    STAR_LAYER,
    UNKNOWN_ID,
)
from lakemart.model.entities import (
    BRANCH,
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    SHIPPING,
    SUPPLIER,
)
from lakemart.model.feeds import RAW_TABLES
from lakemart.model.tables import (
    CE_PRODUCTS,
    CE_SUPPLIERS,
    CE_TRANSACTIONS,
    CORE_TABLES,
    DIM_DATES,
    DIMENSIONS,
    DM_JUNK,
    DM_PRODUCTS,
    FCT_TRANSACTIONS,
    JUNK_ATTRIBUTES,
)
from lakemart.model.unknown import build_unknown_member
from lakemart.operators.rows import union_all
from lakemart.plans.core import load_members
from lakemart.plans.layer_run import layer_run
from lakemart.plans.loads import run_load
from lakemart.plans.staging import materialize_staged_sales
from lakemart.plans.star import extend_calendar, extend_junk, publish_members
from lakemart.quality import constraints
from lakemart.quality.star import integrity
from lakemart.reports.standard import write_report_pack
from lakemart.reports.star import read_facts_with_attributes
from lakemart.sources.scratch import new_scratch_path
from lakemart.sources.tables import create_shallow_clone
from lakemart.sources.warehouse import Snapshot


def build_star_snapshot(spark: SparkSession, location: str) -> Snapshot:
    """Build the star schema from the core tables at `location` and return its snapshot."""
    warehouse = create_shallow_clone(spark, location, CORE_TABLES)
    run_load(warehouse, [STAR_LAYER])
    return warehouse.snapshot()


def dim_dates(spark: SparkSession, location: str) -> DataFrame:
    """Build a gapless calendar with fiscal periods over all sale, shipping and delivery dates."""
    with layer_run(
        create_shallow_clone(spark, location, [CE_TRANSACTIONS]), STAR_LAYER
    ) as run:
        run.step("star.dates", extend_calendar, run.tables.read(CE_TRANSACTIONS))
    return run.tables.read(DIM_DATES)


def dim_junk(spark: SparkSession, location: str) -> DataFrame:
    """Return the observed combinations of payment method, currency, channel and shipment status."""
    with layer_run(
        create_shallow_clone(spark, location, [CE_TRANSACTIONS]), STAR_LAYER
    ) as run:
        run.step("star.junk", extend_junk, run.tables.read(CE_TRANSACTIONS))
    return run.tables.read(DM_JUNK).select("junk_surr_id", *JUNK_ATTRIBUTES)


def publish_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the product dimension after the next load, with each row's merge action."""
    warehouse = create_shallow_clone(
        spark, location, [*RAW_TABLES, CE_SUPPLIERS, CE_PRODUCTS]
    )

    def publish_dimension() -> DataFrame:
        with layer_run(warehouse, STAR_LAYER) as run:
            run.step("star.product", publish_members, PRODUCT)
        return run.merged(DM_PRODUCTS)

    publish_dimension()
    with layer_run(warehouse, CORE_LAYER) as run:
        entities = [SUPPLIER, PRODUCT]
        load_members(run, materialize_staged_sales(run.tables, entities), entities)
    dimension = (
        publish_dimension()
        .drop(*FEED_KEY)
        .withColumnRenamed("product_src_id", "product_id")
    )

    core = warehouse.read(CE_PRODUCTS).where(F.col("product_id") != UNKNOWN_ID)
    unknown_key = {
        name: build_unknown_member(CE_PRODUCTS)[name] for name in PRODUCT.natural_key
    }
    product_code = F.col("product_src_id").alias("product_code")
    return (
        dimension.join(
            core.select("product_id", *PRODUCT.natural_key), "product_id", "left"
        )
        .fillna(unknown_key)
        .select(
            "product_surr_id",
            product_code,
            *FEED_KEY,
            *PRODUCT.attributes,
            ACTION_COLUMN,
        )
    )


def fact_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored facts with profit and margin, using core ids in place of surrogate keys."""
    entities = (PRODUCT, CUSTOMER, EMPLOYEE, BRANCH, SHIPPING, SUPPLIER)
    star = build_star_snapshot(spark, location)
    return read_facts_with_attributes(
        star, *(entity.src_id for entity in entities), *JUNK_ATTRIBUTES
    ).selectExpr(
        "transaction_src_id AS transaction_id",
        *(f"{entity.src_id} AS {entity.id}" for entity in entities),
        *JUNK_ATTRIBUTES,
        *DATE_ROLES,
        "transaction_quantity_sold AS quantity",
        "transaction_discount_pct AS discount_pct",
        "transaction_sale_amount AS sale_amount",
        "transaction_gross_profit AS gross_profit",
        "transaction_profit_margin AS profit_margin",
    )


def star_layer_load(spark: SparkSession, location: str) -> DataFrame:
    """Publish the star schema and return row counts and fact reference counts per table.

    References to the date dimension are counted by shipped date.
    """
    star = build_star_snapshot(spark, location)
    foreign_keys = {table: table.id_column for table in DIMENSIONS} | {
        DIM_DATES: "shipped_date_key"
    }
    reference_counts = (
        star.read(FCT_TRANSACTIONS)
        .select(*(F.col(key).alias(table.name) for table, key in foreign_keys.items()))
        .unpivot([], None, "table_name", "member")
        .groupBy("table_name", "member")
        .agg(F.count("*").alias("facts"))
    )
    members = (
        star.read(table).select(
            F.lit(table.name).alias("table_name"), F.lit(1).alias("stored")
        )
        for table in DIMENSIONS
    )
    unknown_facts = F.when(F.col("member") == UNKNOWN_ID, F.col("facts")).otherwise(0)
    dimension_stats = (
        union_all([reference_counts, *members])
        .groupBy("table_name")
        .agg(
            F.count("stored").alias("row_count"),
            F.count("member").alias("members_used"),
            F.sum(unknown_facts).alias("unknown_facts"),
        )
    )
    fact_count = [
        F.lit(FCT_TRANSACTIONS.name).alias("table_name"),
        F.count("*").alias("row_count"),
    ]
    return union_all([dimension_stats, star.read(FCT_TRANSACTIONS).select(fact_count)])


def standard_reports(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the star schema and write the fifty standard reports to a single table."""
    star = build_star_snapshot(spark, location)
    return write_report_pack(
        star, output or new_scratch_path(spark, "standard-reports")
    )


def star_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    """Publish the star schema and count the rows violating each foreign key and unique key."""
    return integrity(build_star_snapshot(spark, location))


def star_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Publish the star schema and count duplicate keys and rows per table."""
    return constraints.star_key_check(
        spark, build_star_snapshot(spark, location).warehouse.root.path
    )
