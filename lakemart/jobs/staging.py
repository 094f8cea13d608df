"""Staging jobs for the raw feeds: validation, cleaning, rejects and the member snapshot."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.layers.staging import union_feeds
from lakemart.layers.validation import judge
from lakemart.model.conventions import STAGING_LAYER
from lakemart.model.feeds import FEEDS, OFFLINE, ONLINE, RAW_TABLES, Feed
from lakemart.model.tables import REJECT_SALES
from lakemart.monitoring.batches import count_violations_by_batch
from lakemart.plans.layer_run import layer_run
from lakemart.plans.loads import run_load
from lakemart.plans.member_snapshot import MemberSnapshot
from lakemart.plans.staging import (
    compute_staged_sales,
    compute_staging_metrics,
    store_clean,
    store_rejects,
)
from lakemart.sources.scratch import materialize, new_scratch_path
from lakemart.sources.tables import open_tables, create_shallow_clone


def validate_sales(spark: SparkSession, location: str) -> DataFrame:
    """Classify each raw sale as valid, duplicate or invalid, listing all rejection reasons."""
    tables = open_tables(spark, location)
    validated = union_feeds({feed: judge(tables.read(feed.raw)) for feed in FEEDS})
    return validated.select("source_system", "src_id", "verdict", "reject_reason")


def _stage_feed(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    warehouse = create_shallow_clone(spark, location, [feed.raw])
    with layer_run(warehouse, STAGING_LAYER) as run:
        run.step(f"staging.{feed.name}", store_clean, feed)
    return warehouse.read(feed.staged).selectExpr(
        "src_id", *(f.name for f in feed.fields)
    )


def stage_offline(spark: SparkSession, location: str) -> DataFrame:
    """Stage the offline feed, keeping the first valid row per transaction, cleaned and typed."""
    return _stage_feed(spark, location, OFFLINE)


def stage_online(spark: SparkSession, location: str) -> DataFrame:
    """Stage the online feed, which also includes customer address and shipment columns."""
    return _stage_feed(spark, location, ONLINE)


def reject_sales(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine and return both feeds' invalid sales, with reasons and the raw row as JSON."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES)
    with layer_run(warehouse, STAGING_LAYER) as run:
        run.step("staging.rejects", store_rejects, dict.fromkeys(FEEDS))
    rejects = warehouse.read(REJECT_SALES)
    return rejects.select(
        "source_system", "src_id", "source_table", "reject_reason", "raw_data"
    )


def reject_reason_report(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine invalid sales from the raw feeds and count rule violations per batch."""
    return count_violations_by_batch(reject_sales(spark, location))


def row_hashes(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged sale's customer and employee ids with their change detection hashes."""
    return compute_staged_sales(open_tables(spark, location)).select(
        "source_system",
        "transaction_id",
        "customer_id",
        "employee_id",
        "customer_row_hash",
        "employee_row_hash",
    )


def staging_layer_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the staging layer and return per-feed metrics that account for every raw row."""
    warehouse = create_shallow_clone(spark, location, RAW_TABLES)
    run_load(warehouse, [STAGING_LAYER])
    return compute_staging_metrics(warehouse.snapshot())


def snapshot_members(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Save each member's latest state and the id high-water marks; return the saved counters."""
    snapshot = MemberSnapshot(
        spark, output or new_scratch_path(spark, "member-snapshot")
    )
    snapshot.save(
        materialize(compute_staged_sales(open_tables(spark, location)), "staged")
    )
    return snapshot.counters()
