"""Load the staging layer: one clean table per feed and a shared reject table."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import timestamp_literal
from lakemart.functions.measures import sum_money_or_zero
from lakemart.layers.staging import stage_new_sales, union_feeds
from lakemart.layers.validation import is_faultless, build_rejects
from lakemart.model.conventions import FEED_KEY
from lakemart.model.entities import Entity
from lakemart.model.feeds import FEEDS, STREAMED_TABLES, Feed
from lakemart.model.tables import REJECT_SALES
from lakemart.operators.merge import build_insert_changes
from lakemart.operators.rows import union_all
from lakemart.plans.layer_run import LayerRun
from lakemart.sources.run_log import RowCounts
from lakemart.sources.scratch import create_literal_df, materialize
from lakemart.sources.tables import Tables


def load_staging(run: LayerRun, feeds: Sequence[Feed] = FEEDS) -> None:
    """Sync the clean tables and rejects of the given feeds with their raw data.

    If a raw table has only had appends since the last run, just the new rows are staged, which
    gives the same result as a full rebuild. Otherwise the outputs are rebuilt and overwritten.
    Streamed rows are preserved on a rebuild.
    """
    new_rows_by_feed = {feed: run.take_new_rows(feed.raw) for feed in feeds}
    steps = {
        f"staging.{feed.name}": partial(store_clean, run, feed, new_rows_by_feed[feed])
        for feed in feeds
    }
    run.steps(
        {**steps, "staging.rejects": partial(store_rejects, run, new_rows_by_feed)}
    )


def _read_all_raw_rows(run: LayerRun, feed: Feed) -> DataFrame:
    return run.tables.read(feed.raw).unionByName(run.tables.read(STREAMED_TABLES[feed]))


def store_clean(
    run: LayerRun, feed: Feed, new_df: DataFrame | None = None
) -> RowCounts:
    """Overwrite the feed's clean table, or stage and append the raw rows in `new_df` if given.

    Invalid and duplicate rows are counted as skipped.
    """
    tables = run.tables
    if new_df is None:
        raw_df = _read_all_raw_rows(run, feed)
        result = tables.replace(feed.staged, stage_new_sales(raw_df, feed))
    else:
        raw_df = new_df
        result = tables.append(
            feed.staged, stage_new_sales(raw_df, feed, earlier=tables.read(feed.staged))
        )
    return replace(result.counts, skipped=raw_df.count() - result.counts.inserted)


def store_rejects(
    run: LayerRun, new_rows_by_feed: Mapping[Feed, DataFrame | None]
) -> RowCounts:
    """Insert the rejects from each feed's new raw rows, or rebuild its rejects if it maps to None.

    Rejects of feeds missing from the mapping are left unchanged.
    """
    tables = run.tables
    key_cols = ["source_system", "transaction_id"]
    if systems_to_rebuild := [
        feed.system for feed, df in new_rows_by_feed.items() if df is None
    ]:
        tables.delete(REJECT_SALES, F.col("source_system").isin(systems_to_rebuild))
    rejects_df = union_all(
        build_rejects(_read_all_raw_rows(run, feed) if df is None else df, feed)
        for feed, df in new_rows_by_feed.items()
    )
    changes_df = build_insert_changes(tables.read(REJECT_SALES), rejects_df, key_cols)
    return run.merge(
        REJECT_SALES,
        changes_df.withColumn("rejected_at", timestamp_literal(run.now)),
        key_cols,
    )


def read_staged_sales(tables: Tables) -> DataFrame:
    """Read and union the clean tables of both feeds."""
    return union_feeds({feed: tables.read(feed.staged) for feed in FEEDS})


def compute_staged_sales(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compute from the raw tables what `read_staged_sales` would return after a staging load."""
    return union_feeds(
        {feed: stage_new_sales(tables.read(feed.raw), feed) for feed in feeds}
    )


def materialize_staged_sales(
    tables: Tables, entities: Sequence[Entity], *extra_cols: str
) -> DataFrame:
    """Compute staged sales and materialize these entities' columns for reuse across merges."""
    columns = ["src_id", *FEED_KEY, *extra_cols]
    for entity in entities:
        columns += [entity.id, *entity.core_attributes]
        if entity.versioned:
            columns.append(entity.row_hash)
    return materialize(
        compute_staged_sales(tables).select(*dict.fromkeys(columns)), "staged"
    )


def compute_staging_metrics(tables: Tables) -> DataFrame:
    """Compute per-feed metrics that reconcile the raw rows with the stored staging layer."""
    feed_rows = [{"source_system": feed.system} for feed in FEEDS]
    raw_df = union_feeds({feed: tables.read(feed.raw) for feed in FEEDS})
    input_dfs = [
        create_literal_df(tables.spark, feed_rows, "source_system string"),
        raw_df.select("source_system", is_faultless().alias("faultless")),
        read_staged_sales(tables).select("source_system", "transaction_sale_amount"),
        tables.read(REJECT_SALES).select("source_system", "reject_id"),
    ]
    staged_count = F.count("transaction_sale_amount")
    return (
        union_all(input_dfs)
        .groupBy("source_system")
        .agg(
            F.count("faultless").alias("total_rows"),
            staged_count.alias("staged_rows"),
            (F.count_if("faultless") - staged_count).alias("duplicate_rows"),
            F.count_if(~F.col("faultless")).alias("invalid_rows"),
            F.count("reject_id").alias("rejected_rows"),
            sum_money_or_zero("transaction_sale_amount").alias("staged_amount"),
        )
    )
