"""Stream incoming files into the raw and clean tables, with one query per feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.layers.staging import stage_new_sales
from lakemart.layers.validation import is_faultless, reject_reason
from lakemart.model.conventions import MONEY_TOTAL_TYPE
from lakemart.model.feeds import FEEDS, STREAMED_TABLES, Feed
from lakemart.model.tables import Table
from lakemart.plans.staging import read_staged_sales
from lakemart.reports.totals import aggregate_sales
from lakemart.session import run_concurrently
from lakemart.sources.tables import Tables
from lakemart.sources.warehouse import Transaction, Warehouse
from lakemart.streaming.deliveries import Pace, raw_stream, start
from lakemart.streaming.seen_keys import seen_keys

# Per-feed tables that store every invalid row unmodified, with its rejection reasons.
QUARANTINE = {
    feed: Table(
        "stg_cln",
        f"quarantine_{feed.name}",
        {**feed.raw.columns, "reject_reason": "string"},
        numbered=False,
    )
    for feed in FEEDS
}


def stream_raw(
    warehouse: Warehouse, landing: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Append every incoming row, unchanged, to its feed's raw table."""
    return _start_feed_streams(warehouse, landing, pace, "raw", _append_raw)


def stream_clean(
    warehouse: Warehouse, landing: str, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Append each transaction's first valid row to the clean table, and quarantine invalid rows.

    The core layer reads these clean tables, so this can replace the batch staging load. The raw
    rows are also stored, so a staging load that rebuilds the tables includes them.
    """
    return _start_feed_streams(warehouse, landing, pace, "clean", _append_clean)


def _start_feed_streams(
    warehouse: Warehouse,
    landing: str,
    pace: Pace,
    query_prefix: str,
    write_batch: Callable[[Feed, Transaction, DataFrame], None],
) -> list[StreamingQuery]:
    streams = {feed: raw_stream(warehouse.spark, landing, feed, pace) for feed in FEEDS}
    return [
        start(
            warehouse,
            f"{query_prefix}_{feed.name}",
            stream_df,
            partial(write_batch, feed),
            pace,
        )
        for feed, stream_df in streams.items()
    ]


def _append_raw(feed: Feed, tables: Transaction, raw: DataFrame) -> None:
    tables.append(feed.raw, raw)


def _append_clean(feed: Feed, tables: Transaction, raw: DataFrame) -> None:
    writes = {
        STREAMED_TABLES[feed]: raw,
        feed.staged: stage_new_sales(
            raw, feed, earlier=seen_keys(tables, feed.staged, ["transaction_id"])
        ),
        QUARANTINE[feed]: raw.where(~is_faultless()).withColumn(
            "reject_reason", reject_reason()
        ),
    }
    run_concurrently(
        tables.spark, [partial(tables.append, *write) for write in writes.items()]
    )


def compute_daily_totals(tables: Tables) -> DataFrame:
    """Aggregate transaction count, quantity and revenue in the clean tables by feed and sale date."""
    group_keys = ["source_system", "transaction_dt"]
    revenue = F.col("revenue").cast(MONEY_TOTAL_TYPE)
    return aggregate_sales(read_staged_sales(tables), *group_keys).select(
        *group_keys, "transactions", "quantity", revenue
    )
