"""Maintain SCD Type 2 customer history from streaming sales, with at most one version per load day.

A day's rows may span several micro-batches, and a later one can revert an earlier change.
Versions are therefore rebuilt from each customer's latest state per day, which makes them
independent of micro-batch boundaries. States and versions are hash-partitioned by customer key,
and each micro-batch reads and rewrites only the affected partitions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.layers.core import select_member_states
from lakemart.layers.staging import load_day
from lakemart.model.entities import CUSTOMER
from lakemart.model.tables import (
    CUSTOMER_ATTRIBUTES,
    VALIDITY_COLUMNS,
    Table,
    string_columns,
)
from lakemart.operators.history import build_scd2_history
from lakemart.operators.rows import deduplicate_keep_first, first_per_key
from lakemart.session import get_shuffle_partitions
from lakemart.sources.scratch import materialized
from lakemart.sources.warehouse import Transaction, Warehouse
from lakemart.streaming.deliveries import Pace, faultless_sales, start
from lakemart.streaming.seen_keys import seen_keys

_CUSTOMER_KEY = CUSTOMER.natural_key
_SALE_KEY = ("transaction_id", "source_system")
_STATE_COLUMNS = (
    string_columns(*_CUSTOMER_KEY)
    | CUSTOMER_ATTRIBUTES
    | string_columns(CUSTOMER.row_hash, "part")
)

SEEN_SALES = Table(
    "stg_cln", "customer_sales_seen", string_columns(*_SALE_KEY), numbered=False
)
DAILY_STATES = Table(
    "stg_cln",
    "customer_days",
    _STATE_COLUMNS | {"load_day": "date", "src_id": "bigint"},
    numbered=False,
)
CUSTOMER_HISTORY = Table(
    "bl_3nf", "customer_history", _STATE_COLUMNS | VALIDITY_COLUMNS, numbered=False
)


def stream_customer_history(
    warehouse: Warehouse, landing: str, pace: Pace = Pace(), parts: int | None = None
) -> list[StreamingQuery]:
    """Update `CUSTOMER_HISTORY` after each micro-batch from either feed.

    `parts` is the number of hash partitions. It is fixed by the first micro-batch and defaults to
    the shuffle partition count. Set it to several times the number of customers in a typical
    micro-batch so that most partitions are not rewritten.
    """
    sales_df = faultless_sales(warehouse.spark, landing, pace).withColumn(
        "load_day", load_day()
    )
    states = select_member_states(sales_df, CUSTOMER, "transaction_id", "load_day")
    write_batch = partial(
        _update_history, parts or get_shuffle_partitions(warehouse.spark)
    )
    return [start(warehouse, CUSTOMER_HISTORY.name, states, write_batch, pace)]


def _update_history(parts: int, tables: Transaction, states: DataFrame) -> None:
    parts = tables.marks.setdefault(f"{CUSTOMER_HISTORY.name}.parts", parts)
    states = states.withColumn(
        "part", F.pmod(F.xxhash64(*_CUSTOMER_KEY), F.lit(parts)).cast("string")
    )
    existing_keys = seen_keys(tables, SEEN_SALES, _SALE_KEY)
    with (
        materialized(states, "states") as batch_df,
        materialized(
            deduplicate_keep_first(batch_df, _SALE_KEY, "src_id", existing_keys),
            "new-states",
        ) as new_df,
    ):
        min_day_by_partition = dict(
            new_df.groupBy("part").agg(F.min("load_day")).collect()
        )
        if not (affected_partitions := list(min_day_by_partition)):
            return
        tables.append(SEEN_SALES, new_df)
        # States before the micro-batch's earliest load day are unaffected, so skip sorting them.
        min_day = min(filter(None, min_day_by_partition.values()), default=None)
        is_unaffected = (F.col("load_day") < F.lit(min_day)).eqNullSafe(True)
        existing_df = tables.read_pieces(DAILY_STATES, affected_partitions)
        candidates_df = existing_df.where(~is_unaffected).unionByName(
            new_df.drop("transaction_id")
        )
        latest_df = first_per_key(
            candidates_df, [*_CUSTOMER_KEY, "load_day"], F.desc("src_id")
        )
        tables.replace_pieces(
            DAILY_STATES,
            latest_df.unionByName(existing_df.where(is_unaffected)),
            "part",
        )
    daily_states_df = tables.read_pieces(DAILY_STATES, affected_partitions)
    history_df = build_scd2_history(
        daily_states_df, _CUSTOMER_KEY, "load_day", CUSTOMER.row_hash
    )
    tables.replace_pieces(CUSTOMER_HISTORY, history_df, "part")
