"""Backfill a new warehouse as if its raw rows had been loaded on their arrival dates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.layers.backfill import (
    get_employee_version_branches,
    daily_product_links,
    member_changes_over_days,
    version_lookup_date,
)
from lakemart.layers.core import to_core_transactions
from lakemart.layers.staging import load_day
from lakemart.model.conventions import CORE_LAYER, STAR_LAYER, TIMESTAMP_TYPE
from lakemart.model.entities import ENTITIES
from lakemart.model.feeds import RAW_TABLES
from lakemart.model.tables import CE_TRANSACTIONS
from lakemart.operators.rows import union_all
from lakemart.plans.core import load_members, store_transactions
from lakemart.plans.layer_run import layer_run
from lakemart.plans.staging import compute_staged_sales
from lakemart.plans.star import load_star
from lakemart.sources.scratch import materialized
from lakemart.sources.warehouse import Snapshot, Warehouse

DAYS_PER_COMMIT = 31

_LAST_TRANSACTION_MARK = "replay.last_transaction"


def get_replayed_days(tables: Snapshot, layer: str = STAR_LAYER) -> list[date]:
    """Return the days already replayed through `layer`, oldest first."""
    return [date.fromisoformat(day) for day in tables.marks.get(f"replay.{layer}", [])]


def _mark_replayed(tables: Snapshot, layer: str, days: list[date]) -> None:
    tables.marks[f"replay.{layer}"] = [
        str(day) for day in get_replayed_days(tables, layer) + days
    ]


def replay_days(
    warehouse: Warehouse,
    end_date: date = date.max,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[date]:
    """Backfill core and star for arrival dates through `end_date` and return the days loaded.

    Member versions and the costs and suppliers on facts match what nightly loads would have
    produced, regardless of `days_per_commit`. Each commit checkpoints its days, so an interrupted
    replay resumes from the first missing day.
    """
    tables = warehouse.snapshot()
    if tables.contents(CE_TRANSACTIONS).last_id != tables.marks.get(
        _LAST_TRANSACTION_MARK, 0
    ):
        raise ValueError(
            "Days can only be replayed into a warehouse that has had no other load."
        )
    published_days = get_replayed_days(tables)
    core_only_days = get_replayed_days(tables, CORE_LAYER)[len(published_days) :]

    date_filter = load_day() <= max([end_date, *core_only_days])
    if published_days:
        date_filter &= load_day() > published_days[-1]
    raw_df = union_all(tables.read(table) for table in RAW_TABLES).where(date_filter)
    days = sorted(row[0] for row in raw_df.select(load_day()).distinct().collect())
    if not days:
        return []

    # Stage once. With multiple commits, partition by day so each reads only its own files.
    staged_df = (
        compute_staged_sales(tables)
        .where(date_filter)
        .withColumn("load_day", load_day())
    )
    partition_col = "load_day" if len(days) > days_per_commit else None
    with materialized(staged_df, "replay", partition_col) as sales_df:
        if core_only_days:
            _replay_star(warehouse, sales_df, core_only_days)
        for start in range(len(core_only_days), len(days), days_per_commit):
            batch_days = days[start : start + days_per_commit]
            _replay_core(warehouse, sales_df, batch_days)
            _replay_star(warehouse, sales_df, batch_days)
    return days


def _filter_by_load_days(sales_df: DataFrame, days: list[date]) -> DataFrame:
    return sales_df.where(F.col("load_day").between(days[0], days[-1]))


def _replay_core(warehouse: Warehouse, sales_df: DataFrame, days: list[date]) -> None:
    sales_df = _filter_by_load_days(sales_df, days)
    transactions_df = to_core_transactions(sales_df, "load_day").withColumns(
        {
            "version_day": version_lookup_date(),
            "ta_insert_dt": F.col("load_day").cast(TIMESTAMP_TYPE),
        }
    )
    with layer_run(warehouse, CORE_LAYER, days[-1]) as run:
        load_members(run, sales_df, ENTITIES, member_changes_over_days)
        run.step("core.transaction", store_transactions, transactions_df, "version_day")
        _mark_replayed(run.tables, CORE_LAYER, days)
        run.tables.marks[_LAST_TRANSACTION_MARK] = run.tables.last_id(CE_TRANSACTIONS)


def _replay_star(warehouse: Warehouse, sales_df: DataFrame, days: list[date]) -> None:
    sales_df = _filter_by_load_days(sales_df, days)
    with layer_run(warehouse, STAR_LAYER, days[-1]) as run:
        branches_df = get_employee_version_branches(sales_df, run.tables.read)
        load_star(run, partial(daily_product_links, sales_df), branches_df)
        _mark_replayed(run.tables, STAR_LAYER, days)
