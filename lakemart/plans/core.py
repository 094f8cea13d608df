"""Load the core layer: members first, then the transactions that reference them."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from lakemart.layers.core import (
    to_core_transactions,
    get_latest_member_sales,
    lookup_member_ids,
    member_changes,
    select_member_states,
)
from lakemart.layers.staging import union_feeds
from lakemart.model.entities import CUSTOMER, ENTITIES, SALE_ENTITIES, SALE_KEY, Entity
from lakemart.model.feeds import FEEDS, Feed
from lakemart.model.tables import CE_TRANSACTIONS
from lakemart.operators.rows import exclude_existing_keys
from lakemart.plans.layer_run import LayerRun
from lakemart.plans.narrowing import read_candidate_members
from lakemart.session import run_concurrently
from lakemart.sources.run_log import RowCounts
from lakemart.sources.scratch import materialized

# These entities have low cardinality within a batch, whereas customers may be unique per sale.
_RECURRING_ENTITIES = tuple(entity for entity in ENTITIES if entity is not CUSTOMER)


def load_core(run: LayerRun, sales: DataFrame | None = None) -> None:
    """Load staged sales into all seven core tables, defaulting to unprocessed staging rows."""
    if sales is None:
        sales = union_feeds({feed: _get_sales_to_load(run, feed) for feed in FEEDS})
    load_customers = partial(load_members, run, sales, [CUSTOMER])
    run_concurrently(
        run.tables.spark, [partial(_load_recurring_members, run, sales), load_customers]
    )
    run.step("core.transaction", store_transactions, to_core_transactions(sales))


def _get_sales_to_load(run: LayerRun, feed: Feed) -> DataFrame:
    new_df = run.take_new_rows(feed.staged)
    return run.tables.read(feed.staged) if new_df is None else new_df


def _load_recurring_members(run: LayerRun, sales: DataFrame) -> None:
    with run.shared(
        "core.last_sales", get_latest_member_sales(sales, _RECURRING_ENTITIES)
    ) as latest_df:
        load_members(run, latest_df, _RECURRING_ENTITIES)


def load_members(
    run: LayerRun,
    sales: DataFrame,
    entities: Sequence[Entity],
    get_changes: Callable[..., DataFrame] = member_changes,
) -> None:
    """Upsert each entity's members from the sales as soon as its parent has been merged."""

    def merge_entity(run: LayerRun, entity: Entity) -> RowCounts:
        parents_df = run.tables.read(entity.parent.core) if entity.parent else None
        incoming_df = select_member_states(sales, entity)
        existing_df = read_candidate_members(
            run.tables, entity.core, incoming_df, entity.natural_key
        )
        changes_df = get_changes(sales, entity, existing_df, run.load_date, parents_df)
        return run.merge(entity.core, changes_df, entity.row_key)

    def load_hierarchy(entity: Entity) -> None:
        run.step(f"core.{entity.name}", merge_entity, entity)
        for child in entities:
            if child.parent is entity:
                load_hierarchy(child)

    roots = [entity for entity in entities if entity.parent not in entities]
    run_concurrently(
        run.tables.spark, [partial(load_hierarchy, entity) for entity in roots]
    )


def store_transactions(
    run: LayerRun, transactions: DataFrame, day: str = "transaction_dt"
) -> RowCounts:
    """Append new transactions to core, resolving member versions as of the `day` column."""
    with ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df, "new-sales"))

        new_df = transactions
        if not run.tables.is_empty(CE_TRANSACTIONS):
            # The new sales may be read several times; materialize them to scan the history once.
            new_df = persist(
                exclude_existing_keys(
                    transactions, run.tables.read(CE_TRANSACTIONS), SALE_KEY, persist
                )
            )
        member_dfs = {
            e: read_candidate_members(run.tables, e.core, new_df, e.natural_key)
            for e in SALE_ENTITIES
        }
        resolved_df = lookup_member_ids(new_df, member_dfs, day, persist)
        # Assigning ids in date order sorts the files by date, so date range queries skip most files.
        return run.merge(CE_TRANSACTIONS, resolved_df, ["transaction_dt", *SALE_KEY])
