"""Load the star schema: the date dimension, then the other dimensions, then the facts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.layers.calendar import get_missing_dates
from lakemart.layers.star import (
    get_dimension_changes,
    build_facts,
    get_junk_changes,
    product_links,
    get_date_bounds_by_flags,
    mask_salaries,
)
from lakemart.model.entities import EMPLOYEE, ENTITIES, PRODUCT, SALE_ENTITIES, Entity
from lakemart.model.tables import (
    CE_STORE_BRANCHES,
    CE_TRANSACTIONS,
    DIM_DATES,
    DM_EMPLOYEES,
    DM_JUNK,
    EMPLOYEES_PUBLIC,
    FCT_TRANSACTIONS,
    JUNK_ATTRIBUTES,
    Table,
)
from lakemart.operators.rows import exclude_existing_keys
from lakemart.plans.layer_run import LayerRun
from lakemart.plans.narrowing import read_candidate_members
from lakemart.sources.run_log import RowCounts
from lakemart.sources.scratch import materialized

# Builds the cost and supplier lookup for new facts. Called after the dimensions are published.
ProductLinks = Callable[[Callable[[Table], DataFrame]], DataFrame]

# A hash table with this many member ids is about the size of the largest Bloom filter.
MAX_BROADCAST_MEMBERS = 4_000_000

# Watermark key: every core transaction up to the stored id has a fact row.
_PUBLISHED_WATERMARK = "star.published_up_to"


def load_star(
    run: LayerRun,
    get_product_links: ProductLinks = product_links,
    branches_df: DataFrame | None = None,
) -> None:
    """Sync the star schema with the core tables. Existing facts are never modified.

    Core transactions are append-only with increasing ids, so only those above the watermark are
    processed, and Parquet statistics let Spark skip all other files. A backfill passes
    `get_product_links` and `branches_df` to supply historical product links and employee branches.
    """
    pending_df = run.tables.read(CE_TRANSACTIONS)
    store_facts = append_facts
    if watermark := run.tables.marks.get(_PUBLISHED_WATERMARK):
        pending_df = pending_df.where(F.col("transaction_id") > watermark)
        if run.tables.last_id(FCT_TRANSACTIONS) <= watermark:
            # No pending transaction can have a fact yet, so skip even listing the fact files.
            store_facts = _write_facts

    dimension_steps = {
        f"star.{e.name}": partial(publish_members, run, e, None, branches_df)
        for e in ENTITIES
    }
    with run.shared(
        "star.outline", get_date_bounds_by_flags(pending_df)
    ) as date_bounds_df:
        run.step("star.dates", extend_calendar, date_bounds_df)
        run.steps(
            {**dimension_steps, "star.junk": partial(extend_junk, run, date_bounds_df)}
        )
    run.steps(
        {
            "star.employees_public": partial(_mask_employees, run),
            "star.facts": partial(store_facts, run, pending_df, get_product_links),
        }
    )
    run.tables.marks[_PUBLISHED_WATERMARK] = run.tables.last_id(CE_TRANSACTIONS)


def extend_calendar(run: LayerRun, transactions: DataFrame) -> RowCounts:
    """Extend the date dimension to cover these transactions."""
    return run.store(
        DIM_DATES, get_missing_dates(run.tables.read(DIM_DATES), transactions)
    )


def extend_junk(run: LayerRun, transactions: DataFrame) -> RowCounts:
    """Insert new flag combinations from these transactions into the junk dimension."""
    changes_df = get_junk_changes(run.tables.read(DM_JUNK), transactions)
    return run.merge(DM_JUNK, changes_df, list(JUNK_ATTRIBUTES))


def publish_members(
    run: LayerRun,
    entity: Entity,
    core_df: DataFrame | None = None,
    branches_df: DataFrame | None = None,
) -> RowCounts:
    """Sync an entity's dimension with `core_df`, which defaults to its stored core table.

    When using the stored table, only files written since the last run are compared.
    """
    if core_df is None:
        core_df = run.take_changed_rows(entity.core)
    if entity is EMPLOYEE and branches_df is None:
        branches_df = run.tables.read(CE_STORE_BRANCHES)
    core_ids_df = core_df.select(F.col(entity.id).alias(entity.src_id))
    dimension_df = read_candidate_members(
        run.tables, entity.dimension, core_ids_df, [entity.src_id]
    )
    changes_df = get_dimension_changes(entity, dimension_df, core_df, branches_df)
    return run.merge(entity.dimension, changes_df, [entity.src_id])


def _mask_employees(run: LayerRun) -> RowCounts:
    if not run.written[DM_EMPLOYEES].folders and not run.tables.is_empty(
        EMPLOYEES_PUBLIC
    ):
        return RowCounts()
    masked_df = mask_salaries(run.tables.read(DM_EMPLOYEES))
    return run.tables.replace(EMPLOYEES_PUBLIC, masked_df).counts


def append_facts(
    run: LayerRun,
    transactions: DataFrame,
    get_product_links: ProductLinks = product_links,
) -> RowCounts:
    """Append facts, partitioned by month, for core transactions not yet in the fact table."""
    if not run.tables.is_empty(FCT_TRANSACTIONS):
        published_ids_df = run.tables.read(FCT_TRANSACTIONS).selectExpr(
            "transaction_src_id AS transaction_id"
        )
        transactions = exclude_existing_keys(
            transactions, published_ids_df, ["transaction_id"]
        )
    return _write_facts(run, transactions, get_product_links)


def _broadcast_if_small(members_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most `MAX_BROADCAST_MEMBERS`.

    Facts use only a few numeric columns per member, so the row count bounds the broadcast size.
    """
    return (
        F.broadcast(members_df)
        if members_df.count() <= MAX_BROADCAST_MEMBERS
        else members_df
    )


def _write_facts(
    run: LayerRun, transactions: DataFrame, get_product_links: ProductLinks
) -> RowCounts:
    read = run.tables.read
    dimension_dfs = {
        e: _broadcast_if_small(read(e.dimension))
        for e in SALE_ENTITIES
        if e is not PRODUCT
    }
    # Materialize first: Spark can only estimate a join's output size and would shuffle all sales.
    with materialized(get_product_links(read), "product-links") as products_df:
        facts_df = build_facts(
            transactions, _broadcast_if_small(products_df), read(DM_JUNK), dimension_dfs
        )
        return run.tables.append(FCT_TRANSACTIONS, run.stamp(facts_df)).counts
