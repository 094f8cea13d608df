"""Backfill transformations that compute the result of many nightly loads in one pass.

`sales` holds staged rows with their `load_day`. Loading a thousand days sequentially would rewrite
every member table a thousand times, so each day's state is derived directly from the sales.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.layers.core import (
    to_core_members,
    lookup_member_ids,
    select_member_states,
    merge_members,
)
from lakemart.layers.star import build_dimension_lookup
from lakemart.model.conventions import MAX_DATE
from lakemart.model.entities import (
    BRANCH,
    EMPLOYEE,
    PRODUCT,
    SUPPLIER,
    Entity,
    ChangeStrategy,
)
from lakemart.model.tables import Table
from lakemart.operators.history import build_scd2_history
from lakemart.operators.merge import build_upsert_changes
from lakemart.operators.rows import first_per_key, deduplicate_keep_last


def _get_daily_states(sales: DataFrame, entity: Entity) -> DataFrame:
    states = select_member_states(sales, entity, "load_day")
    return deduplicate_keep_last(states, [*entity.natural_key, "load_day"], "src_id")


def member_changes_over_days(
    sales: DataFrame,
    entity: Entity,
    stored: DataFrame,
    last_load_date: date,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return the net changes from applying `member_changes` to each load day in order.

    Stored versions must be consistent and predate these load days, as they do after an earlier
    backfill. They are treated as the initial states of each member's history.
    """
    key = entity.natural_key
    if not entity.versioned:
        load_order = (F.asc if entity.on_change is ChangeStrategy.IGNORE else F.desc)(
            "load_day"
        )
        deduplicated = first_per_key(_get_daily_states(sales, entity), key, load_order)
        return merge_members(
            to_core_members(deduplicated, entity, parents),
            entity,
            stored,
            last_load_date,
        )

    value_columns = (*entity.core_attributes, entity.row_hash)
    stored_states = stored.selectExpr(*key, *value_columns, "start_dt AS load_day")
    states = stored_states.unionByName(
        to_core_members(_get_daily_states(sales, entity), entity, parents)
    )
    versions = build_scd2_history(states, key, "load_day", entity.row_hash)
    return build_upsert_changes(
        stored, versions, entity.row_key, [*value_columns, "end_dt", "is_active"]
    )


def version_lookup_date() -> Column:
    """Return the as-of date for version lookups: the sale date, capped at the load day.

    The cap excludes versions that did not exist yet when the sale was loaded.
    """
    sale_date = F.col("transaction_dt")
    return F.when(sale_date < F.lit(MAX_DATE), F.least(sale_date, "load_day"))


def daily_product_links(
    sales: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Build `star.product_links` per `load_day`, with the cost and supplier after that load."""
    core_tables = {entity: read_table(entity.core) for entity in (PRODUCT, SUPPLIER)}
    lookup = lookup_member_ids(_get_daily_states(sales, PRODUCT), core_tables)
    for entity in core_tables:
        lookup = lookup.join(
            build_dimension_lookup(entity, read_table(entity.dimension)),
            entity.id,
            "left",
        )
    return lookup.select(
        "product_id",
        "load_day",
        "product_surr_id",
        "supplier_surr_id",
        "product_unit_cost",
    )


def get_employee_version_branches(
    sales: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return each backfilled employee version's branch as of the load that created the version.

    The sale that created the version references the branch, so a branch state exists for that day.
    """
    key = list(EMPLOYEE.natural_key)
    first_seen = F.min("load_day").alias("first_day")
    first_load_days = (
        select_member_states(sales, EMPLOYEE, "load_day").groupBy(key).agg(first_seen)
    )
    version_load_day = F.greatest("start_dt", "first_day").alias("load_day")
    versions = read_table(EMPLOYEE.core).join(first_load_days, key, "left")
    versions = versions.select(EMPLOYEE.id, BRANCH.id, version_load_day)
    branch_states = to_core_members(_get_daily_states(sales, BRANCH), BRANCH, None)
    branches = lookup_member_ids(branch_states, {BRANCH: read_table(BRANCH.core)})
    return versions.join(branches, [BRANCH.id, "load_day"], "left")
