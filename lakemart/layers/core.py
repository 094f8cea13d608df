"""Transform staged sales into core entities: versioned or unversioned members, and transactions.

`sales` is always the union of the staged rows from both feeds.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.model.conventions import FEED_KEY, UNKNOWN_ID, UNKNOWN_TEXT
from lakemart.model.entities import SALE_ENTITIES, Entity, ChangeStrategy
from lakemart.operators.history import build_scd2_changes
from lakemart.operators.lookup import (
    join_lookup,
    join_point_in_time,
    build_validity_intervals,
)
from lakemart.operators.merge import build_insert_changes, build_upsert_changes
from lakemart.operators.rows import deduplicate_keep_last, split_by_bloom_filter


def select_member_states(
    sales: DataFrame, entity: Entity, *extra_columns: str
) -> DataFrame:
    """Select the member's natural key, attributes, `src_id` and `extra_columns` from each sale."""
    columns = [
        f"{entity.id} AS {entity.src_id}",
        *FEED_KEY,
        "src_id",
        *entity.attributes,
    ]
    if entity.parent:
        columns.append(f"{entity.parent.id} AS {entity.parent.src_id}")
    if entity.versioned:
        columns.append(entity.row_hash)
    return sales.where(f"{entity.id} IS NOT NULL").selectExpr(*columns, *extra_columns)


def get_latest_members(sales: DataFrame, entity: Entity) -> DataFrame:
    """Return each member's state from its most recently ingested sale."""
    return deduplicate_keep_last(
        select_member_states(sales, entity), entity.natural_key, "src_id"
    )


def get_latest_member_sales(sales: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Prefilter sales to a superset of the rows `get_latest_members` needs for these entities.

    All entities share one scan of the id columns and one scan of the attribute columns.
    """
    row_key = ["src_id", *FEED_KEY]
    latest_keys = (
        sales.unpivot(row_key, [entity.id for entity in entities], "entity", "member")
        .where("member IS NOT NULL")
        .groupBy("entity", "member", *FEED_KEY)
        .agg(F.max("src_id").alias("src_id"))
    )
    member_columns = [
        name for entity in entities for name in (entity.id, *entity.core_attributes)
    ]
    hash_columns = [entity.row_hash for entity in entities if entity.versioned]
    candidates, _ = split_by_bloom_filter(sales, latest_keys, row_key)
    return candidates.select(*row_key, *dict.fromkeys(member_columns), *hash_columns)


def lookup_member_ids(
    df: DataFrame,
    core_tables: Mapping[Entity, DataFrame],
    date_column: str = "transaction_dt",
    materialize: Callable[[DataFrame], DataFrame] = lambda intervals: intervals,
) -> DataFrame:
    """Look up each entity's core id by natural key, defaulting to the unknown member.

    Versioned entities use a point-in-time join on `date_column`, so a late-arriving sale still
    matches the version valid on its date. `materialize` can persist the validity intervals
    first, so that Spark plans the join using their actual size.
    """
    joined = df
    for entity, members in core_tables.items():
        key = entity.natural_key
        if entity.versioned:
            joined = join_point_in_time(
                joined,
                materialize(build_validity_intervals(members, key, entity.id)),
                key,
                date_column,
            )
        else:
            member_ids = members.groupBy(*key).agg(F.min(entity.id).alias(entity.id))
            joined = join_lookup(joined, member_ids, key)
    return joined.fillna(UNKNOWN_ID, [entity.id for entity in core_tables])


def to_core_members(
    states: DataFrame, entity: Entity, parents: DataFrame | None
) -> DataFrame:
    """Convert member states to core rows by filling defaults and looking up the parent id.

    `parents` is the up-to-date core table of the entity's parent, if it has one.
    """
    members = states.fillna(UNKNOWN_TEXT, entity.filled).drop("src_id")
    if not entity.parent:
        return members
    return lookup_member_ids(members, {entity.parent: parents}).drop(
        entity.parent.src_id
    )


def member_changes(
    sales: DataFrame,
    entity: Entity,
    stored: DataFrame,
    load_date: date,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to insert or update in the entity's core table for these sales."""
    incoming = to_core_members(get_latest_members(sales, entity), entity, parents)
    return merge_members(incoming, entity, stored, load_date)


def merge_members(
    incoming: DataFrame, entity: Entity, stored: DataFrame, load_date: date
) -> DataFrame:
    """Build SCD2, upsert or insert-only changes according to the entity's change strategy.

    `incoming` must have one row per member.
    """
    key = entity.natural_key
    if entity.on_change is ChangeStrategy.VERSION:
        return build_scd2_changes(
            stored, incoming, key, entity.row_hash, entity.id, load_date
        )
    if entity.on_change is ChangeStrategy.OVERWRITE:
        return build_upsert_changes(stored, incoming, key, entity.core_attributes)
    return build_insert_changes(stored, incoming, key)


def to_core_transactions(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the transaction columns under their core names, plus the members' natural keys."""
    return sales.selectExpr(
        "transaction_id AS transaction_src_id",
        *FEED_KEY,
        *(f"{entity.id} AS {entity.src_id}" for entity in SALE_ENTITIES),
        "transaction_dt",
        "transaction_payment_method",
        "transaction_quantity_sold",
        "transaction_discount_pct",
        "transaction_sale_amount",
        "transaction_currency_paid",
        "transaction_sales_channel",
        "shipment_status AS transaction_shipment_status",
        "shipped_dt AS transaction_shipped_dt",
        "delivery_dt AS transaction_delivery_dt",
        *extra_columns,
    )
