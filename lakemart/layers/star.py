"""Transform core tables into the star schema: member dimensions, the junk dimension and facts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key, month_key
from lakemart.functions.measures import gross_profit, profit_margin
from lakemart.layers.calendar import DATE_ROLES
from lakemart.model.conventions import (
    CORE_LAYER,
    MARGIN_TYPE,
    MONEY,
    UNKNOWN_ID,
    UNKNOWN_TEXT,
)
from lakemart.model.entities import EMPLOYEE, ENTITIES, PRODUCT, SUPPLIER, Entity
from lakemart.model.tables import FLAGS, JUNK_ATTRIBUTES, Table
from lakemart.operators.history import build_scd2_sync_changes
from lakemart.operators.lookup import join_lookup
from lakemart.operators.merge import build_insert_changes, build_upsert_changes

_JUNK_COLUMN_MAP = {f"transaction_{flag}": f"junk_{flag}" for flag in FLAGS}
_EMPLOYEE_BRANCH_COLUMN_MAP = {
    "store_branch_id": "employee_store_branch_src_id",
    "store_branch_state": "employee_store_branch_state",
    "store_branch_city": "employee_store_branch_city",
}


def with_branch(employees: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the branch state and city to each employee version, defaulting to the unknown branch.

    If `branches` has an `employee_id` column, it is used as the join key instead of the branch id.
    """
    location_columns = ["store_branch_state", "store_branch_city"]
    join_key = EMPLOYEE.id if EMPLOYEE.id in branches.columns else "store_branch_id"
    lookup = branches.selectExpr(
        f"{join_key} AS _for", "store_branch_id AS _found", *location_columns
    )
    return (
        employees.join(lookup, F.col(join_key) == F.col("_for"), "left")
        .withColumn("store_branch_id", F.coalesce("_found", F.lit(UNKNOWN_ID)))
        .fillna(UNKNOWN_TEXT, location_columns)
        .drop("_for", "_found")
    )


def mask_salaries(employees: DataFrame) -> DataFrame:
    """Return active core or dimension employee versions with salaries nulled out for analysts."""
    return employees.where("is_active").withColumn(
        "employee_salary", F.lit(None).cast(MONEY)
    )


def get_dimension_changes(
    entity: Entity,
    dimension: DataFrame,
    core: DataFrame,
    branches: DataFrame | None = None,
) -> DataFrame:
    """Return the changes needed to sync an entity's dimension with its core table.

    Employees require the core `branches`. Each version retains its branch's state and city
    as of the time the version was published.
    """
    members = core.where(F.col(entity.id) != UNKNOWN_ID).drop("ta_insert_dt")
    key_columns = {
        f"{entity.name}_nk": F.col(entity.src_id),
        entity.src_id: F.col(entity.id),
    }
    incoming = members.withColumns(key_columns)
    attributes = entity.attributes
    if entity is EMPLOYEE:
        incoming = with_branch(incoming, branches).withColumnsRenamed(
            _EMPLOYEE_BRANCH_COLUMN_MAP
        )
        attributes = (*attributes, _EMPLOYEE_BRANCH_COLUMN_MAP["store_branch_id"])

    if entity.versioned:
        changes = build_scd2_sync_changes(
            dimension, incoming, entity.src_id, attributes
        )
    else:
        changes = build_upsert_changes(dimension, incoming, [entity.src_id], attributes)
    return changes.withColumns(
        {
            "source_system": F.lit(CORE_LAYER),
            "source_entity": F.lit(entity.core.name.upper()),
        }
    )


def get_date_bounds_by_flags(transactions: DataFrame) -> DataFrame:
    """Reduce transactions to a small summary that yields the same date and junk dimensions.

    Returns two rows per flag combination: its earliest and latest date across all date columns.
    """
    date_columns = DATE_ROLES.values()
    return (
        transactions.groupBy(*_JUNK_COLUMN_MAP)
        .agg(
            F.min(F.least(*date_columns)).alias("first"),
            F.max(F.greatest(*date_columns)).alias("last"),
        )
        .unpivot(list(_JUNK_COLUMN_MAP), ["first", "last"], "end", "day")
        .select(*_JUNK_COLUMN_MAP, *(F.col("day").alias(name) for name in date_columns))
    )


def get_junk_changes(junk_dimension: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the flag combinations missing from the junk dimension, using null-safe comparison.

    The combination in which every flag is "n. a." is reserved for the unknown member.
    """
    combinations = (
        transactions.select(*_JUNK_COLUMN_MAP)
        .withColumnsRenamed(_JUNK_COLUMN_MAP)
        .distinct()
    )
    is_known = " OR ".join(
        f"{flag} IS DISTINCT FROM '{UNKNOWN_TEXT}'" for flag in JUNK_ATTRIBUTES
    )
    return build_insert_changes(
        junk_dimension, combinations.where(is_known), list(JUNK_ATTRIBUTES)
    )


def build_dimension_lookup(
    entity: Entity, dimension: DataFrame, *columns: str
) -> DataFrame:
    """Build a lookup from core id to surrogate key and `columns`, excluding the unknown member."""
    members = dimension.where(F.col(entity.surr_id) != UNKNOWN_ID)
    return members.select(
        F.col(entity.src_id).alias(entity.id), entity.surr_id, *columns
    )


def product_links(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Build a lookup from core product id to unit cost and product and supplier surrogate keys."""
    return (
        build_dimension_lookup(
            PRODUCT, read_table(PRODUCT.dimension), "product_unit_cost"
        )
        .join(
            read_table(PRODUCT.core).select("product_id", "supplier_id"),
            "product_id",
            "left",
        )
        .join(
            build_dimension_lookup(SUPPLIER, read_table(SUPPLIER.dimension)),
            "supplier_id",
            "left",
        )
        .drop("supplier_id")
    )


def profit_measures() -> dict[str, Column]:
    """Return the fact's profit and margin columns; each is null on a missing cost or overflow."""
    amount = F.col("transaction_sale_amount")
    profit = gross_profit(
        amount, F.col("transaction_quantity_sold"), F.col("product_unit_cost")
    )
    return {
        "transaction_gross_profit": profit.try_cast(MONEY),
        "transaction_profit_margin": profit_margin(profit, amount).try_cast(
            MARGIN_TYPE
        ),
    }


def build_facts(
    transactions: DataFrame,
    products: DataFrame,
    junk_dimension: DataFrame,
    dimensions: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Build one fact per core transaction, mapping unresolved foreign keys to the unknown member.

    `products` comes from `product_links`; if it has a `load_day` column, that is part of the join
    key. `dimensions` holds the remaining member dimensions. All joins are unhinted joins against
    stored tables, so Spark broadcasts small tables and otherwise shuffles, splitting the skewed
    partitions caused by the guest customer and the unknown members.
    """
    sales = transactions.withColumn("load_day", F.to_date("ta_insert_dt")).drop(
        "ta_insert_dt"
    )
    junk_lookup = junk_dimension.select("junk_surr_id", *JUNK_ATTRIBUTES)
    facts = join_lookup(
        sales.withColumnsRenamed(_JUNK_COLUMN_MAP), junk_lookup, list(JUNK_ATTRIBUTES)
    )
    product_key = [
        name for name in products.columns if name in ("product_id", "load_day")
    ]
    facts = facts.join(products, product_key, "left")
    for entity, dimension in dimensions.items():
        facts = facts.join(build_dimension_lookup(entity, dimension), entity.id, "left")

    foreign_keys = ["junk_surr_id", *(entity.surr_id for entity in ENTITIES)]
    return facts.fillna(UNKNOWN_ID, foreign_keys).withColumns(
        {
            "transaction_src_id": F.col("transaction_id"),
            "event_month": month_key("transaction_dt"),
            # The date dimension covers all transaction dates, so date keys need no lookup.
            **{role: date_key(date_column) for role, date_column in DATE_ROLES.items()},
            **profit_measures(),
        }
    )
