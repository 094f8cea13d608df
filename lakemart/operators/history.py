"""Set-based operations for type 2 slowly changing dimensions (SCD2).

A version is valid from `start_dt` (inclusive) to `end_dt` (exclusive). As in `merge`, only
changed rows are returned, each with its `action`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.model.conventions import (
    ACTION_COLUMN,
    MIN_DATE,
    CLOSED,
    MAX_DATE,
    INSERTED,
    OVERWRITTEN,
)

NEW = "new"
CHANGED = "changed"


def detect_changes(
    versions_df: DataFrame,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    hash_column: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return incoming rows that need a new version, with a `change_type` of "new" or "changed".

    A key has changed if any of its active versions has a different hash; keys with only closed
    versions are skipped. Versions are aggregated to one row per key before the join, and any
    `extra_aggs` over them are included in the result.
    """
    active_hash = F.when(F.col("is_active"), F.col(hash_column))
    existing_keys_df = versions_df.groupBy(*key_columns).agg(
        F.lit(True).alias("_known"),
        F.min(active_hash).alias("_lowest"),
        F.max(active_hash).alias("_highest"),
        *extra_aggs,
    )
    is_changed = (F.col("_lowest") != F.col(hash_column)) | (
        F.col("_highest") != F.col(hash_column)
    )
    return (
        incoming_df.join(existing_keys_df, list(key_columns), "left")
        .withColumn(
            "change_type",
            F.when(F.col("_known").isNull(), NEW).when(is_changed, CHANGED),
        )
        .where("change_type IS NOT NULL")
        .drop("_known", "_lowest", "_highest")
    )


def build_scd2_changes(
    versions_df: DataFrame,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    hash_column: str,
    id_column: str,
    load_date: date,
) -> DataFrame:
    """Build the SCD2 changes that close outdated versions on `load_date` and open new ones.

    A key's first version starts at `MIN_DATE`. A version that already starts on `load_date`
    is overwritten and keeps its id, so a key never gets two versions on the same day and
    never loses its active version.
    """
    existing_id = F.col(id_column)
    effective_date = F.lit(load_date)
    changes_df = detect_changes(
        versions_df,
        incoming_df,
        key_columns,
        hash_column,
        F.max(F.when(F.col("start_dt") == effective_date, existing_id)).alias(
            id_column
        ),
        F.min(F.when(F.col("is_active"), existing_id)).alias("_first_active"),
    )
    available_columns = changes_df.columns
    new_version_fields = {
        **{
            name: F.col(name) if name in available_columns else F.lit(None)
            for name in versions_df.columns
        },
        "start_dt": F.when(F.col("change_type") == NEW, F.lit(MIN_DATE)).otherwise(
            effective_date
        ),
        "end_dt": F.lit(MAX_DATE),
        "is_active": F.lit(True),
        ACTION_COLUMN: F.when(existing_id.isNull(), INSERTED).otherwise(OVERWRITTEN),
    }
    new_version = F.struct(
        *(value.alias(name) for name, value in new_version_fields.items())
    )
    active_version = F.col("_active")
    closed_version = (
        active_version.withField("end_dt", effective_date)
        .withField("is_active", F.lit(False))
        .withField(ACTION_COLUMN, F.lit(CLOSED))
    )
    # Emit new and closed versions from a single join so the incoming rows are computed only once.
    change_rows = F.array(
        F.when(
            active_version[id_column].eqNullSafe(F.col("_first_active")), new_version
        ),
        F.when(
            active_version.isNotNull()
            & ~active_version[id_column].eqNullSafe(existing_id),
            closed_version,
        ),
    )
    active_versions_df = versions_df.where("is_active").select(
        *key_columns, F.struct("*").alias("_active")
    )
    return (
        changes_df.join(active_versions_df, list(key_columns), "left")
        .select(F.inline(change_rows))
        .where(f"{ACTION_COLUMN} IS NOT NULL")
    )


def build_scd2_sync_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key_column: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build the changes needed to sync a copy of an SCD2 table with its source.

    Versions are matched on `key_column`, and missing ones are inserted. A version closed in the
    source updates only `end_dt` and `is_active`. A version overwritten in the source, detected
    by changed `attributes` or reactivation, is also overwritten in the target.
    """
    existing_df = target_df.select(key_column, F.struct("*").alias("_held"))
    existing_attributes_sql = ", ".join(f"_held.{name}" for name in attributes)
    action = F.expr(f"""
        CASE
            WHEN _held IS NULL THEN '{INSERTED}'
            WHEN struct({existing_attributes_sql}) != struct({", ".join(attributes)})
                OR (is_active AND NOT _held.is_active) THEN '{OVERWRITTEN}'
            WHEN _held.is_active AND NOT is_active THEN '{CLOSED}'
        END""")

    def build_select_expr(name: str) -> str:
        if name not in source_df.columns:
            return f"_held.{name}"
        if name in (key_column, "end_dt", "is_active"):
            return name
        return f"IF({ACTION_COLUMN} = '{CLOSED}', _held.{name}, {name}) AS {name}"

    return (
        source_df.join(existing_df, key_column, "left")
        .withColumn(ACTION_COLUMN, action)
        .where(f"{ACTION_COLUMN} IS NOT NULL")
        .selectExpr(*map(build_select_expr, target_df.columns), ACTION_COLUMN)
    )


def build_scd2_history(
    snapshots_df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    hash_column: str,
) -> DataFrame:
    """Build the full SCD2 history from snapshots with one row per key and date.

    A row starts a new version if its hash differs from the previous snapshot's. Each key's window
    is bounded by the number of dates, regardless of the underlying source row count.
    """
    date_window = Window.partitionBy(*key_columns).orderBy(date_column)
    is_first = F.col("_previous").isNull()
    next_start = F.lead(date_column).over(date_window)
    return (
        snapshots_df.withColumn("_previous", F.lag(hash_column).over(date_window))
        .where(is_first | (F.col("_previous") != F.col(hash_column)))
        .withColumns(
            {
                "start_dt": F.when(is_first, F.lit(MIN_DATE)).otherwise(
                    F.col(date_column)
                ),
                "end_dt": F.coalesce(next_start, F.lit(MAX_DATE)),
                "is_active": next_start.isNull(),
            }
        )
        .drop("_previous")
    )


def with_previous_version(
    versions_df: DataFrame, key_columns: Sequence[str], id_column: str, *columns: str
) -> DataFrame:
    """Add the prior version's `columns` as a `previous` struct, dropping each key's first version.

    Loads create at most one version per key and day, so the number of dates bounds each window.
    """
    version_window = Window.partitionBy(*key_columns).orderBy("start_dt", id_column)
    previous = F.lag(F.struct(*columns)).over(version_window)
    return versions_df.withColumn("previous", previous).where("previous IS NOT NULL")


def differs_from_previous(*columns: str) -> Column:
    """Check whether any column differs from its value in `previous` (null-safe)."""
    return F.struct(*columns) != F.struct(*(f"previous.{name}" for name in columns))
