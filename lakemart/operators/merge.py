"""Merge operations for tables with one row per key.

A merge returns only the changes: the rows to insert or update, with an `action` column.
Updated rows keep their existing id; inserted rows have no id yet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.model.conventions import ACTION_COLUMN, INSERTED, KEPT, UPDATED
from lakemart.operators.lookup import join_null_safe


def build_insert_changes(
    target_df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in the target, using a null-safe anti join."""
    new_df = join_null_safe(
        incoming_df, target_df.select(*key_columns), key_columns, "left_anti"
    )
    return new_df.withColumn(ACTION_COLUMN, F.lit(INSERTED))


def build_upsert_changes(
    target_df: DataFrame,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return incoming rows that are new or changed, using null-safe attribute comparison.

    Target columns that are neither keys nor attributes, such as the id, are preserved.
    """
    preserved_columns = [
        name for name in target_df.columns if name not in (*key_columns, *attributes)
    ]
    existing_df = target_df.select(
        *key_columns, *preserved_columns, F.struct(*attributes).alias("_stored")
    )
    is_new = F.col("_stored").isNull()
    return (
        incoming_df.select(*key_columns, *attributes)
        .join(existing_df, list(key_columns), "left")
        .where(is_new | (F.col("_stored") != F.struct(*attributes)))
        .withColumn(ACTION_COLUMN, F.when(is_new, INSERTED).otherwise(UPDATED))
        .drop("_stored")
    )


def with_merge_actions(
    merged_df: DataFrame, changes_df: DataFrame, id_column: str
) -> DataFrame:
    """Add the merge action to each row of a merged table, defaulting to `KEPT`."""
    actions_df = changes_df.select(id_column, ACTION_COLUMN)
    return merged_df.join(actions_df, id_column, "left").fillna(KEPT, [ACTION_COLUMN])
