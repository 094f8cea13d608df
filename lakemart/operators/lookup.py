"""Lookup joins that neither drop nor duplicate rows.

No broadcast hints are used. Spark broadcasts a side whose measured size is below its threshold
and shuffles otherwise, in which case adaptive query execution (AQE) splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(
    df: DataFrame,
    lookup_df: DataFrame,
    key_columns: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join on `key_columns` with null-safe equality, keeping the key columns from `df`.

    The key is compared as a single struct, which also forces a separate shuffle for the join even
    if `lookup_df` was just grouped by it. AQE cannot split a skewed partition in a join that
    shares its shuffle with an aggregation. The key hash comes first because it sorts faster.
    """
    key_hash = F.xxhash64(*key_columns)
    key_struct = F.struct(*key_columns)
    value_columns = [name for name in lookup_df.columns if name not in key_columns]
    keyed_lookup_df = lookup_df.select(
        key_hash.alias("_hash"), key_struct.alias("_key"), *value_columns
    )
    keys_match = (key_hash == F.col("_hash")) & (key_struct == F.col("_key"))
    return df.join(keyed_lookup_df, [keys_match, *conditions], how).drop(
        "_hash", "_key"
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Left join `lookup_df`, which must have one row per key. Unmatched rows get nulls."""
    return join_null_safe(df, lookup_df, key_columns, "left")


def resolve_versions_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    id_column: str,
) -> DataFrame:
    """Return the effective version id for each key and date in `df`, using the latest on overlap.

    The result is a point-in-time lookup table for `join_lookup` on key and date. Each distinct
    pair is resolved once, so the range condition processes a hot key only once per date and
    overlapping versions cannot cause join fan-out.
    """
    return _find_effective_versions(
        df.select(*key_columns, date_column).distinct(),
        versions_df,
        key_columns,
        date_column,
        id_column,
    )


def _find_effective_versions(
    key_dates_df: DataFrame,
    versions_df: DataFrame,
    key_columns: Sequence[str],
    date_column: str,
    id_column: str,
) -> DataFrame:
    return (
        key_dates_df.join(
            versions_df.select(*key_columns, id_column, "start_dt", "end_dt"),
            list(key_columns),
        )
        .where(f"start_dt <= {date_column} AND {date_column} < end_dt")
        .groupBy(*key_dates_df.columns)
        .agg(F.max_by(id_column, "start_dt").alias(id_column))
    )


def build_validity_intervals(
    versions_df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Split each key's history into non-overlapping date intervals with their effective version.

    The effective version can change only where a version starts or ends, so there are at most
    two intervals per version, regardless of how many rows are joined to them.
    """
    boundaries_df = versions_df.select(
        *key_columns, F.explode(F.array("start_dt", "end_dt")).alias("_from")
    )
    next_boundary = F.lead("_from").over(
        Window.partitionBy(*key_columns).orderBy("_from")
    )
    intervals_df = boundaries_df.withColumn("_until", next_boundary).where(
        "_from < _until"
    )
    return _find_effective_versions(
        intervals_df, versions_df, key_columns, "_from", id_column
    )


def join_point_in_time(
    df: DataFrame, intervals_df: DataFrame, key_columns: Sequence[str], date_column: str
) -> DataFrame:
    """Add the version id from `build_validity_intervals` for each row's key and date, or null."""
    in_interval = F.expr(f"_from <= {date_column} AND {date_column} < _until")
    return join_null_safe(df, intervals_df, key_columns, "left", in_interval).drop(
        "_from", "_until"
    )
