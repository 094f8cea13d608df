"""Surrogate key generation without a central sequence or a global sort.

Numbering depends on row values, never on physical partitioning, so a task retried after
executor loss assigns the same numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8


def _get_bucket_count(df: DataFrame) -> int:
    return _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def assign_surrogate_keys(
    df: DataFrame, id_column: str, key_columns: Sequence[str], last_id: int
) -> DataFrame:
    """Assign a unique id above `last_id` to each row with a null or missing id, in one pass.

    Rows are hash-bucketed on `key_columns`, which must form a unique key. Bucket k of n assigns
    offsets k, k + n, k + 2n and so on. Bucket sizes vary slightly, which leaves small gaps.
    """
    if id_column not in df.columns:
        df = df.withColumn(id_column, F.lit(None).cast("bigint"))
    bucket_count = _get_bucket_count(df)
    bucket_window = Window.partitionBy("_lane").orderBy(
        F.asc_nulls_first(id_column), *key_columns
    )
    row_index = F.row_number().over(bucket_window).cast("bigint") - 1
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key_columns), F.lit(bucket_count)))
        .withColumn(
            id_column,
            F.coalesce(
                id_column, row_index * bucket_count + F.col("_lane") + (last_id + 1)
            ),
        )
        .drop("_lane")
    )


def add_bucketed_row_numbers(
    df: DataFrame, output_column: str, bucket: Column, *order: Column | str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by `bucket` and then by `order`.

    `bucket` must be non-null with a small, fixed range of values: the per-bucket counts are
    accumulated in a single task and broadcast. `df` is read twice.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    cumulative_window = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*order)
    )
    return (
        bucketed_df.withColumn(output_column, bucket_row_number)
        .join(F.broadcast(offsets_df), "_bucket")
        .withColumn(output_column, F.col("_offset") + F.col(output_column))
        .drop("_bucket", "_offset")
    )


def add_shuffled_row_numbers(
    df: DataFrame, output_column: str, key_columns: Sequence[str], seed: int = 0
) -> DataFrame:
    """Number rows 1 to n in pseudo-random order, using a seeded hash of their unique key.

    Buckets are contiguous hash ranges, so the bucket count does not affect the result.
    """
    key_hash = F.xxhash64(F.lit(seed), *key_columns)
    leading_bits = F.shiftright(key_hash, 64 - _get_bucket_count(df).bit_length())
    return add_bucketed_row_numbers(
        df, output_column, leading_bits, key_hash, *key_columns
    )


def rank_descending(df: DataFrame, value_column: str, *tie_breakers: str) -> DataFrame:
    """Prepend a `rank_no` column that ranks all rows by `value_column` descending, nulls last.

    Values are bucketed into log-scale ranges about 1% wide, so no task has to sort all rows.
    """
    bucket = F.floor(-F.signum(value_column) * F.log1p(F.abs(value_column)) * 100)
    bucket = F.coalesce(bucket, F.lit(2**31))
    ranked_df = add_bucketed_row_numbers(
        df, "rank_no", bucket, F.desc(value_column), *tie_breakers
    )
    return ranked_df.select(F.col("rank_no").cast("int"), *df.columns)
