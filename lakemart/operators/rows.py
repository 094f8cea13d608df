"""Row-level operators: deduplication, key filtering and top-N selection."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOOM_FILTER_WORDS = 1 << 22
MAX_SIEVE_WORDS = 1 << 21
MAX_KEY_RANGES = 64
# Up to this many files, a full scan is cheaper than splitting the key range for file skipping.
FEW_FILES = 100

_RANGE_SPLITS = 3


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key_cols: Sequence[Column | str], *order: Column | str
) -> DataFrame:
    """Return the first row per key according to `order`, which should have no ties.

    Spark plans this as a window group limit before and after the shuffle. Each input task emits
    one row per key, so hot keys are reduced map-side and do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return (
        df.withColumn("_position", row_number).where("_position = 1").drop("_position")
    )


def _split_range(
    keys_df: DataFrame, col_name: str, min_key: str, max_key: str
) -> list[tuple[str, str]]:
    """Cover a string column's values with at most `MAX_KEY_RANGES` ranges, excluding wide gaps.

    Each iteration splits every range on the first character at which its bounds differ.
    """
    key_col, ranges = F.col(col_name), [(min_key, max_key)]
    for _ in range(_RANGE_SPLITS):
        prefix_len = F.coalesce(
            *(
                F.when(key_col <= bounds[1], len(commonprefix(bounds)))
                for bounds in ranges
            )
        )
        prefix_groups = keys_df.where(key_col.isNotNull()).groupBy(
            F.left(key_col, prefix_len + 1)
        )
        subranges = prefix_groups.agg(F.min(key_col), F.max(key_col)).take(
            MAX_KEY_RANGES + 1
        )
        if not len(ranges) < len(subranges) <= MAX_KEY_RANGES:
            break
        ranges = sorted((low, high) for _, low, high in subranges)
    return ranges


def _bloom_join(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], num_words: int, how: str
) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(key_cols)})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, 18) % {num_words}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def _align_key_types(
    df: DataFrame, reference_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Select the key columns, cast to the types in `reference_df` so equal keys hash equally."""
    return df.select(
        *(F.col(name).cast(reference_df.schema[name].dataType) for name in key_cols)
    )


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `other_df` and rows whose key definitely is not.

    A broadcast Bloom filter avoids shuffling `df`. It has at most two million words, giving a 3%
    false positive rate at 15 million keys. More keys only raise that rate.
    """
    keys_df = _align_key_types(other_df, df, key_cols)
    return (
        _bloom_join(df, keys_df, key_cols, MAX_SIEVE_WORDS, "left_semi"),
        _bloom_join(df, keys_df, key_cols, MAX_SIEVE_WORDS, "left_anti"),
    )


def prefilter_by_keys(
    history_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter `history_df` to the keys in `batch_df` without shuffling it, allowing false positives.

    The range of the first key column is computed eagerly to enable Parquet file skipping. String
    ranges are split at gaps, so an old key in a batch of new ones adds only its own file to the
    scan. The remaining rows go through a broadcast Bloom filter (three bits per key in one 64-bit
    word). It is capped at four million words, giving a 3% false positive rate at 30 million keys.
    """
    keys_df = _align_key_types(batch_df, history_df, key_cols)
    count, min_key, max_key = keys_df.select(
        F.count("*"), F.min(key_cols[0]), F.max(key_cols[0])
    ).first()
    ranges = [(min_key, max_key)]
    if isinstance(min_key, str) and len(history_df.inputFiles()) > FEW_FILES:
        ranges = _split_range(keys_df, key_cols[0], min_key, max_key)
    in_range_df = history_df.where(
        reduce(or_, (F.col(key_cols[0]).between(*bounds) for bounds in ranges))
    )
    return _bloom_join(
        in_range_df,
        keys_df,
        key_cols,
        min(count + 1, MAX_BLOOM_FILTER_WORDS),
        "left_semi",
    )


def deduplicate_keep_first(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    history_df: DataFrame | None = None,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest `order_col` for each key that is not in `history_df`.

    Optimized for wide rows with mostly unique keys: only rows whose key may be duplicated or
    already stored are shuffled. `keys_df` must contain the key of every row and may contain more;
    pass it if it is cheaper to read than `df`.
    """
    keys_df = _align_key_types(df if keys_df is None else keys_df, df, key_cols)
    conflict_keys_df = (
        keys_df.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    )
    if history_df is not None:
        existing_keys_df = prefilter_by_keys(
            history_df.select(*key_cols), keys_df, key_cols
        )
        conflict_keys_df = conflict_keys_df.unionByName(existing_keys_df)
    candidates_df, unique_df = split_by_bloom_filter(df, conflict_keys_df, key_cols)
    deduplicated_df = first_per_key(candidates_df, key_cols, order_col)
    if history_df is not None:
        deduplicated_df = deduplicated_df.join(
            existing_keys_df, list(key_cols), "left_anti"
        )
    return deduplicated_df.unionByName(unique_df)


def exclude_existing_keys(
    df: DataFrame,
    history_df: DataFrame,
    key_cols: Sequence[str],
    persist: Callable[[DataFrame], DataFrame] = lambda keys_df: keys_df,
) -> DataFrame:
    """Return the rows whose key is not in `history_df`, which may be much larger than `df`.

    Only the history keys returned by `prefilter_by_keys` and the rows that may match them are
    joined. Those keys are reused; if `persist` materializes them, the history is scanned only once.
    """
    existing_keys_df = persist(
        prefilter_by_keys(history_df.select(*key_cols), df, key_cols)
    )
    candidates_df, new_df = split_by_bloom_filter(df, existing_keys_df, key_cols)
    return candidates_df.join(
        existing_keys_df, list(key_cols), "left_anti"
    ).unionByName(new_df)


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest `order_col` for each key.

    Optimized for wide rows with heavily duplicated keys: the maximum per key is computed without
    reading the other columns, and only rows that may match it are sorted and shuffled.
    """
    latest_df = df.groupBy(*key_cols).agg(F.max(order_col).alias(order_col))
    candidates_df, _ = split_by_bloom_filter(df, latest_df, [*key_cols, order_col])
    return first_per_key(candidates_df, key_cols, F.desc(order_col))


def top(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top `n` rows by `order`, ranked from 1 in a leading `rank_no` column.

    Each task keeps only its local top rows, so the ranking window processes at most `n` rows.
    """
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*"
    )
