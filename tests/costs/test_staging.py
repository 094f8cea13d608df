"""Full rows are shuffled only for sales that may be duplicated or already loaded."""

import pytest

from lakemart.layers.validation import get_valid_sales
from lakemart.model.feeds import OFFLINE
from lakemart.operators.rows import deduplicate_keep_first, exclude_existing_keys
from tests.support import (
    NO_BROADCAST_SETTINGS,
    append_raw_sales,
    make_df,
    collect_sorted_rows,
    sale,
    settings,
    collect_shuffle_stats,
)


def test_staging_shuffles_only_duplicate_sales(warehouse):
    append_raw_sales(
        warehouse, OFFLINE, *map(sale, range(200)), sale(200, transaction_id=" T7")
    )
    valid_df = get_valid_sales(warehouse.read(OFFLINE.raw))
    assert (
        sum(
            n
            for columns, n in collect_shuffle_stats(valid_df)
            if "customer_email" in columns
        )
        <= 2
    )
    assert collect_sorted_rows(valid_df, "src_id") == [
        (src_id,) for src_id in range(200)
    ]


def test_definitely_new_rows_are_not_shuffled(spark):
    incoming_df = spark.range(990, 3000).selectExpr("id", "-id AS value")
    with settings(spark, NO_BROADCAST_SETTINGS):
        new_df = exclude_existing_keys(incoming_df, spark.range(1000), ["id"])
        assert (
            sum(n for columns, n in collect_shuffle_stats(new_df) if "value" in columns)
            < 20
        )
    assert collect_sorted_rows(new_df, "id") == [
        (row_id,) for row_id in range(1000, 3000)
    ]


@pytest.mark.parametrize("words", [1, 1024])
def test_deduplicate_keep_first_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("lakemart.operators.rows.MAX_SIEVE_WORDS", words)
    df = make_df(
        spark, "k int, n int", *((n % 90, n) for n in range(100)), (None, 8), (None, 7)
    )
    deduplicated_df = deduplicate_keep_first(
        df, ["k"], "n", spark.range(5, 20).toDF("k")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (None, 7),
        *((k, k) for k in (*range(5), *range(20, 90))),
    ]
