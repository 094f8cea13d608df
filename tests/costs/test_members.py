"""Each member's attributes are shuffled once, regardless of input partitioning."""

import pyarrow.parquet as pq

from lakemart.layers.core import get_latest_members
from lakemart.model.conventions import FEED_KEY
from lakemart.model.entities import SHIPPING
from lakemart.model.feeds import OFFLINE
from lakemart.operators.rows import deduplicate_keep_last
from tests.support import (
    append_raw_sales,
    make_df,
    collect_sorted_rows,
    sale,
    collect_shuffle_stats,
)


def test_shuffles_only_latest_sale_per_member(spark):
    sales_df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id AS src_id",
        "string(id % 20) AS shipping_id",
        *(f"string(id) AS {name}" for name in SHIPPING.attributes),
        *(f"'WEB' AS {name}" for name in FEED_KEY),
    )
    latest_df = get_latest_members(sales_df, SHIPPING)
    assert (
        sum(
            n
            for columns, n in collect_shuffle_stats(latest_df)
            if "shipping_method" in columns
        )
        == 20
    )
    assert collect_sorted_rows(latest_df, "src_id") == [
        (src_id,) for src_id in range(980, 1000)
    ]


def test_deduplicate_keep_last_handles_nulls_and_duplicate_rows(spark):
    rows = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", None),
        ("b", None),
        (None, 3),
        (None, 4),
    ]
    deduplicated_df = deduplicate_keep_last(
        make_df(spark, "k string, n int", *rows), ["k"], "n"
    )
    assert collect_sorted_rows(deduplicated_df) == [(None, 4), ("a", 2), ("b", None)]


def test_tables_use_zstd_compression(warehouse, tmp_path):
    append_raw_sales(warehouse, OFFLINE, sale(1))
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
