"""A backfill shuffles one row per member and day, regardless of input partitioning."""

from datetime import date

from lakemart.layers.backfill import member_changes_over_days
from lakemart.model.conventions import FEED_KEY
from lakemart.model.entities import CUSTOMER
from tests.support import collect_sorted_rows, collect_shuffle_stats


def test_shuffles_only_latest_row_per_member_and_day(spark, warehouse):
    sales_df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id AS src_id",
        "string(id % 5) AS customer_id",
        "date_add(DATE '2024-07-01', int(id % 2)) AS load_day",
        *(
            f"string(id) AS {name}"
            for name in (*CUSTOMER.attributes, CUSTOMER.row_hash)
        ),
        *(f"'WEB' AS {name}" for name in FEED_KEY),
    )
    existing_df = warehouse.read(CUSTOMER.core)
    changes_df = member_changes_over_days(
        sales_df, CUSTOMER, existing_df, date(2024, 7, 2)
    )
    assert (
        sum(
            n
            for columns, n in collect_shuffle_stats(changes_df)
            if {"src_id", "customer_city"} <= columns
        )
        == 10
    )
    assert collect_sorted_rows(changes_df, "customer_city") == [
        (str(n),) for n in range(990, 1000)
    ]
