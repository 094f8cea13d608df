"""SCD lookup cost scales with the number of versions, not a member's distinct sale dates."""

import random
from datetime import date, timedelta

from lakemart.layers.core import lookup_member_ids
from lakemart.model.entities import CUSTOMER
from tests.support import make_df, collect_sorted_rows, collect_shuffle_stats


def test_version_lookup_handles_gaps_and_overlaps_in_validity_intervals(spark):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(90)]
    intervals = [
        (k, day, rng.choice(days)) for k in "abc" for day in rng.sample(days, 6)
    ]
    lookups = [(k, day) for k in (*"abcd", None) for day in (*days, None)]

    def get_expected_version_id(key, day):
        candidates = [
            (start, end, i)
            for i, (k, start, end) in enumerate(intervals)
            if k == key and day
        ]
        return max(
            (version for version in candidates if version[0] <= day < version[1]),
            default=[-1],
        )[-1]

    key_ddl = "source_system string, source_entity string, customer_src_id string"
    versions_df = make_df(
        spark,
        f"customer_id bigint, {key_ddl}, start_dt date, end_dt date",
        *((i, "S", "E", *interval) for i, interval in enumerate(intervals)),
        (97, "S", "E", None, days[0], days[-1]),
        (98, "S", "E", "a", None, days[-1]),
        (99, "S", "E", "b", days[40], None),
    )
    rows = ((i, "S", "E", *lookup) for i, lookup in enumerate(lookups))
    sales_df = make_df(
        spark, f"sale int, {key_ddl}, transaction_dt date", *rows
    ).repartition(3)
    result_df = lookup_member_ids(sales_df, {CUSTOMER: versions_df})
    assert (
        max(
            (
                n
                for columns, n in collect_shuffle_stats(result_df)
                if "sale" not in columns
            ),
            default=0,
        )
        <= 42
    )
    assert collect_sorted_rows(result_df, "sale", "customer_id") == [
        (i, get_expected_version_id(*lookup)) for i, lookup in enumerate(lookups)
    ]
