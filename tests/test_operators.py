"""Tests for DataFrame operators, including brute-force comparisons on random data."""

import random
from datetime import date, timedelta

import pytest

from lakemart.layers.core import lookup_member_ids
from lakemart.model.conventions import MIN_DATE, MAX_DATE
from lakemart.model.entities import PRODUCT
from lakemart.operators import history, keys, lookup, merge, rows
from lakemart.operators.fingerprint import fingerprint
from tests.support import make_df, collect_sorted_rows, settings

TODAY = date(2024, 6, 1)
EARLIER = date(2023, 1, 1)
SCD2_SCHEMA = (
    "id bigint, k string, h string, start_dt date, end_dt date, is_active boolean"
)


def test_first_per_key_treats_null_as_a_key(spark):
    df = make_df(spark, "k string, n int", ("a", 2), ("a", 1), (None, 4), (None, 3))
    assert collect_sorted_rows(rows.first_per_key(df, ["k"], "n")) == [
        (None, 3),
        ("a", 1),
    ]


def test_exclude_existing_keys_ignores_duplicates_in_target(spark):
    incoming_df = make_df(spark, "k int", (1,), (2,))
    existing_df = make_df(spark, "k int", (2,), (2,), (3,))
    assert collect_sorted_rows(
        rows.exclude_existing_keys(incoming_df, existing_df, ["k"])
    ) == [(1,)]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS k", "IF(id % 5 = 0, id, NULL) AS id")
    keyed_rows = collect_sorted_rows(keys.assign_surrogate_keys(df, "id", ["k"], 5000))
    assert keyed_rows == collect_sorted_rows(
        keys.assign_surrogate_keys(df.repartition(3), "id", ["k"], 5000)
    )
    assert len({surrogate_id for _, surrogate_id in keyed_rows}) == 5000
    assert all(
        surrogate_id == k if k % 5 == 0 else 5000 < surrogate_id < 12_000
        for k, surrogate_id in keyed_rows
    )


def test_shuffled_row_numbers_are_gapless_and_depend_only_on_keys_and_seed(spark):
    df = spark.range(3000)
    numbered_rows = collect_sorted_rows(keys.add_shuffled_row_numbers(df, "n", ["id"]))
    assert sorted(row_number for _, row_number in numbered_rows) == list(range(1, 3001))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                keys.add_shuffled_row_numbers(df.repartition(5), "n", ["id"])
            )
            == numbered_rows
        )
    assert (
        collect_sorted_rows(keys.add_shuffled_row_numbers(df, "n", ["id"], seed=1))
        != numbered_rows
    )


def test_rank_descending_matches_python_sort(spark):
    rng = random.Random(1)
    values = [rng.randint(-(10 ** rng.randint(0, 15)), 10**6) for _ in range(500)]
    values += [None, 0, 0, None, 10**15, 10**15 + 1]
    df = make_df(spark, "id int, value decimal(18,2)", *enumerate(values))
    expected_ids = sorted(
        range(len(values)), key=lambda i: (values[i] is None, -(values[i] or 0), i)
    )
    assert collect_sorted_rows(
        keys.rank_descending(df, "value", "id"), "rank_no", "id"
    ) == list(enumerate(expected_ids, 1))


def test_point_in_time_lookup_with_gaps_and_overlaps(spark):
    rng = random.Random(2)
    days = [TODAY + timedelta(offset) for offset in range(30)]
    intervals = [
        (k, day, rng.choice(days)) for k in "abcdef" for day in rng.sample(days, 5)
    ]
    versions = [
        (i, k, "", start, end, True) for i, (k, start, end) in enumerate(intervals)
    ]
    sales = [(i, rng.choice([*"abcdefg", None]), rng.choice(days)) for i in range(400)]

    def get_expected_version_id(key, day):
        valid_versions = [v for v in versions if v[1] == key and v[3] <= day < v[4]]
        return (
            max(valid_versions, key=lambda version: version[3])[0]
            if valid_versions
            else None
        )

    sales_df = make_df(spark, "sale int, k string, day date", *sales)
    resolved_df = lookup.resolve_versions_as_of(
        sales_df, make_df(spark, SCD2_SCHEMA, *versions), ["k"], "day", "id"
    )
    assert collect_sorted_rows(
        lookup.join_lookup(sales_df, resolved_df, ["k", "day"]), "sale", "id"
    ) == [(sale_id, get_expected_version_id(key, day)) for sale_id, key, day in sales]


def test_duplicate_natural_key_does_not_fan_out_sales(spark):
    key_schema = ", ".join(f"{column} string" for column in PRODUCT.natural_key)
    members_df = make_df(
        spark,
        f"product_id bigint, {key_schema}",
        (7, "P", "A", "B"),
        (3, "P", "A", "B"),
    )
    sales_df = make_df(
        spark, key_schema, ("P", "A", "B"), ("P", "A", "other"), (None, "A", "B")
    )
    assert collect_sorted_rows(
        lookup_member_ids(sales_df, {PRODUCT: members_df}), "product_id"
    ) == [(-1,), (-1,), (3,)]


def test_upsert_is_null_safe_and_preserves_ids(spark):
    existing_rows = [(1, "a", None), (2, "b", None), (3, "c", ""), (4, "d", "")]
    existing_df = make_df(spark, "id int, k string, v string", *existing_rows)
    incoming_df = make_df(
        spark, "k string, v string", ("a", None), ("b", ""), ("c", None), ("", "x")
    )
    changes_df = merge.build_upsert_changes(existing_df, incoming_df, ["k"], ["v"])
    assert collect_sorted_rows(changes_df, "id", "k", "v", "action") == [
        (None, "", "x", "inserted"),
        (2, "b", "", "updated"),
        (3, "c", None, "updated"),
    ]


def test_scd2_changes_handle_valid_and_inconsistent_histories(spark):
    versions_df = make_df(
        spark,
        SCD2_SCHEMA,
        (1, "same", "new", MIN_DATE, MAX_DATE, True),
        (2, "all closed", "old", MIN_DATE, EARLIER, False),
        (3, "two active", "new", MIN_DATE, MAX_DATE, True),
        (4, "two active", "old", EARLIER, MAX_DATE, True),
        (5, "again today", "new", MIN_DATE, TODAY, False),
        (6, "again today", "old", TODAY, MAX_DATE, True),
        (7, "absent", "old", MIN_DATE, MAX_DATE, True),
    )
    incoming_keys = ["same", "all closed", "two active", "again today", "first"]
    incoming_df = make_df(
        spark, "k string, h string", *((key, "new") for key in incoming_keys)
    )
    changes_df = history.build_scd2_changes(
        versions_df, incoming_df, ["k"], "h", "id", TODAY
    )
    assert collect_sorted_rows(changes_df, *versions_df.columns, "action") == [
        (None, "first", "new", MIN_DATE, MAX_DATE, True, "inserted"),
        (None, "two active", "new", TODAY, MAX_DATE, True, "inserted"),
        (3, "two active", "new", MIN_DATE, TODAY, False, "closed"),
        (4, "two active", "old", EARLIER, TODAY, False, "closed"),
        (6, "again today", "new", TODAY, MAX_DATE, True, "overwritten"),
    ]


def test_scd2_history_creates_new_version_for_reverted_values(spark):
    days = [TODAY + timedelta(offset) for offset in range(4)]
    states_df = make_df(spark, "k int, h string, day date", *zip([1] * 4, "xxyx", days))
    versions_df = history.build_scd2_history(states_df, ["k"], "day", "h")
    assert collect_sorted_rows(versions_df, "start_dt", "end_dt", "is_active", "h") == [
        (MIN_DATE, days[2], False, "x"),
        (days[2], days[3], False, "y"),
        (days[3], MAX_DATE, True, "x"),
    ]


@pytest.mark.parametrize(
    ("first", "second", "equal"),
    [
        ("VALUES (1, 'a'), (2, NULL)", "VALUES (2.00, NULL), (1.0, 'a') t(x, y)", True),
        ("VALUES (100, 0.5, 0)", "VALUES (1e2, 0.5F, 0.0000000)", True),
        (
            "VALUES (1e20, 1e-20)",
            "VALUES (100000000000000000000, 0.00000000000000000001)",
            True,
        ),
        ("VALUES (CAST(NULL AS int))", "VALUES (CAST(NULL AS string))", True),
        ("SELECT 1 WHERE false", "SELECT 'a', 2 WHERE false", True),
        ("VALUES (1), (1), (2)", "VALUES (1), (2), (2)", False),
        ("VALUES (1, 2)", "VALUES (2, 1)", False),
        ("VALUES (1)", "VALUES (1, NULL)", False),
        ("VALUES (1)", "VALUES ('1')", False),
        ("VALUES (10)", "VALUES (1)", False),
        ("VALUES (1e-30)", "VALUES (0)", False),
        ("VALUES ('null')", "VALUES (NULL)", False),
        ("VALUES ('a,', 'b')", "VALUES ('a', ',b')", False),
    ],
)
def test_fingerprints_compare_results_by_value(spark, first, second, equal):
    assert (fingerprint(spark.sql(first)) == fingerprint(spark.sql(second))) is equal
