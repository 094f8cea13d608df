"""Test exact deduplication against reference SQL and verify the merge tree structure."""

import pytest
from pyspark.sql import functions as F

from lakemart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_runs
from lakemart.llm.queries import exact_copies
from lakemart.plain_sql import load_sql
from tests.llm.corpora import corpus, get_sample_path
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)


def test_sample_duplicate_groups_match_reference_sql(spark):
    result_df = exact_copies(spark, get_sample_path())
    assert_matches_sql(
        result_df, connect_duckdb(get_sample_path()), load_sql("exact_copies")
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a \t\r\nb", "a b", " a b", "A b", "a\u00a0b", None, "", "\n", " "]
    result_df = exact_duplicates(corpus(spark, texts))
    _, keep_ids, group_sizes = zip(
        *collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size")
    )
    assert keep_ids == (0, 0, 2, 3, 4, 5, 5, 7, 7)
    assert group_sizes == (2, 2, 1, 1, 1, 2, 2, 2, 2)


@pytest.mark.parametrize("fan_in, rounds", [(2, 3), (3, 2), (8, 1)])
def test_merges_eight_runs_in_rounds_using_sort_aggregation(spark, fan_in, rounds):
    key_exprs = (f"id % 3 AS {name}" for name in ("digest", "n_bytes", "witness"))
    runs_df = spark.range(300).selectExpr(
        "id % 8 AS run", *key_exprs, "id AS keep_id", "1 group_size"
    )
    merged_df = merge_runs(runs_df, 8, fan_in)
    assert get_physical_plan(merged_df).count("SortAggregate") == 2 * rounds
    assert collect_sorted_rows(merged_df, "keep_id", "group_size") == [
        (0, 100),
        (1, 100),
        (2, 100),
    ]


def test_hash_collisions_never_merge_distinct_texts(spark, monkeypatch):
    documents = corpus(spark, ["ab", "ac", "ab"])
    result_df = exact_duplicates(documents, digest=F.length)
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    monkeypatch.setattr(F, "xxhash64", F.length)
    with pytest.raises(RuntimeError, match="document 0"):
        exact_duplicates(documents, digest=F.length)


def test_deduplication_keeps_one_row_with_lowest_id(spark):
    documents = corpus(spark, ["a", "a", "a", "b", "a"], ids=[5, 5, 9, 7, None])
    assert collect_sorted_rows(drop_exact_duplicates(documents)) == [(5, "a"), (7, "b")]
