"""Tests for data mixing against sequential fair queuing and iterative budget reallocation."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from lakemart.llm.mixing import named_weights, plan_mix
from lakemart.llm.queries import plan_standard_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, split_words
from tests.support import collect_sorted_rows, settings


def compute_reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, budget, targets = (
        dict(zip(sources, cycle((5, 2, 1)))),
        1.5 * source_sizes.total(),
        {},
    )
    while True:
        rate = (budget - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 2 * source_sizes[name]
            for name, w in weights.items()
            if w * rate > 2 * source_sizes[name]
        }
        if not capped:
            return targets | {name: w * rate for name, w in weights.items()}
        targets |= capped
        weights = {name: w for name, w in weights.items() if name not in capped}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "tiny", None], [60, 9, 9, 9, 1, 9], k=900
    )
    texts = ["w " * rng.randint(0, 30) for _ in sources]
    return corpus(
        spark, [*texts, *EDGE_CASE_TEXTS[:3]], source=[*sources, *["blank"] * 3]
    )


def test_each_source_meets_its_target_size(skewed):
    documents = collect_by_id(skewed)
    usage = collect_by_id(plan_standard_mix(skewed).usage())
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in documents.items():
        size = len(split_words(row.text))
        assert usage[doc_id].size == size and usage[doc_id].taken in (0, size, 2 * size)
        source_sizes[row.source] += size
        sampled_sizes[row.source] += usage[doc_id].taken
    targets = compute_reference_targets(source_sizes)
    for row in usage.values():
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < 30


def test_mix_follows_fair_queue_order_regardless_of_partitioning(spark, skewed):
    mix = plan_standard_mix(skewed)
    usage = collect_by_id(mix.usage())
    entries = mix.entries.orderBy("mix_offset").collect()
    cumulative_sizes = Counter()
    for entry in entries:
        document = usage[entry.doc_id]
        cumulative_sizes[document.source] += entry.size
        assert entry.finish == pytest.approx(
            cumulative_sizes[document.source] / document.target
        )
    assert entries == sorted(entries, key=lambda entry: (entry.finish, entry.doc_id))
    assert [e.mix_offset for e in entries] == [
        0,
        *accumulate(e.size for e in entries[:-1]),
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = (
            plan_standard_mix(skewed.repartition(5)).documents().collect()
        )
    assert [row.doc_id for row in repartitioned_rows] == [
        entry.doc_id for entry in entries
    ]


def test_oversized_budget_uses_weighted_sources_for_max_epochs(spark):
    documents_df = corpus(spark, ["a b", "c", "d e f"], source=["web", None, "spam"])
    mix = plan_mix(
        documents_df, named_weights({"web": 1, None: 3}), budget_ratio=9, max_epochs=3
    )
    assert collect_sorted_rows(mix.usage(), "doc_id", "target", "taken") == [
        (0, 6, 6),
        (1, 3, 3),
        (2, 0, 0),
    ]
