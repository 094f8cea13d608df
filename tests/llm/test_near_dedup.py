"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from lakemart.llm import near_dedup
from lakemart.llm.components import connected_components
from lakemart.llm.minhash import MinHash
from lakemart.llm.near_dedup import near_duplicates
from lakemart.llm.queries import near_duplicate_groups
from lakemart.llm.steps import interim_steps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    read_sample_rows,
    get_sample_path,
    shingles_of,
)
from tests.support import make_df, collect_sorted_rows


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def deduplicate_brute_force(texts: dict, threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingles_of(text) for doc_id, text in texts.items()}

    def is_similar(a: set, b: set) -> bool:
        return bool(overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}"
    return " ".join(words)


def test_matches_brute_force_on_sample_data(spark):
    texts = {
        doc_id: row["text"] for doc_id, row in read_sample_rows("documents").items()
    }
    assert collect_sorted_rows(
        near_duplicate_groups(spark, get_sample_path())
    ) == deduplicate_brute_force(texts, 85)


@pytest.mark.parametrize("block_size", [2, 1024])
def test_matches_brute_force_with_many_pairs_near_threshold(spark, block_size):
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    variants = [mutate_text(base_text, 1 + n % 4, n) for n in range(70)]
    sliding_windows = [
        " ".join(generate_text(3, 200).split()[start : start + 100])
        for start in range(0, 100, 9)
    ]
    texts = [
        *variants,
        *sliding_windows[::-1],
        long_text,
        mutate_text(long_text, 9, 0),
        "A b",
        "a\nB",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = deduplicate_brute_force(dict(enumerate(texts)), 80)
    assert 5 < len({row[2] for row in expected[:70]}) < 65
    assert (
        collect_sorted_rows(
            near_duplicates(corpus(spark, texts), block_size=block_size)
        )
        == expected
    )


def test_only_viable_candidates_are_compared_across_blocks(spark, monkeypatch):
    compared_ids = set()
    original_block_pairs = near_dedup._block_pairs

    def spy(hot_buckets_df, *args):
        compared_ids.update(row.doc_id for row in hot_buckets_df.collect())
        return original_block_pairs(hot_buckets_df, *args)

    monkeypatch.setattr(near_dedup, "_block_pairs", spy)
    # With one row per band, boilerplate skews the LSH buckets. The first 60 texts each have one near duplicate.
    body_seeds = [*(1 + n // 2 for n in range(60)), *range(100, 140)]
    texts = [
        f"{generate_text(0, 60)} {generate_text(seed, 25)} end{n}"
        for n, seed in enumerate(body_seeds)
    ]
    result_df = near_duplicates(
        corpus(spark, texts), MinHash(bands=8, rows=1), block_size=4
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == list(
        enumerate(map(body_seeds.index, body_seeds))
    )
    assert compared_ids == set(range(60))


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(4, 104).split()
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[-88:])]
    result_df = near_duplicates(corpus(spark, texts), MinHash(percent=85))
    assert collect_sorted_rows(result_df) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]


def test_minhash_approximates_jaccard_similarity():
    minhash = MinHash(bands=400)
    texts = [generate_text(5, 300), mutate_text(generate_text(5, 300), 20, 0)]
    signature_a, signature_b = minhash.signatures(
        minhash.shingle_sets([text.encode() for text in texts])
    )
    a, b = map(shingles_of, texts)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(a & b) / len(a | b), abs=0.04
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(200, 400)),
        (7, 7),
        (900, 900),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    with interim_steps(spark) as materialize:
        actual = collect_sorted_rows(
            connected_components(make_df(spark, "a long, b long", *edges), materialize)
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
