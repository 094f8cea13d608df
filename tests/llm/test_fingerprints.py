"""Test fingerprint similarity estimates against exact Jaccard similarity."""

from statistics import mean

import pytest

from lakemart.llm.fingerprints import Fingerprinter
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, shingles_of
from tests.support import get_physical_plan, collect_sorted_rows


def compute_jaccard_errors(
    spark, fingerprinter: Fingerprinter, shared: int, unshared: int
) -> list[float]:
    left_texts = [
        f"{generate_text(n, shared)} {generate_text(n + 1000, unshared)}"
        for n in range(80)
    ]
    right_texts = [
        f"{generate_text(n, shared)} {generate_text(n + 2000, unshared)}"
        for n in range(80)
    ]
    pairs_df = corpus(spark, left_texts, other=right_texts)
    similarity = fingerprinter.likeness(
        fingerprinter.of(pairs_df.text), fingerprinter.of(pairs_df.other)
    )
    shingle_sets = zip(map(shingles_of, left_texts), map(shingles_of, right_texts))
    estimates = collect_sorted_rows(pairs_df.select("doc_id", similarity))
    return [
        estimate - len(a & b) / len(a | b)
        for (_, estimate), (a, b) in zip(estimates, shingle_sets)
    ]


@pytest.mark.parametrize(
    "shared, own", [(6, 1), (30, 10), (900, 100), (300, 600), (0, 40), (9, 0)]
)
def test_similarity_estimates_jaccard_for_sparse_and_full_bins(spark, shared, own):
    errors = compute_jaccard_errors(spark, Fingerprinter(), shared, own)
    assert abs(mean(errors)) < 0.025 and mean(map(abs, errors)) < 0.06


@pytest.mark.parametrize("bits", [1, 2, 16])
def test_similarity_corrects_for_truncated_hash_collisions(spark, bits):
    assert (
        abs(
            mean(
                compute_jaccard_errors(
                    spark, Fingerprinter(bins=512, bits=bits), 200, 100
                )
            )
        )
        < 0.025
    )


def test_same_words_yield_same_fingerprint_without_udfs_or_shuffles(spark):
    long_text = generate_text(0, 60_000)
    result_df = Fingerprinter().of_documents(
        corpus(spark, [*EDGE_CASE_TEXTS, long_text, f"\n{long_text.upper()}"])
    )
    fingerprints = [fingerprint for _, fingerprint in collect_sorted_rows(result_df)]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
    ]
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_rejects_bin_and_bit_counts_that_cannot_be_packed():
    for options in ({"bins": 100}, {"bits": 3}, {"bins": 4}):
        with pytest.raises(ValueError):
            Fingerprinter(**options)
