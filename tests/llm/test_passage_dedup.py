"""Tests for passage deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm.passage_dedup import remove_repeated_passages
from lakemart.llm.queries import repeated_passages
from lakemart.llm.suffix_buckets import compute_bucket_pointers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_sample_rows,
    get_sample_path,
)


def deduplicate_passages_brute_force(texts: dict, length: int) -> dict:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_bytes
    return results


def assert_matches_brute_force(spark, texts: list, length: int, **options) -> None:
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    actual = collect_by_id(
        remove_repeated_passages(corpus(spark, texts, ids), length, **options)
    )
    actual = {
        doc_id: (list(map(tuple, row.spans)), row.kept_bytes)
        for doc_id, row in actual.items()
    }
    assert actual == deduplicate_passages_brute_force(dict(zip(ids, texts)), length)


@given(st.text("ab\0", max_size=80), st.integers(1, 40))
@settings(database=None, deadline=None)
def test_bucket_pointer_counts_suffixes_in_preceding_buckets(text, depth):
    prefixes = [
        text[start : start + depth].ljust(depth, "\0") for start in range(len(text))
    ]
    expected = [sorted(prefixes).index(prefix) for prefix in prefixes]
    assert compute_bucket_pointers(text.encode(), depth).tolist() == expected


def test_matches_brute_force_on_sample_data(spark):
    texts = {
        doc_id: row["text"] for doc_id, row in read_sample_rows("documents").items()
    }
    actual = collect_by_id(repeated_passages(spark, get_sample_path()))
    for doc_id, (spans, kept_bytes) in deduplicate_passages_brute_force(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )


@pytest.mark.parametrize("lane_size", [3, 2048])
def test_handles_frequent_passages_periodic_texts_and_edge_cases(spark, lane_size):
    passage = generate_text(0, 60)
    line = "z" * 99
    long_text = generate_text(1, 12_000)
    texts = [
        f"{generate_text(n, 25)} {passage[: 90 + 9 * n]} {generate_text(-n - 99, 25)}"
        for n in range(2, 30)
    ]
    texts += [f"{n}{line}{n}" for n in range(9)] + [
        "qr" * 51,
        "s" * 100,
        "t" * 101,
        "uv" * 50,
    ]
    texts += [
        long_text,
        long_text[20_000:50_000],
        passage[:60],
        passage[60:],
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(spark, texts, 100, lane_size=lane_size)


@pytest.mark.parametrize("length", [1, 13])
def test_handles_short_passages_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark, ["".join(rng.choices("ab", k=n)) for n in range(90)], length
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    actual = collect_by_id(
        remove_repeated_passages(corpus(spark, ["abcdé", "abcdè!"]), length=4)
    )
    assert (actual[1].kept_bytes, actual[1].kept_text) == (b"\xa8!", "�!")
