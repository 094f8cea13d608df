"""Tests for the sharded n-gram model against a reference, and the classifier on held-out labels."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakemart.llm import ngram_blocks, perplexity
from lakemart.llm.corpus import filter_by_ids, read_documents, read_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_sample_rows,
    get_sample_path,
    split_words,
)
from tests.support import collect_shuffle_stats


class ReferenceKneserNey:
    """In-memory reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for context_length in reversed(range(order)):
            counts_of_counts = Counter(counts.values())
            self.discounts[context_length] = (
                0,
                *perplexity.discounts(*(counts_of_counts[n] for n in range(1, 5))),
            )
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text) -> list[tuple]:
        words = ["<s>"] * (self.order - 1) + split_words(text) + ["</s>"]
        return list(zip(*(words[n:] for n in range(self.order))))

    def chance(self, context: tuple, word) -> float:
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.after[()]) + 1)
        )
        if not (counts := self.after.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        word_count = counts.get(word, 0)
        total_discount = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            word_count
            - discounts[min(word_count, 3)]
            + total_discount * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text) -> float:
        log_probs = [
            math.log(self.chance(ngram[:-1], ngram[-1])) for ngram in self.grams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.4))}" for _ in range(rng.randint(1, 90))
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert perplexity.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert perplexity.discounts(9, 0, 0, 0) == perplexity.FALLBACK_DISCOUNTS
    assert perplexity.discounts(10, 1, 50, 1) == perplexity.FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order, shards, passes", [(1, 1, 1), (2, 8, 3), (4, 13, 1)])
def test_perplexities_match_reference(spark, order, shards, passes):
    train_texts = [*map(zipf_text, range(60)), zipf_text(0), None]
    texts = [*map(zipf_text, range(50, 80)), *EDGE_CASE_TEXTS]
    reference = ReferenceKneserNey(train_texts, order)
    context = reference.grams(train_texts[0])[-1][:-1]
    assert sum(
        reference.chance(context, w) for w in [*reference.after[()], "?"]
    ) == pytest.approx(1)

    model = perplexity.train(corpus(spark, train_texts), order, shards)
    actual = collect_by_id(
        perplexity.compute_perplexities(corpus(spark, texts), model, passes)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].n_tokens == len(split_words(text)) + 1
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-5
        )


def test_default_model_captures_word_order_beyond_bigrams(spark):
    same_bigram_texts = ["a x b x c x d", "a x c x b x d"]
    bigram_perplexity = ReferenceKneserNey(same_bigram_texts[:1], 2).perplexity
    assert bigram_perplexity(same_bigram_texts[0]) == pytest.approx(
        bigram_perplexity(same_bigram_texts[1])
    )
    model = perplexity.train(corpus(spark, same_bigram_texts[:1]))
    actual = collect_by_id(
        perplexity.compute_perplexities(
            corpus(spark, same_bigram_texts), model, passes=1
        )
    )
    assert actual[1].perplexity > 1.2 * actual[0].perplexity


def test_per_language_quantile_thresholds_filter_low_quality_documents(spark):
    documents_df = read_documents(spark, get_sample_path("sf0.1"))
    train_labels_df = read_labels(spark, get_sample_path("sf0.1")).where(
        "quality = 1 AND doc_id % 4 > 0"
    )
    model = perplexity.train(filter_by_ids(documents_df, train_labels_df))
    predictions = collect_by_id(
        perplexity.classify_quality(documents_df, model, passes=1)
    )

    for lang in {row.lang for row in predictions.values()}:
        rows = [row for row in predictions.values() if row.lang == lang]
        exact_quantile = sorted(row.perplexity for row in rows)[
            math.ceil(0.85 * len(rows)) - 1
        ]
        assert exact_quantile <= rows[0].threshold <= exact_quantile * 1.0011
        assert all(row.kept == (row.perplexity <= row.threshold) for row in rows)
    kept_by_label = defaultdict(list)
    for doc_id, label in read_sample_rows("labels", "sf0.1").items():
        if doc_id % 4 == 0:
            kept_by_label[label["quality"]].append(predictions[doc_id].kept)
    assert sum(kept_by_label[1]) > 0.9 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) < 0.45 * len(kept_by_label[0])


def test_model_is_partitioned_by_shard_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    model = perplexity.train(corpus(spark, [zipf_text(1), zipf_text(2)]), shards=3)
    assert collect_shuffle_stats(model.counts.groupBy("shard").count()) == []
    assert spark.catalog.listTables() == tables_before


def test_incrementally_merged_shard_counts_match_reference(monkeypatch):
    monkeypatch.setattr(ngram_blocks, "_MERGED_GRAMS", 50)
    texts = [zipf_text(seed % 25) for seed in range(40)]
    batches = [pa.record_batch({"content": [text.encode()]}) for text in texts]
    (merged_batch,) = ngram_blocks.tally(
        ngram_blocks.count_ngrams(batches, 3, shards=1), 3
    )
    counts = Counter(
        ngram for text in texts for ngram in ReferenceKneserNey([], 3).grams(text)
    )
    counts_of_counts = Counter(counts.values())
    _, _, *actual = merged_batch.to_pylist()[0].values()
    assert actual == [
        len(counts),
        counts.total(),
        *(counts_of_counts[n] for n in range(1, 5)),
    ]


def make_record_batch(texts: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": range(len(texts)), "content": [*map(str.encode, texts)]}
    )


def get_payloads(messages: pa.Table, kind: int) -> list[bytes]:
    return [row["payload"] for row in messages.to_pylist() if row["kind"] == kind]


def test_lookup_response_is_under_a_quarter_of_request_size(spark):
    texts = [*map(zipf_text, range(900))]
    model = perplexity.train(corpus(spark, texts[:300]), shards=1)
    requests = pa.Table.from_batches(
        ngram_blocks.ask([make_record_batch(texts)], 3, shards=1)
    )
    responses = ngram_blocks.answer(requests, model.counts.toArrow())
    (request_payload,) = get_payloads(requests, ngram_blocks.QUESTION)
    (response_payload,) = get_payloads(responses, ngram_blocks.ANSWER)
    assert len(response_payload) < len(request_payload) / 4


def test_singleton_ngram_is_emitted_to_lower_order_once():
    texts = [generate_text(seed, 200) for seed in range(10)]
    partial_counts = pa.Table.from_batches(
        ngram_blocks.count_ngrams([make_record_batch(texts)], 3, shards=16)
    )
    merged_counts = ngram_blocks.tally(partial_counts.sort_by("shard").to_batches(), 3)
    bigram_counts = pa.Table.from_batches(
        ngram_blocks.count_shorter(merged_counts, 3, shards=16)
    )
    emitted = (
        ngram_blocks._unpack_ngrams(payload, 2)
        for payload in get_payloads(bigram_counts, ngram_blocks.COUNTS)
    )
    ngrams = [
        ngram for text in texts for ngram in ReferenceKneserNey([], 3).grams(text)
    ]
    assert len(set(ngrams)) == len(ngrams)
    assert sum(words.shape[1] for words, _ in emitted) <= len(ngrams) + len(texts)


def test_perplexities_match_reference_with_skewed_counts(spark):
    train_texts = [
        "a b " * 70_000,
        *["a c d"] * 300,
        *["a"] * 3,
        "",
        "",
        *map(zipf_text, range(20)),
    ]
    texts = ["a b a c d", "b a b a", "a", "", "c d a b e", zipf_text(3), zipf_text(30)]
    reference = ReferenceKneserNey(train_texts, 3)
    model = perplexity.train(corpus(spark, train_texts), shards=7)
    actual = collect_by_id(
        perplexity.compute_perplexities(corpus(spark, texts), model, passes=1)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].perplexity == pytest.approx(
            reference.perplexity(text), rel=1e-5
        )


@pytest.mark.parametrize(
    "keys", [[], [7], [3 << 60, 1 << 60, 3 << 60], [2**64 - 1, 3, 1, 3, 2, 0]]
)
def test_keys_are_sorted_by_all_64_bits(keys):
    sorted_keys, indices = ngram_blocks._sort_with_indices(np.array(keys, np.uint64))
    assert sorted_keys.tolist() == sorted(keys)
    assert indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
