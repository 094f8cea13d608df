"""Test language identification: held-out accuracy, filter bit layout and false positive rates."""

import random
from dataclasses import replace

import numpy as np
import pytest

from lakemart.llm.language import detect_languages, train_filters
from lakemart.llm.queries import document_languages
from tests.llm.corpora import collect_by_id, corpus, read_sample_rows, get_sample_path
from tests.support import collect_sorted_rows


def generate_language_sample(language_id: int, seed: int, num_words: int = 60) -> str:
    """Generate text in a synthetic language. Languages share an alphabet but have their own syllables."""
    language_rng = random.Random(language_id)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnop", k=3)) for _ in range(12)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    texts = [generate_language_sample(n % 19, n) for n in range(380)]
    langs = [f"l{n % 19:02d}" for n in range(380)]
    return train_filters(
        corpus(spark, [*texts, "zzz", "123"], lang=[*langs, None, "digits"])
    )


def test_detects_language_of_held_out_samples(spark):
    documents = read_sample_rows("documents")
    predictions = collect_by_id(document_languages(spark, get_sample_path()))
    is_correct = [
        row.lang_pred == documents[doc_id]["lang"]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert predictions.keys() == documents.keys() and 200 < len(is_correct) < 300
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_supports_more_than_eight_languages(spark, filters):
    assert len(filters.languages) == 19 and len(filters.slices) == 3
    predictions = collect_sorted_rows(
        detect_languages(
            corpus(spark, [generate_language_sample(n, -1).upper() for n in range(19)]),
            filters,
        )
    )
    assert [lang for _, lang, _ in predictions] == list(filters.languages)
    assert all(0.7 < score <= 1 for *_, score in predictions)


def test_only_text_without_letters_is_undetermined(spark, filters):
    predictions = collect_sorted_rows(
        detect_languages(corpus(spark, [None, "", "12 %% ² 🙂", "日", "z"]), filters)
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0)] * 3
    assert all(
        lang in filters.languages and score == 0 for _, lang, score in predictions[3:]
    )


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, filters):
    slices = filters.slices.copy()
    slices[0] |= np.random.default_rng(0).random(slices.shape[1]) < 0.9
    saturated_filters = replace(filters, slices=slices)
    assert saturated_filters.false_positive_rates()[0] == pytest.approx(0.81, abs=0.01)
    text = (
        f"{generate_language_sample(5, 0, 700)} {generate_language_sample(77, 0, 300)}"
    )
    assert collect_sorted_rows(
        detect_languages(corpus(spark, [text]), saturated_filters), "lang_pred"
    ) == [("l05",)]
