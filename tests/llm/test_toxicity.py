"""Tests for the toxicity classifier chain on held-out data. The insults used here are synthetic."""

import random

import numpy as np
import pytest

from lakemart.llm import linear, toxicity
from lakemart.llm.corpus import read_documents, read_labels
from lakemart.llm.toxicity import classify, drop_toxic, train_chain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    read_sample_rows,
    get_sample_path,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    flags = [(n % 5 == 0, n % 7 == 0) for n in range(400)]
    texts = [
        f"{generate_text(n, 30)} {f'zorp{generate_text(n, 1)}' * insult} {'i will wux you' * threat}"
        for n, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (n, int(insult), int(threat), int(insult or threat))
        for n, (insult, threat) in enumerate(flags)
    ]
    labels += [labels[0], (1, None, 1, 1), (None, 1, 1, 1), (9999, 1, 1, 1)]
    return train_chain(
        corpus(spark, texts), make_df(spark, LABELS_SCHEMA, *labels), CATEGORIES
    )


def test_classifies_held_out_samples_accurately(spark):
    documents_df = read_documents(spark, get_sample_path("sf0.1"))
    labels_df = read_labels(spark, get_sample_path("sf0.1")).selectExpr(
        "*", "quality = 0 AS spam"
    )
    model = train_chain(
        documents_df, labels_df.where("doc_id % 4 > 0"), ("spam", "toxic")
    )
    predictions = collect_by_id(classify(documents_df, model))
    held_out = [
        row
        for doc_id, row in read_sample_rows("labels", "sf0.1").items()
        if doc_id % 4 == 0
    ]

    def compute_rejection_rate(**label_filters: int) -> float:
        rows = (row for row in held_out if label_filters.items() <= row.items())
        return np.mean([predictions[row["doc_id"]].rejected for row in rows])

    assert (
        compute_rejection_rate(toxic=0) < 0.01
        and compute_rejection_rate(toxic=1, quality=1) > 0.93
    )
    # Some low-quality documents are labeled toxic even though their text no longer contains an insult.
    assert compute_rejection_rate(toxic=1) > 0.85


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact copies", "near copies"])
def test_duplicates_of_long_toxic_text_do_not_degrade_insult_detection(spark, ending):
    long_text = " ".join(f"{n}filler" for n in range(1000))
    texts = [f"{generate_text(n, 30)} {'zorp' * (n % 5 == 0)}" for n in range(400)]
    texts += [long_text + ending.format(n) for n in range(200)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(len(texts))]
    labels = make_df(spark, "doc_id long, toxic int", *labels)
    model = train_chain(corpus(spark, texts), labels, ["toxic"])
    held_out = [f"{generate_text(-n, 30)} {'zorp' * (n % 2)}" for n in range(1, 41)]
    predictions = [
        row[-1] for row in collect_sorted_rows(classify(corpus(spark, held_out), model))
    ]
    assert predictions == [True, False] * 20


def test_sampling_deduplicates_texts_and_merges_their_labels(spark):
    documents_df = corpus(spark, ["same"] * 50 + ["one", "other"])
    labels_df = make_df(
        spark, LABELS_SCHEMA, *((n, int(n == 7), 0, int(n == 9)) for n in range(1, 52))
    )
    sample_df = toxicity._sample_training_data(
        documents_df, labels_df, CATEGORIES, folds=3, size=3
    )
    assert collect_sorted_rows(sample_df.selectExpr("doc_id", "stratum % 8")) == [
        (1, 0b101),
        (50, 0),
        (51, 0),
    ]


def test_detects_each_category_anywhere_in_text(spark, chain):
    texts = [
        f"{generate_text(-1, 20_000)} “ZORPISH”",
        f"I will wux you. {generate_text(-2, 9)}",
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = collect_sorted_rows(classify(corpus(spark, texts), chain))
    predictions = [
        (insult > 0.5, threat > 0.5, rejected)
        for _, insult, threat, _, rejected in scored_rows
    ]
    assert predictions == [
        (True, False, True),
        (False, True, True),
        *[(False,) * 3] * len(EDGE_CASE_TEXTS),
    ]
    assert scored_rows[2][1:4] == (0, 0, 0)


def test_downstream_classifier_uses_upstream_probabilities(chain):
    featureless_examples = linear.Examples(
        np.array([30, 30]), np.empty(0, int), np.empty(0, int)
    )
    prob_without_insult, prob_with_insult = chain.links[-1].predict(
        featureless_examples, [np.array([0.0, 1.0]), np.zeros(2)]
    )
    assert prob_with_insult > prob_without_insult


def test_downstream_classifiers_are_trained_on_out_of_fold_probabilities(
    spark, monkeypatch
):
    fit_calls = []

    def spy(examples, upstream_probs, labels, features, train_mask):
        model = linear.fit(examples, upstream_probs, labels, features, train_mask)
        fit_calls.append((examples, upstream_probs, train_mask, model))
        return model

    monkeypatch.setattr(toxicity, "fit", spy)
    rng = random.Random(0)
    labels_df = make_df(
        spark, LABELS_SCHEMA, *((n, rng.randint(0, 1), 0, n % 2) for n in range(90))
    )
    documents_df = corpus(spark, [generate_text(n, 5 + n) for n in range(90)])
    train_chain(documents_df, labels_df, ("insult", "toxic"), max_examples=60)
    _, *fold_calls, (examples, (out_of_fold_probs,), _, _) = fit_calls
    assert (
        len(out_of_fold_probs) == 60
        and (sum(~train_mask for _, _, train_mask, _ in fold_calls) == 1).all()
    )
    for _, _, train_mask, model in fold_calls:
        assert out_of_fold_probs[~train_mask] == pytest.approx(
            model.predict(examples, [])[~train_mask]
        )


def test_drop_toxic_avoids_shuffle_and_preserves_duplicate_rows(spark, chain):
    filtered_df = drop_toxic(
        corpus(spark, ["zorpa", "fine", "fine", None], ids=[1, 2, 2, None]), chain
    )
    assert collect_sorted_rows(filtered_df) == [(None, None), (2, "fine"), (2, "fine")]
    assert "Exchange" not in get_physical_plan(filtered_df)
