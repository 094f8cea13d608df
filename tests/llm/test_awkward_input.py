"""Test every operator and stage with nulls, duplicates, conflicting column names and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakemart.llm import bpe, language, perplexity, toxicity
from lakemart.llm.corpus import MIN_GENERATED_ID, assign_doc_ids
from lakemart.llm.exact_dedup import exact_duplicates
from lakemart.llm.fingerprints import Fingerprinter
from lakemart.llm.licenses import scan_licenses
from lakemart.llm.near_dedup import near_duplicates
from lakemart.llm.passage_dedup import remove_repeated_passages
from lakemart.llm.queries import VOCABULARY_FILE, plan_standard_mix
from tests.llm.corpora import corpus, generate_text, get_sample_path
from tests.support import collect_sorted_rows

CONFLICTING_COLUMNS = """bucket canonical component content count decoded digest epoch kept lang_pred origin
    perplexity row score scores size target text_sha256 token_ids unwanted weight"""
ROWS = [
    (1, generate_text(1, 40), "en", "web"),
    (1, generate_text(1, 40), "en", "web"),
    (2, "b", None, None),
    (2, "a", "de", "web"),
    (3, None, "de", None),
    (4, "", None, "web"),
    (None, generate_text(2, 40_000), "en", "books"),
    (None, None, None, None),
]


def scored_by_own_chain(documents):
    labels_df = documents.selectExpr(
        "doc_id", "doc_id = 1 AS spam", "doc_id = 2 AS toxic"
    )
    return toxicity.classify(
        documents, toxicity.train_chain(documents, labels_df, ("spam", "toxic"))
    )


PER_ROW_TRANSFORMS = {
    "fingerprints": Fingerprinter().of_documents,
    "tokens": lambda docs: bpe.encode(docs, bpe.read_ranks(VOCABULARY_FILE)),
    "toxicity": scored_by_own_chain,
    "language": lambda docs: language.detect_languages(
        docs, language.train_filters(docs)
    ),
}
PER_DOCUMENT_TRANSFORMS = {
    "quality": lambda docs: perplexity.classify_quality(
        docs, perplexity.train(docs), passes=2
    ),
    "mix": lambda docs: plan_standard_mix(docs).usage(),
    "passages": remove_repeated_passages,
    "exact": exact_duplicates,
    "near": near_duplicates,
    "licenses": scan_licenses,
}


@pytest.fixture(scope="module")
def awkward(spark):
    ids, texts, langs, sources = zip(*ROWS)
    documents = corpus(spark, texts, ids, lang=langs, source=sources)
    return documents.select(
        *(F.lit("x").alias(name) for name in CONFLICTING_COLUMNS.split()), "*"
    )


def test_assigns_unique_doc_ids(awkward):
    actual = collect_sorted_rows(assign_doc_ids(awkward), "doc_id", "lang")
    assert actual[:4] == [(1, "en"), (2, "de"), (3, "de"), (4, None)]
    assert MIN_GENERATED_ID <= actual[4][0] < actual[5][0] and len(actual) == 6


@pytest.mark.parametrize("name", PER_ROW_TRANSFORMS | PER_DOCUMENT_TRANSFORMS)
def test_operator_returns_one_result_per_row_or_document(awkward, name):
    operator = (PER_ROW_TRANSFORMS | PER_DOCUMENT_TRANSFORMS)[name]
    expected_df = awkward if name in PER_ROW_TRANSFORMS else assign_doc_ids(awkward)
    result_df = operator(awkward)
    empty_result_df = operator(awkward.where("doc_id < 0"))
    assert [row[:1] for row in collect_sorted_rows(result_df)] == collect_sorted_rows(
        expected_df, "doc_id"
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize(
    "name, rows",
    [("toxicity", 8), ("exact_dedup", 4), ("near_dedup", 6), ("mixing", 5), ("bpe", 8)],
)
def test_stage_handles_edge_cases_and_empty_input(spark, awkward, name, rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, awkward, get_sample_path())
    assert len(result_df.collect()) == rows
    assert name == "bpe" or result_df.dtypes == awkward.dtypes
    assert stage(spark, awkward.where("doc_id < 0"), get_sample_path()).collect() == []
