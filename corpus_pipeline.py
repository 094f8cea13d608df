"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents for training.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output. All stages except
the last preserve the input columns. Null text is treated as empty, empty input gives empty output,
and duplicate or missing ids are handled as described in `llm.corpus.assign_doc_ids`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import bpe
from lakemart.llm.corpus import read_documents, text_or_empty
from lakemart.llm.exact_dedup import drop_exact_duplicates
from lakemart.llm.near_dedup import drop_near_duplicates
from lakemart.llm.queries import (
    VOCABULARY_FILE,
    train_standard_chain,
    plan_standard_mix,
)
from lakemart.llm.steps import stored
from lakemart.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier chain trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_standard_chain(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard source mix in order; a document sampled twice appears twice."""
    return plan_standard_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, `n_tokens` and whether decoding reproduces its text."""
    text_hash = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return bpe.round_trip(docs, bpe.read_ranks(VOCABULARY_FILE), text_hash).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
