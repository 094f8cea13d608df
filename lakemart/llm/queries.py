"""Queries that run each operator with production settings on a directory's `documents` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import bpe, language, perplexity, toxicity
from lakemart.llm.corpus import filter_by_ids, read_documents, read_labels
from lakemart.llm.exact_dedup import exact_duplicates
from lakemart.llm.licenses import scan_licenses
from lakemart.llm.minhash import MinHash
from lakemart.llm.mixing import MixPlan, round_robin_weights, plan_mix
from lakemart.llm.near_dedup import near_duplicates
from lakemart.llm.passage_dedup import remove_repeated_passages

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with round-robin source weights 5, 2, 1 and at most 2 epochs."""
    return plan_mix(
        documents, round_robin_weights(5, 2, 1), budget_ratio=1.5, max_epochs=2
    )


def train_standard_chain(
    spark: SparkSession, location: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the `labels` table for two categories: spam, then toxic."""
    labels = read_labels(spark, location).selectExpr(
        "doc_id", "quality = 0 AS spam", "toxic"
    )
    return toxicity.train_chain(
        read_documents(spark, location), labels, ("spam", "toxic")
    )


def quality_by_perplexity(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, training on all good, non-toxic texts."""
    documents = read_documents(spark, location)
    reference_labels = read_labels(spark, location).where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return perplexity.classify_quality(
        documents, perplexity.train(filter_by_ids(documents, reference_labels))
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words the standard mix uses per document, with its source's target."""
    return plan_standard_mix(read_documents(spark, location)).usage()


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 100 bytes."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_passages(read_documents(spark, location), length=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's canonical document."""
    groups = exact_duplicates(read_documents(spark, location))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a similarity threshold of 0.85."""
    return near_duplicates(read_documents(spark, location), MinHash(percent=85))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the known licences detected in each document and the resulting usage terms."""
    return scan_licenses(read_documents(spark, location))


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(VOCABULARY_FILE)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(read_documents(spark, location), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its `rejected` flag."""
    return toxicity.classify(
        read_documents(spark, location), train_standard_chain(spark, location)
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language using filters trained on a 75% split of the documents."""
    documents = read_documents(spark, location)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language.detect_languages(
        documents, language.train_filters(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
