"""Exact deduplication using a tree merge of sorted runs of digests. Uses no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.corpus import (
    WHITESPACE,
    filter_by_ids,
    assign_doc_ids,
    text_or_empty,
    exclude_by_ids,
)
from lakemart.llm.steps import interim_steps, stored
from lakemart.session import get_shuffle_partitions

# To guard against digest collisions, the length and a second, independent hash must also match.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]


def _normalised_text() -> Column:
    return F.regexp_replace(text_or_empty(), WHITESPACE, " ").alias("text")


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge every `fan_in` adjacent runs into one, with one entry per deduplication key.

    Merged runs are partitioned by digest, so even the final run is spread across tasks.
    Taking the minimum of a struct forces a sort-based aggregation, which streams the sorted
    rows instead of building a hash table.
    """
    parent_run = F.expr(f"run DIV {fan_in}").alias("run")
    return runs.groupBy(parent_run, *_DEDUP_KEY).agg(
        F.min(F.struct("keep_id"))["keep_id"].alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )


def merge_runs(runs: DataFrame, run_count: int, fan_in: int) -> DataFrame:
    """Repeatedly merge the runs numbered 0 to `run_count` - 1 until one remains."""
    if fan_in < 2:
        raise ValueError("A merge takes two runs at least.")
    while True:
        runs = _merge_round(runs, fan_in)
        run_count = -(-run_count // fan_in)
        if run_count == 1:
            return runs.drop("run")


def _check_hash_collisions(documents: DataFrame, groups: DataFrame) -> None:
    """Raise if a group's texts differ. Partial aggregation emits two texts per group and task."""
    dupes = groups.where("group_size > 1").select("doc_id", "keep_id")
    texts = (
        filter_by_ids(documents, dupes)
        .select("doc_id", _normalised_text())
        .join(dupes, "doc_id")
    )
    compared = texts.groupBy("keep_id").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if collision := compared.where("differ").agg(F.min("keep_id")).dropna().first():
        raise RuntimeError(
            f"Different texts share all digests of document {collision[0]}."
        )


def exact_duplicates(
    documents: DataFrame, fan_in: int = 4, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text `digest` for each document.

    Texts are duplicates if they are identical after collapsing consecutive ASCII whitespace to
    one space; null is treated as empty. The smallest id in each group is kept. Rows that share
    a `doc_id` count once.

    Each partition starts as a run of digests. Every round merges `fan_in` runs at a time (2 gives
    a binomial tree), so a duplicate group has one entry per run regardless of its size. Finally,
    only the texts of the duplicates are compared byte for byte, to rule out hash collisions.
    """
    documents = assign_doc_ids(documents)
    run_count = get_shuffle_partitions(documents.sparkSession)
    entries = documents.select("doc_id", _normalised_text()).select(
        "doc_id",
        digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("witness"),
        (F.spark_partition_id() % run_count).alias("run"),
    )
    with interim_steps(documents.sparkSession) as materialise:
        # Materialise the entries so that run assignments are stable across task retries.
        entries = materialise(entries)
        leaves = entries.withColumnRenamed("doc_id", "keep_id").withColumn(
            "group_size", F.lit(1)
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        groups = entries.join(merge_runs(leaves, run_count, fan_in), _DEDUP_KEY)
        groups = stored(
            groups.select("doc_id", "keep_id", "group_size", is_kept, "digest"),
            "copies",
        )
    _check_hash_collisions(documents, groups)
    return groups


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents using `exact_duplicates`, preserving all columns."""
    documents = assign_doc_ids(documents)
    return exclude_by_ids(documents, exact_duplicates(documents).where("NOT kept"))
