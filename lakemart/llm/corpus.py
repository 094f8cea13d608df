"""Corpus readers, and the document id and text handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.rows import first_per_key

WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
MIN_GENERATED_ID = 2**62
# Broadcasting ten million ids builds a hash table of about 250 MB.
MAX_BROADCAST_IDS = 10_000_000

_ROWS_PER_TASK = 10_000


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """The table `documents.parquet` in a folder. A small one is dealt out over all cores."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(documents.inputFiles()) < num_cores
        and documents.count() < num_cores * _ROWS_PER_TASK
    ):
        return documents.repartition(num_cores, "doc_id")
    return documents


def read_labels(spark: SparkSession, location: str) -> DataFrame:
    """The table `labels.parquet` in a folder: `quality` and `toxic`, 0 or 1, for some documents."""
    return spark.read.parquet(f"{location}/labels.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def contents(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the task input: `doc_id`, the text's UTF-8 bytes as `content`, and `extra_cols`."""
    content = text_or_empty().cast("binary").alias("content")
    return documents.select(F.col("doc_id").cast("long"), content, *extra_cols)


def assign_doc_ids(documents: DataFrame) -> DataFrame:
    """Return the documents with a unique, non-null `doc_id`.

    A missing `doc_id` is generated from the hash of the text. Generated ids are at least 2**62,
    so they sort after the supplied ids. Rows are deduplicated by id, keeping the row whose text
    sorts first. If the ids are already valid, the check scans only the `doc_id` column.
    """
    invalid_ids = (
        documents.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    )
    if invalid_ids.isEmpty():
        return documents
    generated_id = (
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + MIN_GENERATED_ID
    )
    with_ids = documents.withColumn("doc_id", F.coalesce("doc_id", generated_id))
    struct_df = with_ids.select(F.struct("*").alias("row"))
    order_by = F.asc_nulls_last("row.text"), F.col("row").cast("string")
    return first_per_key(struct_df, ["row.doc_id"], *order_by).select("row.*")


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose `doc_id` is in `ids`, broadcasting a small id set to avoid a shuffle."""
    ids = ids.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return documents.join(
        F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi"
    )


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `ids`, preserving the column order."""
    excluded = ids.select(F.col("doc_id").alias("unwanted"))
    return documents.join(
        excluded, documents["doc_id"] == excluded["unwanted"], "left_anti"
    )
