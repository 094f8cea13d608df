"""Helpers that materialise intermediate results, bounding a job's disk usage by its largest step.

Each step is written to storage shared by all executors. Losing an executor then only reruns tasks
of the current step, and the shuffle files of completed steps can be deleted immediately.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.scratch import new_scratch_path, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads them back."""
    return _write(rows, new_scratch_path(rows.sparkSession, label))


def materialise_bucketed(
    rows: DataFrame, label: str, bucket_column: str, num_buckets: int
) -> DataFrame:
    """Like `stored`, but bucketed so that joining or grouping on `bucket_column` avoids a shuffle.

    Spark only reads bucketing metadata from its catalog. The table is registered as external, so
    the files and the DataFrame remain usable after it is dropped.
    """
    spark = rows.sparkSession
    table_name = f"lakemart_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").bucketBy(num_buckets, bucket_column)
    writer.saveAsTable(
        table_name, path=new_scratch_path(spark, label), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materialises DataFrames in a temporary directory deleted on exit."""
    step_ids = count()
    with temporary_folder(spark, "interim") as temp_dir:
        yield lambda rows: _write(rows, f"{temp_dir}/{next(step_ids)}")
