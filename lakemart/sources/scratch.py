"""Helpers for scratch storage shared by all executors and for small literal DataFrames."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.sources.files import Folder, to_json

COMPRESSION = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakemart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/lakemart/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_read_back(
    rows: DataFrame, path: str, partition_by: str | None
) -> DataFrame:
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for reuse.

    The copy survives executor loss and gives Spark accurate size statistics for join planning.
    """
    return _write_and_read_back(
        rows, new_scratch_path(rows.sparkSession, label), partition_by
    )


@contextmanager
def materialized(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Context manager version of `materialize` that deletes the copy on exit."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_read_back(rows, folder, partition_by)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. Missing fields are null."""
    records = list(records)
    parsed = F.from_json(
        F.lit(to_json(records)), f"array<struct<{ddl}>>", {"mode": "FAILFAST"}
    )
    df = spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
    # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
    return df if records else df.limit(0)


def read_json(spark: SparkSession, folder: Folder, name: str, ddl: str) -> DataFrame:
    """Read the JSON records at `folder / name`, or return an empty DataFrame if it is missing."""
    if not folder.has(name):
        return create_literal_df(spark, [], ddl)
    return spark.read.schema(ddl).json(folder / name)
