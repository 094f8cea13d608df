"""Read Parquet extracts from the source systems.

Extract schemas drift: columns may be missing, added, renamed or typed differently. Each extract
is conformed to the feed's raw schema, in which every business column is a string.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakemart.functions.dates import batch_time
from lakemart.model.feeds import Feed, Field, FieldKind
from lakemart.operators.rows import union_all
from lakemart.session import SPARK_ERRORS
from lakemart.sources.files import Folder, literal_path, path_of

R = TypeVar("R")

# Alternative source column names, accepted in addition to the staged and raw names.
_COLUMN_ALIASES = {
    "shipped_dt": "transaction_shipped_dt",
    "delivery_dt": "transaction_delivery_dt",
    "shipment_status": "transaction_shipment_status",
}


def find_extracts(
    spark: SparkSession, landing: Folder, subpaths: Iterable[str]
) -> list[str]:
    """Recursively list the .parquet files at the given subpaths of the landing directory."""
    paths = [
        literal_path(landing / subpath) for subpath in subpaths if landing.has(subpath)
    ]
    if not paths:
        return []
    files_df = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return sorted(path_of(uri) for uri in files_df.inputFiles())


def run_with_bisection(
    files: Sequence[str], operation: Callable[[Sequence[str]], R]
) -> tuple[list[R], dict[str, Exception]]:
    """Run `operation` on all files, recursively retrying each half after a Spark error.

    Returns the results of the successful groups and the error for each file that fails on its
    own. Compatible files take one attempt; isolating a bad file among thousands takes a few more.
    """
    if not files:
        return [], {}
    try:
        return [operation(files)], {}
    except SPARK_ERRORS as error:
        if len(files) == 1:
            return [], {files[0]: error}
    left_results, left_errors = run_with_bisection(files[: len(files) // 2], operation)
    right_results, right_errors = run_with_bisection(
        files[len(files) // 2 :], operation
    )
    return left_results + right_results, left_errors | right_errors


def read_extracts(spark: SparkSession, feed: Feed, files: Sequence[str]) -> DataFrame:
    """Read extracts of any schema as raw rows, with `file_uri` and `file_row` lineage columns."""
    dfs, errors = run_with_bisection(
        files, lambda group: read_compatible_extracts(spark, feed, group)
    )
    if errors:
        raise next(iter(errors.values()))
    return union_all(dfs)


def read_compatible_extracts(
    spark: SparkSession, feed: Feed, files: Sequence[str]
) -> DataFrame:
    """Like `read_extracts`, but the files must have no conflicting column types."""
    extract_df = spark.read.parquet(*map(literal_path, files), mergeSchema=True)
    lineage_columns = {
        "file_uri": F.col("_metadata.file_path"),
        "file_row": F.col("_metadata.row_index"),
    }
    columns = map_raw_columns(extract_df.schema, feed) | lineage_columns
    return extract_df.select(*(column.alias(name) for name, column in columns.items()))


def map_raw_columns(source_schema: StructType, feed: Feed) -> dict[str, Column]:
    """Map raw columns to source expressions. Missing columns are null and extra ones are dropped.

    A null `batch_dt` falls back to the timestamp parsed from the batch ID, then to `staged_at`.
    """
    source_types = {field.name: field.dataType for field in source_schema}
    columns = {
        name: (F.col(name) if name in source_types else F.lit(None)).try_cast(sql_type)
        for name, sql_type in feed.raw.columns.items()
    }
    for field in feed.fields:
        # Files that are read together may use different aliases for the same column.
        aliases = dict.fromkeys(
            [field.name, _COLUMN_ALIASES.get(field.name), field.raw_name]
        )
        if candidates := [
            _cast_to_string(F.col(name), source_types[name], field)
            for name in aliases
            if name in source_types
        ]:
            columns[field.raw_name] = F.coalesce(*candidates)
    timestamps = (
        columns["batch_dt"],
        batch_time(columns["batch_id"]),
        columns["staged_at"],
    )
    columns["batch_dt"] = F.coalesce(*timestamps)
    return columns


def _cast_to_string(value: Column, data_type: DataType, field: Field) -> Column:
    """Cast a value to a string that staging parses back to the same value. NaN becomes null."""
    if isinstance(data_type, StringType):
        return value
    string_value = value.cast("string")
    if field.kind is FieldKind.DATE and isinstance(
        data_type, (TimestampType, TimestampNTZType)
    ):
        return value.cast("date").cast("string")
    if not isinstance(data_type, FractionalType):
        return string_value
    if field.kind in (FieldKind.MONEY, FieldKind.PERCENT):
        normalized = value.try_cast("decimal(38,2)")
    else:
        # Staging ignores the decimal point in counts, so it would parse "2.0" as 20.
        normalized = F.when(value.try_cast("bigint") == value, value.try_cast("bigint"))
    return F.when(~F.isnan(value), F.coalesce(normalized.cast("string"), string_value))
