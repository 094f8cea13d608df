"""Compare query results by value without sorting, shuffling or collecting their rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakemart.functions.formats import to_json_object

# SHA-256 row hashes are summed in four chunks of 15 hex digits.
_HASH_CHUNKS = 4
_HASH_CHUNK_DIGITS = 15
# Scales for typical, very large and very small values. Any double a decimal can hold fits one.
_DECIMAL_SCALES = (18, 0, 38)


class Fingerprint(NamedTuple):
    """Row count and digest that identify a result as a multiset of rows."""

    rows: int
    digest: str


def _normalize_number(number: Column) -> Column:
    return F.regexp_replace(number.try_cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1")


def _to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Encode a value as a canonical string, so 3 matches 3.00 but not "3"."""
    if isinstance(data_type, (FloatType, DoubleType)):
        decimals = (value.try_cast(f"decimal(38,{scale})") for scale in _DECIMAL_SCALES)
        lossless_strings = (
            F.when(d.cast(data_type) == value, _normalize_number(d)) for d in decimals
        )
        type_tag = "number"
        text = F.coalesce(*lossless_strings, value.cast("string"))
    elif isinstance(data_type, NumericType):
        type_tag = "number"
        text = _normalize_number(value)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        type_tag, text = "timestamp", value.cast("string")
    elif isinstance(data_type, (ArrayType, MapType, StructType, BinaryType)):
        type_tag = "json"
        text = F.when(value.isNotNull(), to_json_object(value.alias("value")))
    else:
        type_tag = data_type.typeName()
        text = value.cast("string")
    length_prefixed = F.concat(
        F.lit(type_tag), F.length(text).cast("string"), F.lit(":"), text
    )
    return F.coalesce(length_prefixed, F.lit("null"))


def fingerprint(result: DataFrame) -> Fingerprint:
    """Count rows and sum their hashes in a single-pass aggregation that returns one row.

    Row order and column names are ignored; column count and position matter. Comparison is
    null-safe and numbers compare by value. All empty results have the same fingerprint. The
    collision probability is about 2^-240.
    """
    positional_df = result.toDF(*(f"c{index}" for index in range(len(result.columns))))
    canonical_values = [
        _to_canonical_string(F.col(field.name), field.dataType)
        for field in positional_df.schema
    ]
    hashes_df = positional_df.select(
        F.sha2(F.concat_ws(",", *canonical_values), 256).alias("hash")
    )
    chunk_sum_exprs = (
        f"sum(CAST(conv(substr(hash, {start}, {_HASH_CHUNK_DIGITS}), 16, 10) AS decimal(28,0)))"
        for start in range(1, _HASH_CHUNKS * _HASH_CHUNK_DIGITS, _HASH_CHUNK_DIGITS)
    )
    row_count, *chunk_sums = hashes_df.selectExpr("count(*)", *chunk_sum_exprs).first()
    return Fingerprint(
        row_count, "-".join(f"{int(total or 0):x}" for total in chunk_sums)
    )
