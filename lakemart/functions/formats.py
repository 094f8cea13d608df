"""Column expressions for JSON parsing and for JSON and CSV serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON writer would otherwise omit nulls and truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark's JSON reader would otherwise accept single quotes, NaN and Infinity.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object keyed by column name, including nulls."""
    return F.to_json(F.struct(*columns), LOSSLESS_JSON_OPTIONS)


def _parse_wrapped_json(prefix: str, text: Column, suffix: str, schema: str) -> Column:
    return F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. The text is therefore
    wrapped and parsed twice, as an array element and as an object member: only a single complete
    value lets the parser reach the end of both documents.
    """
    schema = "closed boolean, _corrupt_record string"

    def parses_fully(prefix: str, suffix: str) -> Column:
        parsed = _parse_wrapped_json(
            '{"value":' + prefix, text, suffix + ',"closed":true}', schema
        )
        return parsed.eqNullSafe(F.struct(F.lit(True), F.lit(None).cast("string")))

    return parses_fully("[", "]") & parses_fully('{"member":', "}")


def get_json_string_field(document: Column, name: str) -> Column:
    """Extract a top-level field from a JSON object; return null unless it is a string."""

    def parse_field_as(sql_type: str) -> Column:
        schema = f"value struct<`{name}`: {sql_type}>"
        return _parse_wrapped_json('{"value":', document, "}", schema)["value"][name]

    # Check the type first: a non-string field parsed as a string would return its raw JSON.
    return F.when(
        F.schema_of_variant(parse_field_as("variant")) == "STRING",
        parse_field_as("string"),
    )


def to_csv_record(*columns: Column) -> Column:
    """Serialize the columns as a CSV record, quoting only fields with a comma, quote or LF."""

    def format_field(column: Column) -> Column:
        text = F.coalesce(column.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, columns))
