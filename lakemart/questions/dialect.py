"""Translate the few standard SQL constructs that have different syntax in Spark SQL."""

import re

_DIALECT_PATTERN = re.compile(
    r"""
      (?P<literal> '[^']*' )
    | (?P<kept> "[^"]*" | `[^`]*` | --[^\n]* | /\*.*?\*/ )
    | \b (?: OFFSET \s+ (?P<before> \d+ ) \s+ (?: ROWS? \s+ )? )?
         (?P<fetch> FETCH \s+ (?: FIRST | NEXT ) \s+ (?: (?P<count> \d+ ) \s+ )? ROWS? \s+ ONLY ) \b
    | \b (?P<offset> OFFSET \s+ \d+ ) \s+ ROWS? \b
    | \b (?P<double> DOUBLE ) \s+ PRECISION \b
    | \b (?: CHAR (?: ACTER )? \s+ VARYING | VARCHAR ) \b (?P<sized> \s* \( )?
    """,
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)


def _translate_match(form: re.Match) -> str:
    if form["literal"]:
        return form["literal"].replace("\\", "\\\\")
    if form["fetch"]:
        limit = f"LIMIT {form['count'] or 1}"
        return f"{limit} OFFSET {form['before']}" if form["before"] else limit
    text_type = "VARCHAR(" if form["sized"] else "STRING"
    return form["kept"] or form["offset"] or form["double"] or text_type


def to_spark_dialect(statement: str) -> str:
    """Translate FETCH FIRST, OFFSET n ROWS and standard type names to Spark SQL, and escape
    backslashes in string literals so that Spark reads them literally."""
    return _DIALECT_PATTERN.sub(_translate_match, statement)
