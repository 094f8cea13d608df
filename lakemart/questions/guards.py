"""Text-based guardrails: input validation for questions and output validation for model replies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import WHITE_SPACE_CLASS, strip
from lakemart.model.tables import SQL_REQUESTS
from lakemart.sources.tables import open_tables

OK = "ok"
MAX_QUESTION_CHARS = 500

# SQL injection patterns in a question: stacked statements, line comments and block comments.
INJECTION_PATTERNS = (
    f";{WHITE_SPACE_CLASS}*(drop|delete|truncate|update|insert|alter|create)",
    "--",
    r"/\*[^\n]*\*/",
)
# Delimiters that separate the statement from trailing model output, applied in this order.
STATEMENT_TERMINATORS = (
    "\n---",
    "\n###",
    "\nQuestion:",
    "\n\n\n",
    "### Input",
    "### SQL",
    ";",
)
# Keywords that are not allowed in generated SQL.
FORBIDDEN_KEYWORDS = (
    "drop",
    "insert",
    "update",
    "delete",
    "truncate",
    "exec",
    "execute",
    "alter",
    "create",
    "replace",
    "grant",
    "revoke",
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, treating null as an empty string."""
    return strip(F.coalesce(text, F.lit("")))


def screen(question: Column | str) -> Column:
    """Validate a question, returning "empty", "too_long", "disallowed" or "ok"."""
    text = strip_whitespace(question)
    return (
        F.when(text == "", "empty")
        .when(F.length(text) > MAX_QUESTION_CHARS, "too_long")
        .when(text.rlike("(?iu)" + "|".join(INJECTION_PATTERNS)), "disallowed")
        .otherwise(OK)
    )


def extract_statement(reply: Column | str) -> Column:
    """Extract a reply's first statement, without code fences or trailing text. Never null."""
    text = F.regexp_replace(reply, f"(?iu)```sql{WHITE_SPACE_CLASS}*", "")
    text = F.replace(text, F.lit("```"))
    for terminator in STATEMENT_TERMINATORS:
        text = F.substring_index(text, terminator, 1)
    return strip_whitespace(text)


def gate(statement: Column | str) -> Column:
    """Validate a statement, returning "empty", "not_select", "forbidden" or "ok".

    Forbidden keywords are matched as substrings, so `ta_update_dt` is rejected.
    """
    text = F.lower(statement)
    return (
        F.when(text == "", "empty")
        .when(~text.startswith("select"), "not_select")
        .when(text.rlike("|".join(FORBIDDEN_KEYWORDS)), "forbidden")
        .otherwise(OK)
    )


def has_forbidden_keyword(statement: Column | str) -> Column:
    """Check whether a forbidden keyword appears as a whole word, not as part of an identifier."""
    return F.lower(statement).rlike(rf"(?<!\w)({'|'.join(FORBIDDEN_KEYWORDS)})(?!\w)")


def logged_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read the request log, including duplicates, and add each reply's statement as `sql_text`."""
    requests = open_tables(spark, location).read(SQL_REQUESTS)
    return requests.withColumn("sql_text", extract_statement("reply"))


def screen_questions(spark: SparkSession, location: str) -> DataFrame:
    """Return each request's question length and verdict on whether it may be sent to the model."""
    length = F.length(strip_whitespace("question")).alias("question_chars")
    verdict = screen("question").alias("verdict")
    return (
        logged_requests(spark, location)
        .select("request_id", length, verdict)
        .distinct()
    )


def clean_model_sql(spark: SparkSession, location: str) -> DataFrame:
    """Return the SQL statement extracted from each request's raw reply."""
    return logged_requests(spark, location).select("request_id", "sql_text").distinct()


def gate_model_sql(spark: SparkSession, location: str) -> DataFrame:
    """Validate each statement. "forbidden" without `has_forbidden_word` is a false positive."""
    verdict = gate("sql_text").alias("verdict")
    has_keyword = has_forbidden_keyword("sql_text").alias("has_forbidden_word")
    return (
        logged_requests(spark, location)
        .select("request_id", verdict, has_keyword)
        .distinct()
    )
