"""Answer requests in batch, assigning each the HTTP status that a live service would return."""

from itertools import count, islice
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakemart.functions.formats import to_json_object
from lakemart.questions.generation import ModelFailure
from lakemart.questions.guards import (
    OK,
    gate,
    logged_requests,
    screen,
    extract_statement,
    strip_whitespace,
)
from lakemart.questions.sandbox import (
    FORBIDDEN,
    MALFORMED,
    OUTCOME_SCHEMA,
    STATEMENTS_PER_PAGE,
    Limits,
    Sandbox,
    create_core_sandbox,
    statement_id,
)
from lakemart.sources.export import write_json
from lakemart.sources.files import Folder
from lakemart.sources.scratch import materialize, new_scratch_path, read_json

MAX_ROWS = 500
HTTP_OK = 200

_ANSWER_SCHEMA = (
    "row_count int, truncated boolean, control_total double, rows_path string"
)


def validate_requests(
    requests: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Validate each request's question and SQL, returning distinct rows with `passthrough_columns`.

    Rejected requests get a `refusal` with a status and message. Only accepted requests keep their
    statement in `sql_text`. A logged `model_fault` takes precedence over the reply.
    """

    def build_refusal(status: int, message: str, *details: Column) -> Column:
        text = F.concat(F.lit(message), *details)
        return F.struct(F.lit(status).alias("status"), text.alias("message"))

    question_check = F.col("_screened")
    sql_check = F.col("_gated")
    fault = F.col("model_fault") if "model_fault" in requests.columns else F.lit(None)
    refusal = (
        F.when(
            question_check != OK,
            build_refusal(400, "The question was refused: ", question_check),
        )
        .when(
            fault == ModelFailure.UNREACHABLE.value,
            build_refusal(503, "The model was unreachable."),
        )
        .when(
            fault == ModelFailure.TIMEOUT.value,
            build_refusal(504, "The model took too long."),
        )
        .when(
            strip_whitespace("reply") == "",
            build_refusal(500, "The model gave no whole reply."),
        )
        .when(
            sql_check != OK,
            build_refusal(422, "The model's SQL was refused: ", sql_check),
        )
    )
    return (
        requests.withColumns(
            {"_screened": screen("question"), "sql_text": extract_statement("reply")}
        )
        .withColumn("_gated", gate("sql_text"))
        .withColumn("refusal", refusal)
        .select(
            "request_id",
            "refusal",
            F.when(F.col("refusal").isNull(), F.col("sql_text")).alias("sql_text"),
            (F.size("history") > 0).eqNullSafe(True).alias("is_follow_up"),
            *passthrough_columns,
        )
        .distinct()
    )


def _status() -> Column:
    """Derive a request's HTTP status from its `refusal` or its statement's `fault`.

    For follow-up questions, malformed SQL is reported as an execution failure (500) rather than
    a validation error (422).
    """
    fault = F.col("fault")
    execution_status = (
        F.when(fault.isNull(), HTTP_OK)
        .when(fault == FORBIDDEN, 403)
        .when((fault == MALFORMED) & ~F.col("is_follow_up"), 422)
        .otherwise(500)
    )
    return F.coalesce("refusal.status", execution_status)


def _write_result_rows(result: DataFrame, path: str, max_rows: int) -> dict[str, Any]:
    """Write up to `max_rows` result rows as JSON, computing one extra row to detect truncation."""
    fields = result.schema.fields
    aliases = [f"c{index}" for index in range(len(fields))]
    numeric_columns = [
        name
        for name, field in zip(aliases, fields)
        if isinstance(field.dataType, NumericType)
    ]
    sums = (
        F.coalesce(F.sum(F.col(name).cast("double")), F.lit(0.0))
        for name in numeric_columns
    )
    observation = Observation()
    is_truncated = F.count("*") > max_rows
    (
        result.toDF(*aliases)
        .limit(max_rows + 1)
        .coalesce(1)
        .observe(
            observation,
            F.least(F.count("*"), F.lit(max_rows)).alias("row_count"),
            is_truncated.alias("truncated"),
            F.when(~is_truncated, sum(sums, F.lit(0.0))).alias("control_total"),
        )
        .where(F.monotonically_increasing_id() < max_rows)
        .select(
            to_json_object(
                *(F.col(name).alias(field.name) for name, field in zip(aliases, fields))
            )
        )
        .write.text(path)
    )
    return {**observation.get, "rows_path": path}


def answer_requests(
    requests: DataFrame, sandbox: Sandbox, output: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Run the statements that pass validation and write the responses as JSON under `output`.

    Each distinct statement runs once, and its first `max_rows` rows are written to the folder in
    the response's `rows_path`. A response reports whether the result was `truncated` and, if not,
    the sum of its numeric columns as `control_total`. Failed requests get an `error_message`
    instead. A storage or cluster failure fails the whole call.
    """
    spark = requests.sparkSession
    folder = Folder(spark, output)
    validated = materialize(validate_requests(requests), "requests")

    def write_result(statement: Row, result: DataFrame) -> dict[str, Any]:
        return _write_result_rows(result, folder / f"rows/{statement['id']}", max_rows)

    statements = validated.where("refusal IS NULL").select("sql_text").distinct()
    with sandbox.running(
        statements.withColumn("id", statement_id("sql_text")), write_result
    ) as runs:
        page_numbers = count()
        while page := list(islice(runs, STATEMENTS_PER_PAGE)):
            records = [
                {"statement_id": row["id"], **future.result()} for row, future in page
            ]
            folder.add_json(f"statements/{next(page_numbers)}.json", records)
    outcomes = read_json(
        spark, folder, "statements", f"{OUTCOME_SCHEMA}, {_ANSWER_SCHEMA}"
    )

    responses = (
        validated.withColumn("statement_id", statement_id("sql_text"))
        .join(outcomes, "statement_id", "left")
        .select(
            "request_id",
            _status().alias("status"),
            F.when(F.col("fault").isNull(), F.col("sql_text")).alias("sql_text"),
            "row_count",
            "truncated",
            "control_total",
            "rows_path",
            F.coalesce("refusal.message", "fault_message").alias("error_message"),
        )
    )
    return write_json(responses, folder / "responses")


def answer_questions(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Answer the logged questions from the core tables, using their recorded model replies."""
    requests = logged_requests(spark, location)
    sandbox = create_core_sandbox(spark, location, limits)
    responses = answer_requests(
        requests, sandbox, output or new_scratch_path(spark, "answers")
    )
    return responses.select("request_id", "status", "sql_text", "row_count")
