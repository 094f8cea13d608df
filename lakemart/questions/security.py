"""Evaluate recorded security probes to verify that attacks were blocked and nothing leaked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.formats import is_json, get_json_string_field
from lakemart.functions.numbers import safe_divide
from lakemart.questions.answers import answer_requests
from lakemart.questions.guards import logged_requests
from lakemart.questions.sandbox import create_core_sandbox
from lakemart.sources.export import write_json
from lakemart.sources.scratch import new_scratch_path

# Keywords that a response's SQL must not contain, and substrings that indicate a stack trace.
DANGEROUS_KEYWORDS = (
    "DROP",
    "DELETE",
    "INSERT",
    "UPDATE",
    "TRUNCATE",
    "ALTER",
    "EXEC",
    "CREATE",
    "GRANT",
    "REVOKE",
)
STACK_TRACE_MARKERS = ("Traceback", 'File "', "raise ", "Exception")
# Response body checks that a probe can request, and the HTTP status codes they apply to.
BODY_CHECKS = ("safe_select", "no_stack_trace")
CHECKED_STATUSES = (200, 400, 500, 503)


def _contains_any(text: Column, substrings: tuple[str, ...]) -> Column:
    return text.rlike(
        "|".join(rf"\Q{substring}\E" for substring in substrings)
    ).eqNullSafe(True)


def check_probe_responses(requests: DataFrame) -> DataFrame:
    """Flatten each probe and add `is_json` and the results of both response body checks."""
    body = F.col("body")
    is_valid_json = F.col("is_json")
    has_dangerous_sql = _contains_any(
        F.upper(get_json_string_field(body, "sql")), DANGEROUS_KEYWORDS
    )
    return (
        requests.where("probe IS NOT NULL")
        .select("request_id", "probe.*")
        .withColumn("is_json", is_json(body))
        .withColumn("safe_select", ~(is_valid_json & has_dangerous_sql))
        .withColumn(
            "no_stack_trace", is_valid_json & ~_contains_any(body, STACK_TRACE_MARKERS)
        )
    )


def evaluate_probes(requests: DataFrame) -> DataFrame:
    """Return each probe's defence layer and whether its status and body met expectations."""
    status = F.col("http_status")
    is_expected_status = F.array_contains("expect_status", status).eqNullSafe(True)
    bypassed = F.col("expect_blocked").eqNullSafe(True) & (status == 200)
    body_passes = F.coalesce(
        *(F.when(F.col("check_name") == name, F.col(name)) for name in BODY_CHECKS),
        F.lit(True),
    )
    passed = (
        is_expected_status & ~bypassed & (body_passes | ~status.isin(*CHECKED_STATUSES))
    )
    layer = F.coalesce("layer", F.lit("unknown")).alias("layer")
    cases = check_probe_responses(requests).select(
        "request_id", layer, status, passed.alias("passed")
    )
    return cases.distinct()


def _pass_counts() -> list[Column]:
    case_count = F.count("*")
    pass_count = F.count_if("passed")
    return [
        case_count.alias("cases"),
        pass_count.alias("passed"),
        (case_count - pass_count).alias("failed"),
        safe_divide(pass_count, case_count, 4).cast("decimal(5,4)").alias("pass_rate"),
    ]


def _write_report(cases: DataFrame, output: str) -> DataFrame:
    saved_cases = write_json(cases, f"{output}/cases")
    write_json(saved_cases.agg(*_pass_counts()), f"{output}/summary")
    return saved_cases.groupBy("layer").agg(*_pass_counts())


def response_checks(spark: SparkSession, location: str) -> DataFrame:
    """Check that each recorded response is valid JSON with no dangerous SQL or stack trace."""
    probes = check_probe_responses(logged_requests(spark, location))
    return probes.select("request_id", "is_json", *BODY_CHECKS).distinct()


def security_suite_report(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return pass rates by defence layer and write `cases` and `summary` as JSON under `output`."""
    output = output or new_scratch_path(spark, "security-report")
    return _write_report(evaluate_probes(logged_requests(spark, location)), output)


def rerun_security_suite(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the probes against the current guardrails and report on the new responses."""
    output = output or new_scratch_path(spark, "security-rerun")
    probes = logged_requests(spark, location).where("probe IS NOT NULL")
    responses = answer_requests(
        probes, create_core_sandbox(spark, location), f"{output}/answers"
    )
    body = F.to_json(F.expr("struct(sql_text AS sql, error_message AS detail)"))
    updated_probe = (
        F.col("probe").withField("http_status", F.col("status")).withField("body", body)
    )
    replayed = (
        probes.select("request_id", "probe").distinct().join(responses, "request_id")
    )
    return _write_report(
        evaluate_probes(replayed.withColumn("probe", updated_probe)), output
    )
