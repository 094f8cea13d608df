"""Text-to-SQL jobs that run on the star schema after publishing it from the core tables."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.jobs.star import build_star_snapshot
from lakemart.model.tables import STAR_REQUESTS
from lakemart.questions.answers import answer_requests
from lakemart.questions.evaluation import Evaluation
from lakemart.questions.sandbox import Limits, create_star_sandbox
from lakemart.questions.schema_notes import list_joins_and_values, render_schema_notes
from lakemart.sources.files import Folder
from lakemart.sources.scratch import new_scratch_path
from lakemart.sources.tables import open_tables


def star_question_answers(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Answer the logged questions against the star schema using their recorded model replies.

    Responses, including result rows or error messages, are written as JSON under `output`.
    """
    sandbox = create_star_sandbox(
        build_star_snapshot(spark, location).warehouse, limits
    )
    requests = open_tables(spark, location).read(STAR_REQUESTS)
    responses = answer_requests(
        requests, sandbox, output or new_scratch_path(spark, "answers")
    )
    return responses.drop("rows_path", "error_message")


def star_evaluation_report(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Report each model's accuracy by category on the logged questions that have gold SQL."""
    sandbox = create_star_sandbox(
        build_star_snapshot(spark, location).warehouse, limits
    )
    evaluation = Evaluation(spark, output or new_scratch_path(spark, "evaluation"))
    evaluation.run(open_tables(spark, location).read(STAR_REQUESTS), sandbox)
    return evaluation.summarise()


def star_schema_notes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the full notes to `<output>/schema_notes.txt`; return join keys and column values."""
    star = build_star_snapshot(spark, location)
    folder = Folder(spark, output or new_scratch_path(spark, "notes"))
    folder.add_text("schema_notes.txt", render_schema_notes(star))
    return list_joins_and_values(star)
