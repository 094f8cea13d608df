"""Evaluate generated SQL against hand-written gold SQL by exact match and execution match."""

import threading
from collections.abc import Callable
from functools import cache, partial
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.formats import LOSSLESS_JSON_OPTIONS
from lakemart.functions.numbers import safe_divide
from lakemart.functions.text import WHITE_SPACE, WHITE_SPACE_CLASS
from lakemart.model.tables import SQL_REQUESTS
from lakemart.operators.fingerprint import fingerprint
from lakemart.operators.keys import add_shuffled_row_numbers
from lakemart.operators.lookup import join_lookup
from lakemart.questions.answers import MAX_ROWS, validate_requests
from lakemart.questions.faults import is_statement_error
from lakemart.questions.guards import logged_requests
from lakemart.questions.sandbox import (
    OUTCOME_SCHEMA,
    STATEMENTS_PER_PAGE,
    Limits,
    Sandbox,
    create_core_sandbox,
    statement_id,
)
from lakemart.session import SPARK_ERRORS
from lakemart.sources.export import write_json
from lakemart.sources.files import Folder, Journal
from lakemart.sources.scratch import (
    create_literal_df,
    materialize,
    new_scratch_path,
    read_json,
)

_PAIRS_SCHEMA = (
    "id bigint, category string, question string, sql string, model_name string, reply string,"
    f" history {SQL_REQUESTS.columns['history']}"
)
_MAX_CACHED_QUERIES = 10_000
_MEASUREMENT_SCHEMA = f"{OUTCOME_SCHEMA}, rows bigint, digest string"
_RESULTS_SCHEMA = (
    "request_id bigint, model_name string, category string, exact_match boolean,"
    " exec_match boolean, detail string, gold_rows bigint, generated_rows bigint"
)


def normalise_sql(statement: Column | str) -> Column:
    """Lowercase a statement, collapse its whitespace and strip trailing semicolons."""
    single_spaced = F.regexp_replace(F.lower(statement), f"{WHITE_SPACE_CLASS}+", " ")
    return F.rtrim(F.trim(single_spaced), F.lit(";"))


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON arrays of `{id, category, question, sql, model_name, reply}` as requests."""
    pairs = spark.read.json(path, _PAIRS_SCHEMA, multiLine=True, mode="FAILFAST")
    return pairs.withColumnsRenamed({"id": "request_id", "sql": "gold_sql"})


def _fingerprint_result(result: DataFrame) -> dict[str, Any]:
    try:
        return fingerprint(result)._asdict()
    except SPARK_ERRORS as error:
        if not is_statement_error(error):
            raise
        # If the first MAX_ROWS rows can be computed, the request still counts as answered; it just
        # has no fingerprint to compare.
        result.limit(MAX_ROWS).write.save(format="noop", mode="append")
        return {}


class _FingerprintCache:
    """Fingerprint semantically equal queries once, as correct SQL often has the gold SQL's plan."""

    def __init__(self) -> None:
        self._known: dict[int, tuple[DataFrame, threading.Lock, Callable[[], dict]]] = (
            {}
        )

    def __call__(self, result: DataFrame) -> dict[str, Any]:
        if len(self._known) >= _MAX_CACHED_QUERIES:
            self._known.clear()
        new_entry = (
            result,
            threading.Lock(),
            cache(partial(_fingerprint_result, result)),
        )
        cached_query, lock, get_fingerprint = self._known.setdefault(
            result.semanticHash(), new_entry
        )
        if not cached_query.sameSemantics(result):
            return _fingerprint_result(result)
        with lock:
            return get_fingerprint()


def _scores(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Score each pair. `outcomes` must cover all of the pairs' statements that were due to run."""
    for side, sql_column in (("generated", "sql_text"), ("gold", "gold_statement")):
        side_outcomes = outcomes.select(F.struct("*").alias(side))
        pairs = pairs.join(
            side_outcomes,
            statement_id(sql_column) == side_outcomes[side]["statement_id"],
            "left",
        )

    is_skipped = F.expr("refusal IS NOT NULL OR generated.fault IS NOT NULL")
    both_succeeded = F.expr("gold.digest IS NOT NULL AND generated.digest IS NOT NULL")
    rows_match = F.expr(
        "(gold.rows = generated.rows AND gold.digest = generated.digest) IS TRUE"
    )
    detail = (
        F.when(is_skipped, "skipped")
        .when(F.col("gold.digest").isNull(), "gold_sql_error")
        .when(rows_match, "rows_match")
        .otherwise("row_mismatch")
    )
    return pairs.select(
        "request_id",
        "model_name",
        F.coalesce("category", F.lit("unknown")).alias("category"),
        (~is_skipped & (normalise_sql("sql_text") == normalise_sql("gold_sql"))).alias(
            "exact_match"
        ),
        rows_match.alias("exec_match"),
        detail.alias("detail"),
        F.when(both_succeeded, F.col("gold.rows")).alias("gold_rows"),
        F.when(both_succeeded, F.col("generated.rows")).alias("generated_rows"),
    )


def _paginate_pairs(pairs: DataFrame, page_size: int) -> DataFrame:
    """Materialize pairs partitioned by `page`, with up to `page_size` distinct SQL pairs each."""
    gold_statement = F.when(
        F.col("refusal").isNull(), F.rtrim("gold_sql", F.lit(WHITE_SPACE + ";"))
    )
    pairs = materialize(pairs.withColumn("gold_statement", gold_statement), "pairs")
    pairs = pairs.withColumn("couple", F.xxhash64("sql_text", "gold_statement"))
    pair_hashes = add_shuffled_row_numbers(
        pairs.select("couple").distinct(), "number", ["couple"]
    )
    page_lookup = pair_hashes.selectExpr(
        "couple", f"(number - 1) DIV {page_size} AS page"
    )
    return materialize(
        join_lookup(pairs, page_lookup, ["couple"]), "pages", partition_by="page"
    )


class Evaluation:
    """A resumable evaluation that appends its results as JSON to an output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = Folder(spark, output)
        self._status = Journal(spark, self._folder / "status")

    def results(self) -> DataFrame:
        """Return one row for each pair scored so far."""
        return read_json(self._spark, self._folder, "results", _RESULTS_SCHEMA)

    def is_complete(self) -> bool:
        """Return whether the last run finished with a result for every input pair."""
        return self._status.latest().get("complete", False)

    def run(
        self,
        requests: DataFrame,
        sandbox: Sandbox,
        start_from: int | None = None,
        page_size: int = STATEMENTS_PER_PAGE,
    ) -> DataFrame:
        """Score the unscored pairs, starting at request id `start_from`, and return all results.

        Statements run in full and their results are fingerprinted. Pairs are assigned to pages
        once, and each page is scored and saved independently. A storage or cluster failure fails
        the call, and the next run picks up the unsaved pairs.
        """
        self._status.add({"complete": False})
        pairs = requests.where("gold_sql IS NOT NULL")
        selected = (
            pairs
            if start_from is None
            else pairs.where(F.col("request_id") >= start_from)
        )
        validated = self._unscored(
            validate_requests(selected, "model_name", "category", "gold_sql")
        )
        pending = _paginate_pairs(validated, page_size)
        exploded_sql = F.explode(F.array("sql_text", "gold_statement")).alias(
            "sql_text"
        )
        statements = (
            pending.where("refusal IS NULL").select("page", exploded_sql).distinct()
        )
        statements = statements.withColumn("id", statement_id("sql_text")).orderBy(
            "page"
        )

        self._save(pending.where("refusal IS NOT NULL"), [])
        get_fingerprint = _FingerprintCache()
        with sandbox.running(
            statements, lambda _, result: get_fingerprint(result)
        ) as runs:
            for page, page_runs in groupby(runs, lambda run: run[0]["page"]):
                outcomes = [
                    {"statement_id": row["id"], **future.result()}
                    for row, future in page_runs
                ]
                self._save(
                    pending.where(f"page = {page} AND refusal IS NULL"), outcomes
                )

        self._status.add(
            {"complete": start_from is None or self._unscored(pairs).isEmpty()}
        )
        return self.results()

    def summarise(self) -> DataFrame:
        """Write the `compute_accuracy` summary as JSON to a folder numbered after the last run."""
        path = self._folder / f"summary/{self._status.last_number()}"
        return write_json(compute_accuracy(self.results()), path)

    def _unscored(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self.results(), "request_id", "left_anti")

    def _save(self, pairs: DataFrame, outcomes: list[dict[str, Any]]) -> None:
        scores = _scores(
            pairs, create_literal_df(self._spark, outcomes, _MEASUREMENT_SCHEMA)
        )
        scores.write.options(**LOSSLESS_JSON_OPTIONS).json(
            self._folder / "results", mode="append"
        )


def compute_accuracy(results: DataFrame) -> DataFrame:
    """Compute each model's exact-match and execution accuracy, per category and overall."""
    is_overall = F.grouping("category") == 1
    pair_count = F.count("*")
    exact_matches = F.count_if("exact_match")
    exec_matches = F.count_if("exec_match")
    return (
        results.groupingSets(
            [["model_name", "category"], ["model_name"]], "model_name", "category"
        )
        .agg(
            is_overall.alias("is_overall"),
            pair_count.alias("pairs"),
            exact_matches.alias("exact_matches"),
            exec_matches.alias("exec_matches"),
            safe_divide(exact_matches, pair_count, 4)
            .cast("decimal(5,4)")
            .alias("exact_score"),
            safe_divide(exec_matches, pair_count, 4)
            .cast("decimal(5,4)")
            .alias("exec_score"),
        )
        .selectExpr(
            "model_name",
            "IF(is_overall, 'overall', 'category') AS scope",
            "IF(is_overall, 'all', category) AS category",
            "* EXCEPT (model_name, category, is_overall)",
        )
    )


def sql_exact_match(spark: SparkSession, location: str) -> DataFrame:
    """Compare generated and gold SQL as normalised text, without running either."""
    return (
        logged_requests(spark, location)
        .where("gold_sql IS NOT NULL")
        .select(
            "request_id",
            normalise_sql("sql_text").alias("generated_norm"),
            normalise_sql("gold_sql").alias("gold_norm"),
        )
        .distinct()
        .withColumn("exact_match", F.col("generated_norm") == F.col("gold_norm"))
    )


def evaluate_sql_pairs(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Score every logged request that has gold SQL. Pass the same `output` again to resume."""
    evaluation = Evaluation(spark, output or new_scratch_path(spark, "evaluation"))
    return evaluation.run(
        logged_requests(spark, location), create_core_sandbox(spark, location, limits)
    )


def evaluation_report(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Evaluate the logged pairs and return a per-model summary, which is also saved as JSON."""
    output = output or new_scratch_path(spark, "evaluation")
    evaluate_sql_pairs(spark, location, output, limits)
    return Evaluation(spark, output).summarise()
