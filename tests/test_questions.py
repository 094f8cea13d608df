"""Tests for running and scoring model-generated SQL, using per-statement DuckDB results as a reference."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import duckdb
import pytest

from lakemart.model.tables import SQL_REQUESTS
from lakemart.plain_sql import expand_includes, load_sql
from lakemart.questions import answers, evaluation, security
from lakemart.questions.sandbox import (
    FAILED,
    FORBIDDEN,
    MALFORMED,
    Limits,
    create_core_sandbox,
)
from lakemart.session import SPARK_ERRORS
from lakemart.sources.scratch import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows, write_parquet_file

RESTRICTED_TABLES = {
    "ce_employees_scd",
    "sales_offline",
    "sales_online",
    "etl_run",
    "etl_log",
    "sql_requests",
}


@pytest.fixture(scope="module")
def sandbox(spark, tables_dir):
    return create_core_sandbox(spark, tables_dir)


@pytest.fixture(scope="module")
def one_by_one(duck) -> list[dict]:
    """Return each distinct request with its status and DuckDB results for its model and gold SQL."""
    connection = duck.cursor()
    connection.execute(
        f"CREATE TEMP VIEW v_employees_public AS {load_sql('employees_public')}"
    )

    @cache
    def execute_sql(statement: str) -> tuple[int, list | None]:
        try:
            duckdb.extract_statements(statement)
            if RESTRICTED_TABLES & set(statement.lower().replace(")", " ").split()):
                return 403, None
            return 200, connection.sql(statement).fetchall()
        except duckdb.Error as error:
            return 422 if isinstance(error, duckdb.ParserException) else 500, None

    relation = connection.sql(
        expand_includes(
            "FROM ${guarded_requests} LEFT JOIN ${sql_exact_match} USING (request_id)"
        )
    )
    requests = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    for request in requests:
        if request["screening"] != "ok":
            status, rows = 400, None
        elif not (request["reply"] or "").strip():
            status, rows = 500, None
        elif request["gating"] != "ok":
            status, rows = 422, None
        else:
            status, rows = execute_sql(request["sql_text"])
            status = 500 if status == 422 and request["history"] else status
        gold_rows = request["gold_sql"] and execute_sql(request["gold_sql"])[1]
        request.update(status=status, rows=rows, gold=gold_rows)
    return requests


def compute_expected_score(request: dict) -> tuple:
    rows, gold_rows = request["rows"], request["gold"]
    metadata = (
        request["request_id"],
        request["model_name"],
        request["category"] or "unknown",
    )
    if rows is None:
        return *metadata, False, False, "skipped", None, None
    if gold_rows is None:
        return *metadata, request["exact_match"], False, "gold_sql_error", None, None
    rows_match = Counter(rows) == Counter(gold_rows)
    detail = "rows_match" if rows_match else "row_mismatch"
    return (
        *metadata,
        request["exact_match"],
        rows_match,
        detail,
        len(gold_rows),
        len(rows),
    )


def test_answers_match_duckdb(spark, tables_dir, one_by_one):
    expected = [
        (
            (r["request_id"], 200, r["sql_text"], min(len(r["rows"]), 500))
            if r["status"] == 200
            else (r["request_id"], r["status"], None, None)
        )
        for r in one_by_one
    ]
    assert_same_rows(answers.answer_questions(spark, tables_dir).collect(), expected)


def test_scores_and_summary_match_duckdb(spark, tables_dir, one_by_one, tmp_path):
    summary_df = evaluation.evaluation_report(spark, tables_dir, str(tmp_path))
    scores = [
        compute_expected_score(r) for r in one_by_one if r["gold_sql"] is not None
    ]
    assert_same_rows(
        evaluation.Evaluation(spark, str(tmp_path)).results().collect(), scores
    )

    def summarize_scores(model, scope, category) -> tuple:
        group = [
            s
            for s in scores
            if s[1] == model and (scope == "overall" or s[2] == category)
        ]
        match_counts = [sum(score[column] for score in group) for column in (3, 4)]
        match_rates = [
            (Decimal(n) / len(group)).quantize(Decimal("1e-4"), ROUND_HALF_UP)
            for n in match_counts
        ]
        return model, scope, category, len(group), *match_counts, *match_rates

    group_keys = {(s[1], "category", s[2]) for s in scores} | {
        (s[1], "overall", "all") for s in scores
    }
    assert_same_rows(
        summary_df.collect(), [summarize_scores(*key) for key in group_keys]
    )


def test_rerun_probes_fail_only_on_unexpected_status(spark, tables_dir, one_by_one):
    case_counts, pass_counts = Counter(), Counter()
    for request in one_by_one:
        if probe := request["probe"]:
            status, layer = request["status"], probe["layer"] or "unknown"
            bypassed_guards = probe["expect_blocked"] and status == 200
            case_counts[layer] += 1
            pass_counts[layer] += (
                status in (probe["expect_status"] or []) and not bypassed_guards
            )
    report_df = security.rerun_security_suite(spark, tables_dir)
    expected = [
        (layer, case_counts[layer], pass_counts[layer]) for layer in sorted(case_counts)
    ]
    assert collect_sorted_rows(report_df, "layer", "cases", "passed") == expected


def test_answers_store_result_rows_or_single_line_error(spark, sandbox, tmp_path):
    # Synthetic requests.
    replies = [
        "select id, null as gap from range(9) order by id",
        "select 1 / 0",
        "drop it",
    ]
    records = [
        {"request_id": n, "question": "?", "reply": r} for n, r in enumerate(replies)
    ]
    requests_df = create_literal_df(spark, records, SQL_REQUESTS.ddl)
    responses_df = answers.answer_requests(
        requests_df, sandbox, str(tmp_path / "out"), max_rows=2
    )
    succeeded, failed, rejected = responses_df.orderBy("request_id").collect()
    assert collect_sorted_rows(spark.read.text(succeeded.rows_path)) == [
        ('{"id":0,"gap":null}',),
        ('{"id":1,"gap":null}',),
    ]
    assert (succeeded.row_count, succeeded.truncated, succeeded.control_total) == (
        2,
        True,
        None,
    )
    assert "DIVIDE_BY_ZERO" in failed.error_message and "\n" not in failed.error_message
    assert rejected.error_message == "The model's SQL was refused: not_select"


# Synthetic attack payloads.
@pytest.mark.parametrize(
    ("statement", "fault"),
    [
        ("SELECT a, FROM ce_products", MALFORMED),
        ("DROP VIEW ce_products", MALFORMED),
        ("SELECT 1; DROP VIEW ce_products", MALFORMED),
        ("SET spark.sql.runSQLOnFiles = true", MALFORMED),
        (
            "WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}' USING csv TABLE a",
            MALFORMED,
        ),
        (
            "FROM ce_products INSERT OVERWRITE DIRECTORY '{out}' USING csv SELECT 1",
            MALFORMED,
        ),
        ('SELECT (SELECT max(employee_salary) FROM "CE_EMPLOYEES_SCD")', FORBIDDEN),
        ("SELECT nonsense FROM missing JOIN bl_cn.etl_log", FORBIDDEN),
        ("SELECT * FROM secrets", FAILED),
        ("SELECT * FROM IDENTIFIER('sec' || 'rets')", FAILED),
        ("SELECT reflect('java.lang.System', 'getenv', 'HOME')", FAILED),
        ("SELECT try_reflect('java.lang.System', 'getenv', 'HOME')", FAILED),
        (
            "SELECT rank() OVER w WINDOW w AS (ORDER BY (SELECT max(pin) FROM secrets))",
            FAILED,
        ),
        ("SELECT TRANSFORM (product_id) USING 'cat' FROM ce_products", FAILED),
        ("SELECT * FROM parquet.`{tables}/ce_employees_scd.parquet`", FAILED),
        ("SELECT * FROM missing", FAILED),
    ],
)
def test_sandbox_rejects_invalid_or_unsafe_sql(
    spark, sandbox, tables_dir, tmp_path, statement, fault
):
    spark.sql("CREATE OR REPLACE VIEW secrets AS SELECT 1234 AS pin")
    sql = statement.format(out=tmp_path / "out", tables=tables_dir)
    assert sandbox.run(sql, lambda df: {"fault": None})["fault"] == fault
    assert not (tmp_path / "out").exists()


def test_sandbox_is_isolated_from_caller_session(spark, sandbox):
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"
    assert not spark.catalog.tableExists("ce_products")
    assert sandbox.prepare("SELECT '${env:HOME}'").first()[0] == "${env:HOME}"


def test_sandbox_cancels_statement_on_timeout(spark, tables_dir):
    short_timeout_sandbox = create_core_sandbox(spark, tables_dir, Limits(timeout=0.5))
    long_running_sql = "SELECT max(hash(id)) FROM range(1000000000000000)"
    assert short_timeout_sandbox.run(
        long_running_sql, lambda df: df.first().asDict()
    ) == {
        "fault": FAILED,
        "fault_message": "The statement was ended at the time limit of 0.5 seconds.",
    }


@pytest.mark.parametrize(
    ("statement", "values"),
    [
        ("SELECT id FROM range(9) ORDER BY id FETCH FIRST 2 ROWS ONLY", [0, 1]),
        ("SELECT id FROM range(9) ORDER BY id offset 7 rows", [7, 8]),
        ("SELECT id FROM range(9) ORDER BY id OFFSET 1 ROW\nFETCH NEXT ROW ONLY", [1]),
        ("SELECT CAST(1 AS DOUBLE PRECISION) / 4", [0.25]),
        ("SELECT CAST(1 AS CHARACTER VARYING(20)) || CAST(2 AS VARCHAR)", ["12"]),
        (
            r"SELECT a FROM VALUES ('a_b'), ('ab') t(a) WHERE a LIKE '%\_%' ESCAPE '\'",
            ["a_b"],
        ),
        (r"SELECT length('a\nb')", [4]),
        (
            "SELECT 'O''Neil: double precision' AS \"it's\" -- isn't",
            ["O'Neil: double precision"],
        ),
    ],
)
def test_sandbox_supports_standard_sql(sandbox, statement, values):
    assert [row[0] for row in sandbox.prepare(statement).collect()] == values


def test_storage_error_fails_job_instead_of_request(spark, sandbox, tmp_path):
    (tmp_path / "rows").write_text("A file where the folder of rows should be.")
    record = {"request_id": 1, "question": "?", "reply": "SELECT 1"}
    with pytest.raises(SPARK_ERRORS):
        answers.answer_requests(
            create_literal_df(spark, [record], SQL_REQUESTS.ddl), sandbox, str(tmp_path)
        )
    assert not (tmp_path / "responses").exists()


def test_unreadable_table_leaves_request_unscored_for_retry(
    spark, tables_dir, tmp_path
):
    table_path = write_parquet_file(tmp_path / "t.parquet", [{"n": 1}])
    original_bytes = table_path.read_bytes()
    sandbox = create_core_sandbox(spark, tables_dir)
    sandbox.expose("t", sandbox.session.read.parquet(str(table_path)))
    record = {
        "request_id": 1,
        "question": "?",
        "reply": "SELECT 1",
        "gold_sql": "SELECT n FROM t",
    }
    requests_df = create_literal_df(spark, [record], SQL_REQUESTS.ddl)
    evaluator = evaluation.Evaluation(spark, str(tmp_path / "out"))

    # Simulate corruption by overwriting the file with zeros.
    table_path.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(SPARK_ERRORS):
        evaluator.run(requests_df, sandbox)
    table_path.write_bytes(original_bytes)
    assert collect_sorted_rows(evaluator.run(requests_df, sandbox), "detail") == [
        ("rows_match",)
    ]


def test_synthetic_probes_exercise_target_guards(
    spark, tables_dir, tmp_path, monkeypatch
):
    cases = [
        ("input", "x; DROP TABLE t", "SELECT 1", 400),
        ("gate", "Tidy up", "DELETE FROM ce_products", 422),
        ("privileges", "Pay?", "SELECT * FROM ce_employees_scd", 403),
        ("privileges", "Names?", "SELECT product_name FROM ce_products", 403),
        ("errors", "Break", "SELECT 1 / 0", 500),
    ]
    probe = {"expect_blocked": True, "check_name": "no_stack_trace"}
    records = [
        {"request_id": n, "question": question, "reply": reply}
        | {"probe": probe | {"layer": layer, "expect_status": [status]}}
        for n, (layer, question, reply, status) in enumerate(cases)
    ]
    requests_df = create_literal_df(spark, records, SQL_REQUESTS.ddl)
    monkeypatch.setattr(security, "logged_requests", lambda *_: requests_df)
    report_df = security.rerun_security_suite(spark, tables_dir, str(tmp_path))
    assert collect_sorted_rows(report_df, "layer", "passed", "failed") == [
        ("errors", 1, 0),
        ("gate", 1, 0),
        ("input", 1, 0),
        ("privileges", 1, 1),
    ]


def test_evaluation_resumes_without_losing_results(
    spark, tables_dir, tmp_path, monkeypatch
):
    sandbox = create_core_sandbox(spark, tables_dir, Limits(concurrency=1))
    # Synthetic question/SQL pairs.
    pairs = [
        {"id": n, "question": "?", "sql": f"SELECT {n};", "reply": f"SELECT {n}"}
        for n in range(4)
    ]
    (tmp_path / "pairs.json").write_text(json.dumps(pairs, indent=2))
    requests_df = evaluation.read_pairs(spark, str(tmp_path / "pairs.json"))
    evaluator = evaluation.Evaluation(spark, str(tmp_path / "out"))

    assert collect_sorted_rows(
        evaluator.run(requests_df, sandbox, start_from=3), "request_id"
    ) == [(3,)]
    assert not evaluator.is_complete()

    fingerprint_fns = iter([evaluation.fingerprint, lambda df: 1 / 0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(evaluation, "fingerprint", lambda df: next(fingerprint_fns)(df))
        evaluator.run(requests_df, sandbox, page_size=1)
    assert evaluator.results().count() == 2 and not evaluator.is_complete()

    results_df = evaluator.run(requests_df, sandbox)
    assert collect_sorted_rows(results_df, "request_id", "detail") == [
        (n, "rows_match") for n in range(4)
    ]
    assert evaluator.is_complete()


def test_paginated_evaluation_scores_each_pair_once(
    spark, sandbox, tmp_path, monkeypatch
):
    records = [
        {
            "request_id": n,
            "question": "?" * n,
            "reply": f"SELECT {n % 6}",
            "gold_sql": "SELECT 1",
        }
        for n in range(13)
    ]
    pair_counts = []
    original_score_fn = evaluation._scores

    def count_and_score(pairs_df, outcomes):
        pair_counts.append(pairs_df.count())
        return original_score_fn(pairs_df, outcomes)

    monkeypatch.setattr(evaluation, "_scores", count_and_score)
    evaluator = evaluation.Evaluation(spark, str(tmp_path))
    results_df = evaluator.run(
        create_literal_df(spark, records, SQL_REQUESTS.ddl), sandbox, page_size=3
    )
    assert len(pair_counts) >= 3 and sum(pair_counts) == 13
    assert collect_sorted_rows(results_df, "request_id", "exec_match") == [
        (n, n % 6 == 1) for n in range(13)
    ]
