"""Test reports and ad hoc SQL on the persisted star schema against reference SQL on the core tables."""

import json
import re
from collections import Counter
from decimal import Decimal
from functools import cache

import duckdb
import pytest

from lakemart.jobs.questions import star_evaluation_report, star_question_answers
from lakemart.jobs.star import build_star_snapshot
from lakemart.plain_sql import expand_includes, load_sql
from lakemart.questions.guards import gate
from lakemart.questions.sandbox import Refused, create_star_sandbox
from lakemart.questions.schema_notes import EXAMPLES, render_schema_notes
from lakemart.reports.standard import STANDARD_REPORTS, write_report_pack
from lakemart.reports.star import Slice, slice_star
from lakemart.sources.catalog import INTERNAL_TABLES, PUBLIC_TABLES, register_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    evaluate_column_function,
    get_physical_plan,
)

FLAT_SALES_SQL = """
    SELECT s.* EXCLUDE (customer_src_id, profit, margin),
        try_cast(profit AS DECIMAL(12, 2)) AS profit, try_cast(margin AS DECIMAL(8, 4)) AS margin,
        quarter(day) AS quarter, month(day) AS month_num, monthname(day) AS month_name,
        isodow(day) > 5 AS is_weekend, product_id AS product_src_id, customer_id AS customer_src_id,
        employee_id AS employee_src_id, s.store_branch_id AS store_branch_src_id,
        coalesce(s.customer_src_id, 'n. a.') AS customer_nk,
        e.store_branch_state AS employee_store_branch_state,
        payment_method AS junk_payment_method, currency_paid AS junk_currency_paid,
        sales_channel AS junk_sales_channel, shipment_status AS junk_shipment_status
    FROM ${described_sales} s LEFT JOIN ${employees_public} e USING (employee_id)
"""
MEASURES = {
    "transactions": "count(*)",
    "revenue": "sum(amount)",
    "gross_profit": "sum(profit)",
    "quantity": "sum(quantity)",
    "deep_discount_revenue": "sum(amount) FILTER (discount > 20)",
    "avg_sale_amount": "avg(amount)",
    "avg_discount_pct": "avg(discount)",
    "avg_profit_margin": "avg(margin)",
    "customers": "count(DISTINCT customer_id)",
    "people": "count(DISTINCT customer_nk)",
}


@pytest.fixture(scope="module")
def star(spark, tables_dir):
    return build_star_snapshot(spark, tables_dir)


@pytest.fixture(scope="module")
def flat(duck):
    connection = duck.cursor()
    connection.execute(
        f"CREATE TEMPORARY TABLE sales AS {expand_includes(FLAT_SALES_SQL)}"
    )
    return connection


def compute_expected_report(connection, spec: Slice) -> list[tuple]:
    conditions = [f"{name} = {value!r}" for name, value in spec.where.items()]
    for entity in ("customer", "employee"):
        if any(
            name.startswith(entity) for name in (*spec.measures, *spec.by, *spec.where)
        ):
            conditions.append(f"{entity}_is_current")
    measures = [MEASURES[name] for name in spec.measures]
    return connection.sql(f"""
        SELECT {", ".join([*spec.by, *measures])} FROM sales
        WHERE {" AND ".join(conditions) or "true"} GROUP BY ALL
        ORDER BY {", ".join([f"{measures[0]} DESC", *spec.by])} LIMIT {spec.top or "ALL"}
    """).fetchall()


def as_float(value) -> float:
    return float("nan" if value is None else value)


def test_all_standard_reports_match_reference_sql(star, flat, tmp_path):
    expected = {}
    for name, spec in STANDARD_REPORTS.items():
        for row in compute_expected_report(flat, spec):
            for measure, value in zip(spec.measures, row[len(spec.by) :]):
                expected[name, row[: len(spec.by)], measure] = as_float(value)
    actual = {
        (name, tuple(json.loads(group).values()), measure): as_float(value)
        for name, group, measure, value in write_report_pack(
            star, str(tmp_path / "pack")
        ).collect()
    }
    assert len(STANDARD_REPORTS) == 50
    assert actual == pytest.approx(expected, rel=1e-12, abs=1e-8, nan_ok=True)


def test_people_measure_deduplicates_customers_across_feeds(star, flat):
    spec = Slice(("people", "customers"), by=("year",))
    assert_same_rows(
        slice_star(star, spec).collect(), compute_expected_report(flat, spec)
    )


def test_quarter_slice_prunes_month_partitions(star):
    plan = get_physical_plan(
        slice_star(star, Slice(("revenue",), where={"year": 2023, "quarter": 2}))
    )
    partition_filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert ">= 202304" in partition_filters and "<= 202306" in partition_filters


def test_sandbox_resolves_schema_qualified_table_names(star, flat):
    result_df = create_star_sandbox(star.warehouse).prepare("""
        SELECT cal.year, staff.employee_title, count(*), sum(sale.transaction_gross_profit)
        FROM bl_dm.fct_transactions_dd sale
        JOIN bl_dm.dim_dates cal ON cal.date_key = sale.event_date_key
        JOIN v_employees_public staff USING (employee_surr_id)
        JOIN bl_dm.dm_junk_transactions flags USING (junk_surr_id)
        WHERE cal.is_weekend AND flags."junk_currency_paid" = 'USD'
        GROUP BY 1, 2;""")
    expected = flat.sql(
        """
        SELECT year, employee_title, count(*), sum(profit) FROM sales
        WHERE is_weekend AND currency_paid = 'USD' AND employee_is_current GROUP BY ALL"""
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_sandbox_rejects_salary_table_even_when_registered(star):
    register_tables(star, INTERNAL_TABLES)
    assert not star.spark.table("bl_dm.dm_employees_scd").isEmpty()
    with pytest.raises(Refused):
        create_star_sandbox(star.warehouse).prepare(
            "SELECT * FROM IDENTIFIER('dm_employees' || '_scd')"
        )


def test_ad_hoc_sql_month_filter_prunes_partitions(star):
    statement = "SELECT count(*) FROM fct_transactions_dd WHERE event_month = 202304"
    plan = get_physical_plan(create_star_sandbox(star.warehouse).prepare(statement))
    assert "= 202304" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_schema_notes_list_only_public_tables_and_runnable_examples(star):
    schema_notes = render_schema_notes(star)
    sandbox = create_star_sandbox(star.warehouse)
    assert all(
        f"{table.qualified_name}({table.ddl})" in schema_notes
        for table in PUBLIC_TABLES
    )
    assert not any(table.name in schema_notes for table in INTERNAL_TABLES)
    assert (
        "fct_transactions_dd.employee_surr_id = v_employees_public.employee_surr_id"
        in schema_notes
    )
    assert set(evaluate_column_function(star.spark, gate, list(EXAMPLES.values()))) == {
        "ok"
    }
    for example in EXAMPLES.values():
        assert example in schema_notes and sandbox.prepare(example).first()


@pytest.fixture(scope="module")
def one_by_one(star, tables_dir) -> list[dict]:
    """Return each distinct star schema request with its expected status and DuckDB query results."""
    connection = duckdb.connect()
    connection.execute("CREATE SCHEMA bl_dm; USE bl_dm")
    for table in PUBLIC_TABLES:
        connection.from_arrow(star.read(table).toArrow()).create(table.name)
    connection.read_parquet(f"{tables_dir}/star_requests.parquet").create_view(
        "sql_requests"
    )
    forbidden_table_pattern = (
        r"(?i)(from|join)\s+((src|stg_cln|bl_3nf|bl_cn|public)\.|\S*dm_employees_scd)"
    )

    @cache
    def run_query(statement: str) -> tuple[int, list | None]:
        try:
            return 200, connection.sql(statement).fetchall()
        except duckdb.ParserException:
            return 422, None
        except duckdb.Error:
            return 403 if re.search(forbidden_table_pattern, statement) else 500, None

    table = connection.sql(load_sql("guarded_requests"))
    requests = [dict(zip(table.columns, row)) for row in table.fetchall()]
    for request in requests:
        error_checks = (
            (400, request["screening"] != "ok"),
            (503, request["model_fault"] == "unreachable"),
            (504, request["model_fault"] == "timeout"),
            (500, not (request["reply"] or "").strip()),
            (422, request["gating"] != "ok"),
        )
        errors = [(status, None) for status, failed in error_checks if failed]
        status, rows = errors[0] if errors else run_query(request["sql_text"])
        status = 500 if status == 422 and request["history"] and not errors else status
        gold_rows = request["gold_sql"] and run_query(request["gold_sql"])[1]
        request.update(status=status, rows=rows, gold=gold_rows)
    return requests


def test_logged_question_answers_match_duckdb(spark, tables_dir, one_by_one):
    actual = {
        row[0]: row[1:] for row in star_question_answers(spark, tables_dir).collect()
    }
    for request in one_by_one:
        expected = (request["status"], None, None, None, None)
        if (rows := request["rows"]) is not None:
            numeric_values = (
                float(v)
                for row in rows
                for v in row
                if type(v) in (int, float, Decimal)
            )
            total = (
                None
                if len(rows) > 500
                else pytest.approx(sum(numeric_values), rel=1e-7)
            )
            expected = (
                200,
                request["sql_text"],
                min(len(rows), 500),
                len(rows) > 500,
                total,
            )
        assert actual[request["request_id"]] == expected, request["sql_text"]
    assert len(actual) == len(one_by_one)
    assert {row[0] for row in actual.values()} == {200, 400, 403, 422, 500, 503, 504}


def test_model_evaluation_scores_match_duckdb(spark, tables_dir, one_by_one):
    pair_counts, match_counts = Counter(), Counter()
    for request in one_by_one:
        if request["gold_sql"] is not None:
            rows, gold_rows, model = (
                request["rows"],
                request["gold"],
                request["model_name"],
            )
            pair_counts[model] += 1
            match_counts[model] += None not in (rows, gold_rows) and (
                rows is gold_rows or to_multiset(rows) == to_multiset(gold_rows)
            )
    report_df = star_evaluation_report(spark, tables_dir).where("scope = 'overall'")
    actual = report_df.select("model_name", "pairs", "exec_matches").collect()
    assert_same_rows(
        actual,
        [(model, pair_counts[model], match_counts[model]) for model in pair_counts],
    )
