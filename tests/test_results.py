"""Tests comparing each job's output on the sample tables with its reference SQL."""

import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from lakemart.jobs import core, loads, questions, staging, star
from lakemart.monitoring import batches, load_log
from lakemart.plain_sql import load_sql
from lakemart.quality import constraints, deliveries, histories
from lakemart.questions import evaluation, guards, prompts, security, training
from lakemart.reports import checkout, customers, employees, periods, products, stores
from tests.support import assert_matches_sql, collect_sorted_rows

EXACT_MATCH_QUERIES = [
    staging.validate_sales,
    staging.stage_offline,
    staging.stage_online,
    staging.reject_reason_report,
    staging.row_hashes,
    staging.staging_layer_load,
    staging.snapshot_members,
    core.detect_member_changes,
    core.version_customers_by_load_type,
    core.core_layer_load,
    star.dim_dates,
    star.fact_transactions,
    star.star_layer_load,
    loads.warehouse_setup,
    loads.initial_load,
    loads.incremental_load,
    loads.replay_daily_loads,
    loads.load_reconciliation,
    loads.unknown_link_repair,
    star.star_integrity_check,
    questions.star_schema_notes,
    periods.sales_totals,
    periods.yearly_revenue_profit,
    periods.quarter_revenue,
    periods.monthly_revenue_profit,
    periods.weekend_split,
    products.category_performance,
    products.top_products,
    products.best_margin_product,
    products.year_category_revenue,
    products.channel_category_revenue,
    products.fiscal_supplier_profit,
    customers.top_customers,
    customers.top_customers_country_year,
    customers.country_sales,
    customers.unique_customers,
    customers.revenue_as_was_as_is,
    customers.customer_change_feed,
    employees.employees_public,
    employees.title_sales,
    employees.top_employees,
    employees.employee_revenue_in_state,
    employees.employee_change_feed,
    stores.state_sales,
    stores.store_profit_ranking,
    stores.year_state_sales,
    checkout.flag_sales,
    checkout.year_payment_revenue,
    checkout.shipping_sales,
    checkout.shipping_category_revenue,
    checkout.delivery_lead_times,
    batches.batch_summary,
    load_log.latest_step_runs,
    load_log.failed_and_stalled_steps,
    load_log.step_summary,
    load_log.run_summary,
    load_log.export_log_csv,
    constraints.log_domain_check,
    constraints.foreign_key_check,
    constraints.natural_key_check,
    deliveries.staging_constraint_check,
    deliveries.duplicate_key_check,
    deliveries.sale_amount_check,
    histories.history_integrity_check,
    histories.point_in_time_audit,
    guards.screen_questions,
    guards.clean_model_sql,
    guards.gate_model_sql,
    prompts.prompt_context,
    evaluation.sql_exact_match,
    security.response_checks,
    security.security_suite_report,
    training.training_length_audit,
]
ID_GENERATING_QUERIES = [
    core.merge_suppliers,
    core.merge_store_branches,
    core.merge_products,
    core.insert_shippings,
    core.version_customers,
    core.version_employees,
    core.load_transactions,
    star.dim_junk,
    star.publish_products,
]


@pytest.mark.parametrize(
    ("report", "arguments", "in_sql"),
    [
        (
            periods.quarter_revenue,
            {"year": 2022, "quarter": 4},
            {"2024": "2022", " 1": " 4"},
        ),
        (products.top_products, {"count": 12}, {"<= 5": "<= 12"}),
        (employees.employee_revenue_in_state, {"state": "Ca"}, {"'Ny'": "'Ca'"}),
    ],
)
def test_reports_apply_custom_parameters(
    spark, tables_dir, duck, report, arguments, in_sql
):
    sql = load_sql(report.__name__)
    for default, replacement in in_sql.items():
        sql = sql.replace(default, replacement)
    assert_matches_sql(report(spark, tables_dir, **arguments), duck, sql)


def test_rejects_include_full_raw_row(spark, tables_dir, duck):
    rejects_df = staging.reject_sales(spark, tables_dir)
    assert_matches_sql(rejects_df.drop("raw_data"), duck, load_sql("reject_sales"))
    for feed in ("offline", "online"):
        relation = duck.sql(f"SELECT * FROM sales_{feed}")
        raw_rows_by_id = {
            row[0]: dict(zip(relation.columns, row)) for row in relation.fetchall()
        }
        for reject in rejects_df.where(f"source_table = 'src.sales_{feed}'").collect():
            expected = {
                name: (
                    value.isoformat("T", "microseconds")
                    if isinstance(value, datetime)
                    else value
                )
                for name, value in raw_rows_by_id[reject.src_id].items()
            }
            assert json.loads(reject.raw_data) == expected


def test_new_surrogate_keys_follow_max_id_without_gaps(spark, tables_dir, duck):
    keys_df = core.assign_surrogate_keys(spark, tables_dir)
    assert_matches_sql(
        keys_df.drop("surrogate_id"), duck, load_sql("assign_surrogate_keys")
    )
    assert keys_df.where("known_id != surrogate_id").isEmpty()
    [(max_id,)] = duck.sql(
        "SELECT greatest(max(transaction_id), 0) FROM ce_transactions"
    ).fetchall()
    new_ids = [
        row[0]
        for row in collect_sorted_rows(
            keys_df.where("known_id IS NULL"), "surrogate_id"
        )
    ]
    assert new_ids == list(range(max_id + 1, max_id + 1 + len(new_ids)))


def test_approx_unique_customers_is_within_tolerance(spark, tables_dir, duck):
    exact_counts = {
        row[:3]: row[3]
        for row in duck.sql(load_sql("exact_unique_customers")).fetchall()
    }
    estimates = customers.approx_unique_customers(spark, tables_dir).collect()
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_holds_out_ten_percent_of_training_examples(spark, tables_dir, duck, tmp_path):
    examples_df = training.training_examples(
        spark, tables_dir, str(tmp_path / "examples")
    )
    assert_matches_sql(examples_df.drop("split"), duck, load_sql("training_examples"))
    split_sizes = Counter(row.split for row in examples_df.collect())
    assert split_sizes["test"] == math.ceil(split_sizes.total() / 10)
    assert {path.name for path in Path(tmp_path, "examples").glob("split=*")} == {
        f"split={name}" for name in split_sizes
    }
