"""Query plan tests for scalability: skew handling, partial aggregation and predicate pushdown."""

import re
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart.layers.core import lookup_member_ids
from lakemart.layers.star import build_facts
from lakemart.model.entities import CUSTOMER, ENTITIES, PRODUCT, SALE_ENTITIES
from lakemart.model.tables import CE_TRANSACTIONS, JUNK_ATTRIBUTES
from lakemart.operators.rows import (
    first_per_key,
    prefilter_by_keys,
    exclude_existing_keys,
)
from lakemart.reports import customers, employees, periods, products
from lakemart.session import SPARK_ERRORS
from lakemart.sources.tables import open_tables
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings

# Simulate large tables: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# Generates a skewed key: about a third of the rows get the value 0.
SKEWED_KEY_EXPR = (
    "IF(pmod(xxhash64(id, '{0}'), 3) = 0, 0, pmod(xxhash64('{0}', id), 1000))"
)
SOURCE_COLUMN_EXPRS = (
    "string(id DIV 1000000) AS source_system",
    "string(id DIV 1000000) AS source_entity",
)


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(1000).selectExpr(
        "id", f"{SKEWED_KEY_EXPR.format('k')} AS k"
    )
    plan = get_executed_plan(first_per_key(skewed_df, ["k"], "id"))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_history_is_prefiltered_before_shuffle_with_auto_broadcast_disabled(
    spark, tmp_path
):
    spark.range(300_000).selectExpr("format_string('T%07d', id) AS k").write.save(
        f"{tmp_path}/h"
    )
    history_df = spark.read.load(f"{tmp_path}/h")
    incoming_df = spark.range(1000, 301_000, 30).selectExpr(
        "format_string('T%07d', id) AS k"
    )
    with settings(spark, LARGE_SCALE_CONF):
        new_df = exclude_existing_keys(incoming_df, history_df, ["k"])
        plan = get_executed_plan(new_df)
    assert len(new_df.collect()) == 33
    assert re.search(
        r"Exchange hashpartitioning\(k.*\n.*BroadcastHashJoin.*LeftSemi", plan
    )
    assert "GreaterThanOrEqual(k,T0001000)" in plan
    assert 9967 <= prefilter_by_keys(history_df, incoming_df, ["k"]).count() < 10_500


def test_data_between_old_and_new_key_ranges_is_skipped(spark, tmp_path):
    def make_keys(feed: str, start: int, end: int) -> list[str]:
        return [f"{feed}-{number:07d}" for number in range(start, end)]

    for feed, start in product(("SHOP", "WEB"), range(0, 6000, 100)):
        path = tmp_path / f"{feed}-{start}.parquet"
        pq.write_table(pa.table({"k": make_keys(feed, start, start + 100)}), path)
        if 0 < start < 5900:
            # Deliberately corrupt the file so that any attempt to read its rows fails.
            path.write_bytes(b"PAR1" + b"\xff" * 100 + path.read_bytes()[104:])
    history_df = spark.read.parquet(str(tmp_path))
    with pytest.raises(SPARK_ERRORS):
        history_df.collect()

    new_keys = [*make_keys("SHOP", 6000, 6050), *make_keys("WEB", 6000, 6050)]
    existing_keys = ["SHOP-0000007", "WEB-0000042", *make_keys("WEB", 5990, 6000)]
    incoming_df = make_df(
        spark, "k string", *((key,) for key in [*new_keys, *existing_keys])
    )
    assert collect_sorted_rows(
        exclude_existing_keys(incoming_df, history_df, ["k"])
    ) == [(key,) for key in new_keys]


@pytest.mark.parametrize("most", [1, 8, 64])
def test_key_range_splitting_covers_all_keys(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr("lakemart.operators.rows.FEW_FILES", 0)
    monkeypatch.setattr("lakemart.operators.rows.MAX_KEY_RANGES", most)
    key_rows = sorted(
        {("".join(chars),) for chars in product(["", *"a'ü\uffff🙂"], repeat=3)}
    )
    make_df(spark, "k string", *key_rows[::2]).write.save(f"{tmp_path}/h")
    incoming_df = make_df(spark, "k string", (None,), *key_rows[::3])
    new_df = exclude_existing_keys(incoming_df, spark.read.load(f"{tmp_path}/h"), ["k"])
    assert set(collect_sorted_rows(new_df)) == {(None,), *key_rows[::3]} - set(
        key_rows[::2]
    )


@pytest.mark.parametrize("entity", [PRODUCT, CUSTOMER], ids=lambda entity: entity.name)
def test_member_id_lookup_uses_skew_join(spark, entity):
    sales_df = spark.range(30_000).selectExpr(
        "id",
        f"string({SKEWED_KEY_EXPR.format('k')}) AS {entity.src_id}",
        "current_date() AS transaction_dt",
        *SOURCE_COLUMN_EXPRS,
    )
    members_df = spark.range(1000).selectExpr(
        f"id AS {entity.id}",
        f"string(id) AS {entity.src_id}",
        "DATE '1900-01-01' AS start_dt",
        "DATE '9999-12-31' AS end_dt",
        *SOURCE_COLUMN_EXPRS,
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(lookup_member_ids(sales_df, {entity: members_df}))
    assert re.search(r"SortMergeJoin\(skew=true\).*LeftOuter", plan)


def test_build_facts_uses_skew_join_for_every_dimension(spark, tables_dir):
    join_key_exprs = [
        f"{SKEWED_KEY_EXPR.format(entity.id)} AS {entity.id}"
        for entity in SALE_ENTITIES
    ]
    join_key_exprs.append(
        f"string({SKEWED_KEY_EXPR.format('flag')}) AS transaction_payment_method"
    )
    empty_df = open_tables(spark, tables_dir).read(CE_TRANSACTIONS).limit(0)
    sales_df = (
        spark.range(30_000)
        .selectExpr("id AS transaction_id", *join_key_exprs)
        .unionByName(empty_df, True)
    )
    members_df = spark.range(1000).selectExpr(
        *(f"id AS {name}" for e in ENTITIES for name in (e.src_id, e.surr_id)),
        *(f"string(id) AS {attribute}" for attribute in JUNK_ATTRIBUTES),
        *(
            f"id AS {name}"
            for name in ("product_id", "product_unit_cost", "junk_surr_id")
        ),
    )
    product_costs_df = members_df.select(
        PRODUCT.id, PRODUCT.surr_id, "supplier_surr_id", "product_unit_cost"
    )
    other_dimensions = {
        entity: members_df for entity in SALE_ENTITIES if entity is not PRODUCT
    }
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            build_facts(sales_df, product_costs_df, members_df, other_dimensions)
        )
    assert plan.count("SortMergeJoin(skew=true)") == plan.count("SortMergeJoin") == 6


@pytest.mark.parametrize(
    "report",
    [customers.top_customers, products.year_category_revenue, periods.sales_totals],
)
def test_reports_aggregate_sales_before_joins(spark, tables_dir, report):
    plan = get_physical_plan(report(spark, tables_dir))
    assert re.search(
        r"partial_sum.*\n(.*Project.*\n)?.*FileScan .*transaction_sale", plan
    )


def test_period_filter_is_pushed_down_to_file_scan(spark, tables_dir):
    plan = get_physical_plan(periods.quarter_revenue(spark, tables_dir))
    assert "GreaterThanOrEqual(transaction_dt,2024-01-01)" in plan
    assert (
        "ReadSchema: struct<transaction_dt:date,transaction_sale_amount:decimal(12,2)>"
        in plan
    )


def test_masked_view_does_not_scan_salary_columns(spark, tables_dir):
    plan = get_physical_plan(
        employees.employees_public(spark, tables_dir).where(F.col("employee_id") > 0)
    )
    assert not any("salary" in line for line in plan.splitlines() if "FileScan" in line)
