"""Entities whose members repeat within a batch share their scans of the staged sales."""

import pytest

from lakemart.layers.core import get_latest_member_sales, get_latest_members
from lakemart.layers.staging import union_feeds
from lakemart.model.conventions import CORE_LAYER
from lakemart.model.entities import ENTITIES, PRODUCT, SHIPPING, SUPPLIER
from lakemart.model.feeds import FEEDS, OFFLINE, ONLINE
from lakemart.model.tables import ETL_LOG
from lakemart.plans.layer_run import layer_run
from lakemart.plans.loads import run_load
from lakemart.session import SPARK_ERRORS
from lakemart.sources.scratch import create_literal_df
from tests.support import noted_writes, collect_sorted_rows


def test_only_customer_load_and_shared_materialization_scan_staged_sales(
    spark, warehouse
):
    staged_rows = [
        {
            "src_id": 1,
            "transaction_id": "T1",
            **{entity.id: "M1" for entity in ENTITIES},
        }
    ]
    with warehouse.transaction() as tables:
        tables.append(
            OFFLINE.staged, create_literal_df(spark, staged_rows, OFFLINE.staged.ddl)
        )
    with noted_writes() as writes:
        run_load(warehouse, [CORE_LAYER])
    member_scans = [
        scans for columns, scans in writes if "transaction_src_id" not in columns
    ]
    assert (
        sum(OFFLINE.staged.name in path for scans in member_scans for path in scans)
        == 4
    )
    assert collect_sorted_rows(warehouse.read(PRODUCT.core), PRODUCT.src_id) == [
        ("M1",)
    ]


def test_latest_sales_preserve_all_members_with_null_and_duplicate_ids(spark):
    columns = ("src_id", "product_id", "product_name", "supplier_id", "shipping_id")
    rows = [
        (0, "A", "oldest", "A", None),
        (1, "A", "old", "A", None),
        (2, "A", None, "B", None),
        (2, "A", None, "B", None),
        (2, "", "blank", None, "A"),
        (3, None, "of no product", None, None),
        (None, "C", "without arrival", "A", None),
    ]
    records = [dict(zip(columns, row)) for row in rows]
    records_by_feed = {OFFLINE: records[:2], ONLINE: records}
    sales_df = union_feeds(
        {
            feed: create_literal_df(spark, records_by_feed[feed], feed.staged.ddl)
            for feed in FEEDS
        }
    )
    entities = [SUPPLIER, SHIPPING, PRODUCT]
    latest_df = get_latest_member_sales(sales_df, entities)
    assert collect_sorted_rows(latest_df, "src_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (2,),
        (2,),
    ]
    for entity in entities:
        assert collect_sorted_rows(
            get_latest_members(latest_df, entity)
        ) == collect_sorted_rows(get_latest_members(sales_df, entity))
    assert (
        collect_sorted_rows(get_latest_member_sales(sales_df.limit(0), entities)) == []
    )


def test_shared_materialization_error_is_logged_as_failed_step(spark, warehouse):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS value"
    )
    with pytest.raises(SPARK_ERRORS), layer_run(warehouse, CORE_LAYER) as run:
        with run.shared("core.copy", failing_df):
            pass
    [step] = warehouse.read(ETL_LOG).collect()
    assert (step.procedure_name, step.status) == ("core.copy", "FAILED")
    assert "made-up failure" in step.error_message
