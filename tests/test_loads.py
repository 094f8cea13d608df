"""Tests for repeated, resumed and backfilled loads on small synthetic sales datasets."""

import json
import random
from collections import Counter
from datetime import date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.cli import main
from lakemart.jobs.core import version_customers
from lakemart.layers.staging import load_day
from lakemart.model.conventions import CORE_LAYER, STAGING_LAYER, STAR_LAYER
from lakemart.model.entities import CUSTOMER, ENTITIES
from lakemart.model.feeds import OFFLINE, ONLINE
from lakemart.model.tables import (
    CE_PRODUCTS,
    CORE_TABLES,
    DIM_DATES,
    DM_CUSTOMERS,
    EMPLOYEES_PUBLIC,
    ETL_RUN,
    FCT_TRANSACTIONS,
    REJECT_SALES,
    STAR_TABLES,
)
from lakemart.plans import loads
from lakemart.plans.core import load_core
from lakemart.plans.layer_run import layer_run
from lakemart.plans.loads import LoadFailed, resume_load, run_load
from lakemart.plans.member_snapshot import MemberSnapshot
from lakemart.plans.replay import replay_days, get_replayed_days
from lakemart.plans.staging import compute_staged_sales, load_staging
from lakemart.reports.star import read_facts_with_attributes
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import open_tables
from lakemart.sources.warehouse import Warehouse
from tests.support import (
    append_raw_sales,
    collect_sorted_rows,
    sale,
    write_parquet_file,
)

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


def collect_fact_rows(warehouse) -> list[tuple]:
    facts_df = read_facts_with_attributes(warehouse.snapshot(), "customer_email")
    return collect_sorted_rows(
        facts_df, "event_date_key", "customer_email", "transaction_gross_profit"
    )


def fail(*_) -> None:
    raise OSError("made-up failure")


def test_incremental_loads_handle_updates_duplicates_and_late_data(
    warehouse, as_if_many_members
):
    append_raw_sales(
        warehouse,
        OFFLINE,
        sale(1),
        sale(2, product_id="P2", transaction_date="2024-06-16"),
    )
    run_load(warehouse, load_date=JULY)
    initial_customers = collect_sorted_rows(
        warehouse.read(DM_CUSTOMERS), "customer_surr_id", "start_dt"
    )

    updates = {
        "customer_email": "new@example.test",
        "unit_cost": "6",
        "employee_title": "boss",
    }
    duplicate_sale = sale(3, transaction_id="T1", sales_amount="99")
    append_raw_sales(
        warehouse,
        OFFLINE,
        duplicate_sale,
        sale(4, transaction_date="2024-08-01", **updates),
    )
    run_load(warehouse, load_date=AUGUST)
    # A sale arriving months late changes the email again on the same load date.
    late_sale = sale(
        5,
        transaction_date="2024-06-01",
        **updates | {"customer_email": "last@example.test"},
    )
    append_raw_sales(warehouse, OFFLINE, late_sale)
    run_load(warehouse, load_date=AUGUST)

    assert collect_fact_rows(warehouse) == [
        (20240601, "ada@example.test", Decimal(4)),
        (20240615, "ada@example.test", Decimal(6)),
        (20240616, "ada@example.test", Decimal(6)),
        (20240801, "last@example.test", Decimal(4)),
    ]
    customers = collect_sorted_rows(
        warehouse.read(DM_CUSTOMERS), "customer_surr_id", "start_dt"
    )
    assert customers[:-1] == initial_customers and customers[-1][1] == AUGUST
    assert warehouse.read(DIM_DATES).count() == 1 + 30 + 31 + 1
    assert collect_sorted_rows(
        warehouse.read(EMPLOYEES_PUBLIC), "employee_title", "employee_salary"
    ) == [
        ("Boss", None),
        ("n. a.", None),
    ]
    updated_products_df = warehouse.read(CE_PRODUCTS).where(
        "ta_update_dt > ta_insert_dt"
    )
    assert collect_sorted_rows(updated_products_df, "product_src_id") == [("P1",)]

    before = warehouse.snapshot()
    run_load(warehouse, load_date=date(2024, 9, 1))
    after = warehouse.snapshot()
    assert all(
        after.paths(table) == before.paths(table) for table in CORE_TABLES + STAR_TABLES
    )


def test_load_resumes_from_failed_layer_with_original_load_date(warehouse, monkeypatch):
    recorded_dates = []
    for layer in loads.LAYERS:
        monkeypatch.setitem(
            loads.LAYERS, layer, lambda run: recorded_dates.append(run.load_date)
        )
    with monkeypatch.context() as patch, pytest.raises(LoadFailed, match="BL_3NF"):
        patch.setitem(loads.LAYERS, "BL_3NF", fail)
        run_load(warehouse, load_date=JULY)

    assert list(resume_load(warehouse)) == ["BL_3NF", "BL_DM"]
    assert resume_load(warehouse) == {}
    assert recorded_dates == [JULY] * 3
    assert collect_sorted_rows(
        warehouse.read(ETL_RUN), "run_id", "attempt", "run_status", "notes"
    ) == [
        (1, 1, "SUCCESS", None),
        (2, 1, "FAILED", "OSError: made-up failure"),
        (3, 2, "SUCCESS", None),
        (4, 2, "SUCCESS", None),
    ]
    with pytest.raises(ValueError, match="GOLD"):
        run_load(warehouse, ["bl_dm", "gold"])


def test_resumes_killed_load(warehouse, monkeypatch):
    monkeypatch.setitem(loads.LAYERS, "BL_DM", lambda run: None)
    warehouse.run_log.start("BL_DM", load_date=JULY, attempt=1, later_layers=[])
    assert list(resume_load(warehouse)) == ["BL_DM"]


def contents(warehouse) -> dict[str, Counter]:
    """Return core and star rows without audit timestamps, resolving IDs to the referenced rows."""
    snapshot = warehouse.snapshot()
    rows_by_id = {}
    rows_by_table = {}
    for table in (*CORE_TABLES, *STAR_TABLES, EMPLOYEES_PUBLIC):
        key_columns = [
            name for name, data_type in table.columns.items() if data_type == "bigint"
        ]
        id_column, rows = (
            None if table in (FCT_TRANSACTIONS, DIM_DATES) else table.id_column
        ), []
        for row in snapshot.read(table).drop("ta_insert_dt", "ta_update_dt").collect():
            values = {
                name: value for name, value in row.asDict().items() if name != id_column
            }
            for name in values.keys() & key_columns:
                referenced_column = name.replace("employee_store", "store").replace(
                    "_src_id", "_id"
                )
                values[name] = (
                    "unknown"
                    if values[name] == -1
                    else rows_by_id[referenced_column, values[name]]
                )
            rows.append(tuple(values.values()))
            rows_by_id.setdefault((id_column, row[0]), rows[-1])
        rows_by_table[table.name] = Counter(rows)
    return rows_by_table


LOAD_DATES = [date(2024, month, 1) for month in (6, 7, 8)]


def append_three_days_of_sales(warehouse) -> None:
    """Append random sales in which dimension attributes change and revert, and branches relocate."""
    rng = random.Random(3)
    choices = {
        "staged_at": [datetime.combine(day, time(23, 59)) for day in LOAD_DATES],
        "transaction_date": ["2024-05-01", "2024-07-01", "2024-09-01"],
        "unit_cost": ["1", "2", "3"],
        **{
            f"{entity.name.replace('_', '')}_id": [None, *"abcdef"]
            for entity in ENTITIES
        },
        "employee_id": [None, *"abcdefghijklmnop"],
        **dict.fromkeys(["customer_email", "employee_title"], "xy"),
        **dict.fromkeys(
            ["supplier_name", "shipping_method", "storebranch_city"], [None, "x", "y"]
        ),
    }
    sales = [
        sale(n, **{k: rng.choice(v) for k, v in choices.items()}) for n in range(60)
    ]
    for feed in (OFFLINE, ONLINE):
        append_raw_sales(warehouse, feed, *sales)


@pytest.fixture(scope="module")
def nightly(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("nightly")))
    append_three_days_of_sales(warehouse)
    for day in LOAD_DATES:
        with layer_run(warehouse, CORE_LAYER, day) as run:
            load_core(
                run,
                materialize(
                    compute_staged_sales(run.tables).where(load_day() == day), "day"
                ),
            )
        run_load(warehouse, [STAR_LAYER], day)
    with pytest.raises(ValueError, match="no other load"):
        replay_days(warehouse)
    return contents(warehouse)


@pytest.mark.parametrize("days_per_commit", [1, 2, 31])
def test_resumed_replay_matches_nightly_loads(
    warehouse, nightly, monkeypatch, days_per_commit
):
    append_three_days_of_sales(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("lakemart.plans.replay.load_star", fail)
        replay_days(warehouse, days_per_commit=days_per_commit)
    assert get_replayed_days(warehouse.snapshot()) == []
    assert replay_days(warehouse, days_per_commit=days_per_commit) == LOAD_DATES
    assert (
        get_replayed_days(warehouse.snapshot()) == LOAD_DATES
        and replay_days(warehouse) == []
    )
    assert contents(warehouse) == nightly


def test_reloading_one_feed_preserves_rejects_from_other_feed(warehouse):
    def reload_and_get_rejects(*feeds) -> list[tuple]:
        with layer_run(warehouse, STAGING_LAYER, rebuild=True) as run:
            load_staging(run, feeds)
        return collect_sorted_rows(
            warehouse.read(REJECT_SALES), "source_system", "src_id", "reject_id"
        )

    append_raw_sales(warehouse, OFFLINE, sale(1, quantity_sold="0"))
    append_raw_sales(warehouse, ONLINE, sale(1, product_id=" "))
    offline_reject, _ = reload_and_get_rejects(OFFLINE, ONLINE)
    append_raw_sales(warehouse, ONLINE, sale(2, sales_amount=None))
    rejects = reload_and_get_rejects(ONLINE)
    assert rejects[0] == offline_reject
    assert [reject[:2] for reject in rejects[1:]] == [("ONLINE", 1), ("ONLINE", 2)]
    assert len({reject[2] for reject in rejects}) == 3


def test_incremental_load_matches_full_rebuild(spark, tables_dir, warehouse):
    def collect_staging_rows() -> list:
        rejects_df = warehouse.read(REJECT_SALES).drop("reject_id", "rejected_at")
        return [
            collect_sorted_rows(warehouse.read(ONLINE.staged)),
            collect_sorted_rows(rejects_df),
        ]

    raw_df = open_tables(spark, tables_dir).read(ONLINE.raw)
    is_first_half = (
        raw_df["src_id"]
        <= raw_df.selectExpr("approx_percentile(src_id, 0.5)").first()[0]
    )
    for batch_filter in (is_first_half, ~is_first_half):
        with warehouse.transaction() as txn:
            txn.append(ONLINE.raw, raw_df.where(batch_filter))
        run_load(warehouse, [STAGING_LAYER, CORE_LAYER], JULY)
    incremental_rows = collect_staging_rows()
    before = warehouse.snapshot()
    assert len(before.paths(ONLINE.staged)) == 2

    run_load(warehouse, [STAGING_LAYER, CORE_LAYER], JULY, rebuild=True)
    after = warehouse.snapshot()
    assert (
        len(after.paths(ONLINE.staged)) == 1
        and collect_staging_rows() == incremental_rows
    )
    assert all(after.paths(table) == before.paths(table) for table in CORE_TABLES)


def test_staging_is_rebuilt_after_raw_rows_are_purged(warehouse):
    append_raw_sales(warehouse, OFFLINE, sale(1), sale(2, transaction_id="T1"))
    run_load(warehouse, [STAGING_LAYER])
    with warehouse.transaction() as txn:
        txn.delete(OFFLINE.raw, F.col("src_id") == 1)
    run_load(warehouse, [STAGING_LAYER])
    assert collect_sorted_rows(warehouse.read(OFFLINE.staged), "src_id") == [(2,)]


def test_job_previews_load_without_modifying_warehouse(spark, warehouse):
    append_raw_sales(warehouse, OFFLINE, sale(1))
    version = warehouse.snapshot().version
    preview_df = version_customers(spark, warehouse.root.path)
    assert collect_sorted_rows(preview_df, "customer_firstname", "action") == [
        ("Ada", "inserted")
    ]
    assert warehouse.snapshot().version == version and warehouse.read(ETL_RUN).isEmpty()


def test_member_snapshot_overwrites_previous_snapshot(warehouse, tmp_path):
    snapshot = MemberSnapshot(warehouse.spark, str(tmp_path / "snapshot"))
    for src_id, customer_id in enumerate(["C999", "C1000"]):
        append_raw_sales(warehouse, OFFLINE, sale(src_id, customer_id=customer_id))
        snapshot.save(compute_staged_sales(warehouse.snapshot()))
    assert collect_sorted_rows(snapshot.members(CUSTOMER), "customer_src_id") == [
        ("C1000",),
        ("C999",),
    ]
    assert collect_sorted_rows(snapshot.counters().where("entity = 'customer'")) == [
        ("OFFLINE", "customer", 2, 1000),
        ("ONLINE", "customer", 0, None),
    ]


def test_cli_end_to_end(spark, tmp_path, capsys, monkeypatch):
    def run_cli(*args: str, expected_exit_code: int = 0) -> str:
        assert main([str(tmp_path / "warehouse"), *args]) == expected_exit_code
        return "".join(capsys.readouterr())

    monkeypatch.setattr("lakemart.cli.build_session", lambda: spark)
    write_parquet_file(
        tmp_path / "landing/online/initial/b1.parquet", [sale(1), sale(2)]
    )
    assert "unknown members" in run_cli("setup")
    assert "2 rows loaded" in run_cli("ingest", str(tmp_path / "landing"))
    for feed in ("offline", "online"):
        (tmp_path / "arriving" / feed).mkdir(parents=True)
    write_parquet_file(
        tmp_path / "arriving/offline/1.parquet", [sale(1, sales_amount="0")]
    )
    run_cli("stream", "raw", str(tmp_path / "arriving"))
    assert "BL_DM" in run_cli("load")
    assert "|ONLINE       |transaction |2 " in run_cli(
        "snapshot", str(tmp_path / "members")
    )
    run_cli("compact", "bl_dm.fct_transactions_dd")
    assert "fct_transactions_dd" in run_cli("unused")
    assert "|Hats " in run_cli("report", "revenue_by_category")
    assert "20.00" in run_cli(
        "sql", "SELECT sum(transaction_sale_amount) FROM fct_transactions_dd"
    )
    assert "No permission" in run_cli(
        "sql", "SELECT * FROM bl_dm.dm_employees_scd", expected_exit_code=1
    )
    assert "star.facts" in run_cli("log", "latest")
    assert "|etl_log " in run_cli("check", "foreign-keys")
    gold_sql = "SELECT count(*) FROM bl_dm.fct_transactions_dd;"
    pairs = [
        {"id": 1, "question": "How many sales?", "sql": gold_sql, "reply": "SELECT 2"}
    ]
    (tmp_path / "pairs.json").write_text(json.dumps(pairs))
    assert "|1.0000" in run_cli(
        "evaluate", str(tmp_path / "pairs.json"), str(tmp_path / "scores")
    )
    assert "|200 " in run_cli(
        "answer", str(tmp_path / "pairs.json"), str(tmp_path / "answers")
    )
    assert "junk_payment_method: 'Cash'" in run_cli("notes")
    assert "|agrees " in run_cli("check", "reconcile")
