"""Reconciling a batch does not shuffle the full history by sale key."""

import pytest

from lakemart.layers.staging import stage_new_sales
from lakemart.model.feeds import OFFLINE, ONLINE
from lakemart.model.tables import CE_TRANSACTIONS, FCT_TRANSACTIONS
from lakemart.quality.star import reconciliation
from lakemart.sources.scratch import create_literal_df
from tests.support import (
    NO_BROADCAST_SETTINGS,
    append_raw_sales,
    noted_writes,
    collect_sorted_rows,
    sale,
    get_scanned_paths,
    settings,
    collect_shuffle_stats,
)


def test_unmatched_facts_are_aggregated_before_shuffle(spark, warehouse):
    append_raw_sales(warehouse, OFFLINE, sale(1), sale(900))
    key_exprs = (
        "'T' || id AS transaction_src_id",
        f"'{OFFLINE.system}' AS source_system",
    )
    history_exprs = {
        CE_TRANSACTIONS: (
            "id AS transaction_id",
            *key_exprs,
            f"'{OFFLINE.entity}' AS source_entity",
        ),
        FCT_TRANSACTIONS: ("id AS transaction_src_id", "202406 AS event_month"),
    }
    with warehouse.transaction() as tables:
        tables.append(
            OFFLINE.staged, stage_new_sales(tables.read(OFFLINE.raw), OFFLINE)
        )
        for table, columns in history_exprs.items():
            history_df = spark.range(500).selectExpr(*columns)
            tables.append(
                table,
                history_df.unionByName(tables.read(table), allowMissingColumns=True),
            )
    with settings(spark, NO_BROADCAST_SETTINGS):
        report_df = reconciliation(warehouse.snapshot())
        assert max(n for _, n in collect_shuffle_stats(report_df)) < 50
    assert collect_sorted_rows(report_df, "outcome", "sales") == [
        ("differs", 1),
        ("missing", 1),
        ("no_source", 499),
    ]


def store(warehouse, table, columns: str, *rows: tuple, **shared) -> None:
    records = ({**shared, **dict(zip(columns.split(), row))} for row in rows)
    with warehouse.transaction() as tables:
        tables.append(table, create_literal_df(warehouse.spark, records, table.ddl))


@pytest.fixture
def odd_tables(warehouse):
    """Return a snapshot with duplicate and null keys, null values, and unmatched facts and transactions."""
    staged_columns = "transaction_id transaction_sale_amount"
    sale_date = {"transaction_dt": "2024-06-15"}
    store(
        warehouse,
        OFFLINE.staged,
        staged_columns,
        ("A", 1),
        ("B", 2),
        ("B", 3),
        (None, 4),
        **sale_date,
    )
    store(warehouse, OFFLINE.staged, staged_columns, ("C", 5), **sale_date)
    store(warehouse, ONLINE.staged, staged_columns, ("A", 6), **sale_date)
    feed_key = {"source_system": OFFLINE.system, "source_entity": OFFLINE.entity}
    keys = enumerate(["A", "A", "B", None, "C", "D", "D"], 1)
    store(
        warehouse,
        CE_TRANSACTIONS,
        "transaction_id transaction_src_id",
        *keys,
        **feed_key,
    )
    fact_columns = "transaction_src_id transaction_sale_amount event_month"
    facts = [
        (1, 1),
        (1, 1),
        (2, 1, None),
        (3, 2),
        (4, 4),
        (6, 7),
        (6, 7),
        (7, None),
        (9, 8),
    ]
    store(
        warehouse,
        FCT_TRANSACTIONS,
        fact_columns,
        *facts,
        event_month=202406,
        event_date_key=20240615,
    )
    return warehouse.snapshot()


def test_joins_read_only_preaggregated_facts(odd_tables):
    with noted_writes() as writes:
        scanned_paths = get_scanned_paths(reconciliation(odd_tables))
    assert not any("/booked-" in path for path in scanned_paths)
    assert sum("/booked-" in path for _, scans in writes for path in scans) == 2


@pytest.mark.parametrize("words", [1, 1024])
def test_reconciles_null_and_duplicate_keys(odd_tables, monkeypatch, words):
    monkeypatch.setattr("lakemart.operators.rows.MAX_SIEVE_WORDS", words)
    assert collect_sorted_rows(reconciliation(odd_tables)) == [
        (None, 202406, "no_source", 1, 8, 0),
        ("OFFLINE", None, "differs", 1, 1, 1),
        ("OFFLINE", 202406, "agrees", 3, 4, 4),
        ("OFFLINE", 202406, "differs", 1, 2, 3),
        ("OFFLINE", 202406, "missing", 2, 0, 9),
        ("OFFLINE", 202406, "no_source", 4, 18, 0),
        ("ONLINE", 202406, "missing", 1, 0, 6),
    ]


def test_empty_warehouse_produces_empty_report(warehouse):
    assert collect_sorted_rows(reconciliation(warehouse.snapshot())) == []
