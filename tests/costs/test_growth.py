"""Per-run row counts scan each directory once, regardless of how many runs reference it."""

import pytest
from pyspark.sql import functions as F

from lakemart.model.conventions import CORE_LAYER
from lakemart.model.tables import CE_TRANSACTIONS, FCT_TRANSACTIONS
from lakemart.monitoring.growth import get_last_load_row_counts
from lakemart.plans.layer_run import layer_run
from lakemart.sources.scratch import create_literal_df
from tests.support import collect_sorted_rows, get_scanned_paths


def start_load_attempt(warehouse, attempt: int):
    return layer_run(warehouse, CORE_LAYER, load_id="nightly", attempt=attempt)


def add(run, table, *ids: int | None) -> None:
    rows = ({table.id_column: row_id} for row_id in ids)
    run.tables.append(table, create_literal_df(run.tables.spark, rows, table.ddl))


def test_scans_each_directory_once_across_runs(warehouse):
    with start_load_attempt(warehouse, 1) as run:
        add(run, CE_TRANSACTIONS, 1, 1, None)
    with pytest.raises(OSError), start_load_attempt(warehouse, 2) as run:
        add(run, CE_TRANSACTIONS, 2)
        raise OSError("made-up failure")
    with start_load_attempt(warehouse, 3) as run:
        add(run, CE_TRANSACTIONS, 2, 3)
    with start_load_attempt(warehouse, 4) as run:
        run.tables.delete(CE_TRANSACTIONS, F.col("transaction_id") == 3)
        add(run, FCT_TRANSACTIONS, 1)

    report_df = get_last_load_row_counts(warehouse)
    scanned_paths = get_scanned_paths(report_df)
    assert len(scanned_paths) == len(set(scanned_paths))
    assert collect_sorted_rows(
        report_df, "attempt", "product_rows", "transaction_rows", "fact_rows"
    ) == [
        (1, 0, 3, 0),
        (2, 0, 3, 0),
        (3, 0, 5, 0),
        (4, 0, 4, 1),
    ]


def test_row_counts_with_no_runs_or_empty_tables(warehouse):
    assert collect_sorted_rows(get_last_load_row_counts(warehouse)) == []
    with start_load_attempt(warehouse, 1):
        pass
    report_df = get_last_load_row_counts(warehouse)
    assert collect_sorted_rows(report_df) == [
        (1, CORE_LAYER, "SUCCESS", False, 0, 0, 0, 0)
    ]
