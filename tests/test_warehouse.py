"""Tests for warehouse storage: atomic commits, snapshots, setup, the load log and exports."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakemart.model.tables import CE_PRODUCTS, DIM_DATES, ETL_LOG, ETL_RUN, Table
from lakemart.monitoring.load_log import export_log_csv, run_summary
from lakemart.plans.layer_run import layer_run
from lakemart.plans.setup import SETUP_STEPS, set_up_warehouse
from lakemart.sources.catalog import register_tables
from lakemart.sources.export import write_csv
from lakemart.sources.files import Journal
from lakemart.sources.run_log import RowCounts
from lakemart.sources.scratch import materialized, get_scratch_root
from lakemart.sources.warehouse import ConcurrentChangeError, Warehouse
from tests.support import make_df, collect_sorted_rows, write_parquet_file

FIRST_TABLE = Table("test", "first", {"id": "bigint", "tag": "string"})
SECOND_TABLE = Table("test", "second", FIRST_TABLE.columns)


def add(txn, table: Table, *rows: tuple) -> None:
    txn.append(table, make_df(txn.spark, table.ddl, *rows))


def test_multi_table_transactions_are_atomic(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as txn:
        add(txn, FIRST_TABLE, (9, "lost"))
        raise ZeroDivisionError
    with warehouse.transaction() as txn:
        add(txn, FIRST_TABLE, (1, "a"))
        add(txn, SECOND_TABLE, (2, "b"))
        assert collect_sorted_rows(txn.read(FIRST_TABLE)) == [(1, "a")]
        assert collect_sorted_rows(warehouse.read(FIRST_TABLE)) == []
    reopened = Warehouse(warehouse.spark, warehouse.root.path)
    assert collect_sorted_rows(
        reopened.read(FIRST_TABLE).union(reopened.read(SECOND_TABLE))
    ) == [(1, "a"), (2, "b")]
    [orphaned_dir] = reopened.unused_folders()
    assert collect_sorted_rows(warehouse.spark.read.parquet(orphaned_dir)) == [
        (9, "lost")
    ]


def test_concurrent_writes_conflict_only_on_same_table(warehouse):
    with warehouse.transaction() as outer_txn:
        add(outer_txn, FIRST_TABLE, (1, "slow"))
        with warehouse.transaction() as inner_txn:
            add(inner_txn, SECOND_TABLE, (1, "quick"))
    with pytest.raises(ConcurrentChangeError), warehouse.transaction() as outer_txn:
        add(outer_txn, FIRST_TABLE, (2, "slow"))
        with warehouse.transaction() as inner_txn:
            add(inner_txn, FIRST_TABLE, (2, "quick"))
    assert collect_sorted_rows(warehouse.read(FIRST_TABLE)) == [
        (1, "slow"),
        (2, "quick"),
    ]
    assert collect_sorted_rows(warehouse.read(SECOND_TABLE)) == [(1, "quick")]


def test_delete_preserves_external_files_earlier_versions_and_id_sequence(
    warehouse, tmp_path
):
    external_file = write_parquet_file(
        tmp_path / "o.parquet", [{"id": 7, "tag": "a"}, {"id": 1, "tag": None}]
    )
    original_bytes = external_file.read_bytes()
    with warehouse.transaction() as txn:
        txn.adopt(FIRST_TABLE, [str(external_file)])
        add(txn, FIRST_TABLE, (2, "b"))
    before = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.delete(FIRST_TABLE, F.col("tag") == "a")
    assert collect_sorted_rows(warehouse.read(FIRST_TABLE)) == [(1, None), (2, "b")]
    assert before.paths(FIRST_TABLE)[1] in warehouse.snapshot().paths(FIRST_TABLE)
    assert warehouse.snapshot().contents(FIRST_TABLE).last_id == 7
    assert warehouse.snapshot(before.version).read(FIRST_TABLE).count() == 3
    assert external_file.read_bytes() == original_bytes


def test_merge_rewrites_only_file_containing_updated_row(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(
            FIRST_TABLE,
            spark.range(0, 8, numPartitions=4).selectExpr("id", "'old' AS tag"),
        )
    for updated_id in (3, 6):
        before = warehouse.snapshot()
        changes_df = make_df(
            spark, f"{FIRST_TABLE.ddl}, action string", (updated_id, "new", "updated")
        )
        with warehouse.transaction() as txn:
            txn.merge(FIRST_TABLE, changes_df)
        after = warehouse.snapshot()
        assert (
            len(
                set(before.read(FIRST_TABLE).inputFiles())
                - set(after.read(FIRST_TABLE).inputFiles())
            )
            == 1
        )
        rewritten_df = warehouse.scan(
            FIRST_TABLE, after.written_since(FIRST_TABLE, before.version)
        )
        assert collect_sorted_rows(rewritten_df) == sorted(
            [(updated_id, "new"), (updated_id ^ 1, "old")]
        )
    assert collect_sorted_rows(after.read(FIRST_TABLE)) == [
        (n, "new" if n in (3, 6) else "old") for n in range(8)
    ]


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3), "copy") as materialized_df:
        files = [
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_journal_returns_latest_entry_and_never_overwrites(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    assert [journal.add({"text": "é"}) for _ in range(9)] == list(range(1, 10))
    assert not journal.try_add(9, {})
    assert journal.latest() == {"number": 9, "text": "é"}


def test_setup_is_idempotent_and_supports_dry_run_and_resume(warehouse, tmp_path):
    assert len(set_up_warehouse(warehouse, dry_run=True)) == len(SETUP_STEPS)
    assert list(tmp_path.iterdir()) == []
    assert set_up_warehouse(warehouse, from_step=len(SETUP_STEPS)) == [
        f"{len(SETUP_STEPS)}. add the unknown members"
    ]
    set_up_warehouse(warehouse)
    version = warehouse.snapshot().version
    set_up_warehouse(warehouse)
    assert warehouse.snapshot().version == version
    assert collect_sorted_rows(
        warehouse.read(DIM_DATES), "date_key", "fiscal_year"
    ) == [(-1, 1900)]
    [product] = warehouse.read(CE_PRODUCTS).collect()
    assert product[:8] == (-1, "n. a.", -1, "n. a.", "n. a.", 0, 0, None)


def test_failed_run_is_logged_despite_rollback(warehouse):
    def fail() -> RowCounts:
        raise OSError("disk full\nat some depth")

    with warehouse.transaction() as txn:
        txn.create(FIRST_TABLE)
    with pytest.raises(OSError), layer_run(warehouse, "BL_3NF") as run:
        add(run.tables, FIRST_TABLE, (1, "a"))
        assert collect_sorted_rows(warehouse.read(ETL_RUN), "run_status") == [
            ("RUNNING",)
        ]
        run.steps({"good": lambda: RowCounts(inserted=2**40), "bad": fail})
    assert warehouse.read(FIRST_TABLE).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(ETL_LOG), "procedure_name", "status", "error_message"
    ) == [
        ("bad", "FAILED", "OSError: disk full"),
        ("good", "SUCCESS", None),
    ]
    summary_df = run_summary(warehouse.spark, warehouse.root.path)
    assert collect_sorted_rows(
        summary_df, "run_status", "procedures_called", "total_rows_inserted"
    ) == [("FAILED", 2, 2**40)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_session) == "hdfs:/shared"


def test_register_tables_refreshes_catalog_and_rejects_name_conflicts(spark, warehouse):
    row_counts = []
    for row_id in range(3):
        register_tables(warehouse.snapshot(), [FIRST_TABLE])
        row_counts.append(spark.table("test.first").count())
        with warehouse.transaction() as txn:
            add(txn, FIRST_TABLE, (row_id, "a"))
    assert row_counts == [0, 1, 2]
    spark.sql("CREATE VIEW test.second AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="another table"):
        register_tables(warehouse.snapshot(), [SECOND_TABLE])


def read_csv_files(directory: Path) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_text(encoding="utf-8").splitlines(keepends=True)))
        for path in directory.glob("part-*")
    ]


def test_csv_export_writes_header_per_file_and_rejects_overwrite(spark, tmp_path):
    df = spark.range(0, 6, numPartitions=3).select("id", F.lit(' é,"\n').alias("a,b"))
    write_csv(df.where("id > 1"), str(tmp_path / "out"))
    files = read_csv_files(tmp_path / "out")
    assert {tuple(rows[0]) for rows in files} == {("id", "a,b")}
    records = sorted(row for rows in files for row in rows[1:])
    assert records == [[str(row_id), ' é,"\n'] for row_id in range(2, 6)]
    with pytest.raises(AnalysisException):
        write_csv(df, str(tmp_path / "out"))


def test_exported_log_contains_returned_records(spark, tables_dir, tmp_path):
    records = export_log_csv(spark, tables_dir, str(tmp_path / "out")).collect()
    csv_text = "".join(
        path.read_bytes().decode() for path in (tmp_path / "out").glob("*.csv")
    )
    assert all(
        f"\n{record}\n" in csv_text for _, record in records if "\r" not in record
    )


def test_single_column_csv_export_keeps_null_and_empty_rows(spark, tmp_path):
    write_csv(make_df(spark, "a string", (None,), ("",), ("#",)), str(tmp_path / "out"))
    assert read_csv_files(tmp_path / "out") == [[["a"], [""], [""], ["#"]]]


def test_empty_dataframe_exports_header_only(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path / "out"))
    assert read_csv_files(tmp_path / "out") == [[["id"]]]
