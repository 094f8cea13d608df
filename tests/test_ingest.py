"""Tests for idempotent, atomic ingestion of batch files with varying layouts and schemas."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lakemart.model.feeds import OFFLINE, ONLINE
from lakemart.sources.ingest import (
    FAILED,
    LOADED,
    PURGED,
    SKIPPED,
    IngestFailed,
    ingest,
)
from lakemart.sources.warehouse import Transaction
from tests.support import collect_sorted_rows, write_parquet_file


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def write_landing_file(landing, name: str, batch_id: str | None, *transaction_ids: str):
    return write_parquet_file(
        landing / name,
        [
            {"batch_id": batch_id, "transaction_id": txn_id}
            for txn_id in transaction_ids
        ],
    )


def get_ingested_transaction_ids(warehouse, feed=OFFLINE) -> list[str]:
    """Return the feed's transaction IDs in ingestion order."""
    return [
        row[1]
        for row in collect_sorted_rows(
            warehouse.read(feed.raw), "src_id", "transaction_id"
        )
    ]


def test_selects_files_by_load_type_feed_or_name(warehouse, landing):
    write_landing_file(
        landing, "offline/initial/deep/down/z.parquet", "b1", "2", "1", "1"
    )
    write_landing_file(landing, "offline/incremental/a [1] 100%.parquet", "", "3")
    write_landing_file(landing, "offline/incremental/b.parquet", "B1", "4")
    write_landing_file(landing, "online/initial/a.parquet", "b1", "5")
    (landing / "offline/initial/notes.txt").write_text("no batch")

    assert ingest(warehouse, str(landing), "initial", [OFFLINE]).rows(LOADED) == 3
    assert (
        ingest(warehouse, str(landing), file="offline/incremental/b.parquet").rows(
            LOADED
        )
        == 1
    )
    report = ingest(warehouse, str(landing))
    assert report.files(SKIPPED) == [
        "offline/incremental/b.parquet",
        "offline/initial/deep/down/z.parquet",
    ]
    assert (
        get_ingested_transaction_ids(warehouse),
        get_ingested_transaction_ids(warehouse, ONLINE),
    ) == (["2", "1", "1", "4", "3"], ["5"])
    with pytest.raises(FileNotFoundError):
        ingest(warehouse, str(landing), "incremental", [ONLINE])
    with pytest.raises(ValueError):
        ingest(warehouse, str(landing), "weekly")


def test_maps_column_aliases_and_casts_values_to_strings(warehouse, landing):
    typed_record = {
        "batch_id": "20240816T020000Z",
        "transaction_dt": datetime(2024, 1, 2),
        "transaction_quantity_sold": 2.0,
        "transaction_sale_amount": 12345678.5,
        "product_unit_cost": float("nan"),
        "transaction_shipped_dt": date(2024, 1, 3),
        "till_note": "dropped",
    }
    string_record = {
        "batch_id": "manual",
        "transaction_sale_amount": " $1 ",
        "quantity_sold": "2 pcs",
    }
    write_parquet_file(landing / "online/initial/typed.parquet", [typed_record])
    write_parquet_file(landing / "online/incremental/text.parquet", [string_record])
    ingest(warehouse, str(landing))

    raw_df = warehouse.read(ONLINE.raw)
    columns = (
        "transaction_date",
        "quantity_sold",
        "sales_amount",
        "unit_cost",
        "shipped_date",
    )
    assert collect_sorted_rows(raw_df, "src_id", "load_type", *columns) == [
        (1, "INITIAL", "2024-01-02", "2", "12345678.50", None, "2024-01-03"),
        (2, "INCREMENTAL", None, "2 pcs", " $1 ", None, None),
    ]
    timestamped_row, manual_row = collect_sorted_rows(
        raw_df, "src_id", "batch_dt", "staged_at"
    )
    assert (
        timestamped_row[1] == datetime(2024, 8, 16, 2)
        and manual_row[1] == manual_row[2]
    )


def test_reads_files_with_different_column_aliases_together(warehouse, landing):
    for name in ("shipment_status", "transaction_shipment_status"):
        write_parquet_file(
            landing / f"online/initial/{name}.parquet",
            [{"batch_id": "b", name: "sent"}],
        )
    ingest(warehouse, str(landing))
    assert collect_sorted_rows(warehouse.read(ONLINE.raw), "shipment_status") == [
        ("sent",),
        ("sent",),
    ]


def test_invalid_files_fail_only_their_own_batch(warehouse, landing):
    write_landing_file(landing, "offline/initial/good.parquet", "good", "1")
    write_landing_file(landing, "offline/initial/nameless.parquet", None, "2")
    write_landing_file(landing, "offline/initial/split/part-1.parquet", "split", "3")
    write_landing_file(landing, "offline/initial/damaged-1.parquet", "damaged", "4")
    # Simulate corruption: two files that aren't Parquet, and one with a corrupt page.
    (landing / "offline/initial/split/part-2.parquet").write_text("cut off")
    (landing / "offline/initial/unrelated.parquet").write_text("")
    corrupt_path = write_landing_file(
        landing, "offline/initial/damaged-2.parquet", "damaged", "5"
    )
    page_offset = (
        pq.read_metadata(corrupt_path).row_group(0).column(1).dictionary_page_offset
    )
    content = bytearray(corrupt_path.read_bytes())
    content[page_offset : page_offset + 8] = b"\xff" * 8
    corrupt_path.write_bytes(content)

    with pytest.raises(IngestFailed) as exc_info:
        ingest(warehouse, str(landing))
    assert exc_info.value.report.files(LOADED) == ["offline/initial/good.parquet"]
    assert len(exc_info.value.report.files(FAILED)) == 6
    assert get_ingested_transaction_ids(warehouse) == ["1"]


def test_forced_reload_replaces_batch_atomically(
    warehouse, landing, tmp_path, monkeypatch
):
    write_landing_file(landing, "offline/initial/a.parquet", "a", "a1", "a2")
    write_landing_file(landing, "offline/initial/b.parquet", "b", "b1", "b2")
    ingest(warehouse, str(landing))
    corrections_dir = tmp_path / "corrections"
    write_landing_file(corrections_dir, "offline/initial/b.parquet", "b", "b3")
    assert ingest(warehouse, str(corrections_dir)).rows(LOADED) == 0

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "add", lambda *_: 1 / 0)
        ingest(warehouse, str(corrections_dir), force=True)
    assert get_ingested_transaction_ids(warehouse) == ["a1", "a2", "b1", "b2"]

    report = ingest(warehouse, str(corrections_dir), force=True)
    assert (report.rows(PURGED), report.rows(LOADED)) == (2, 1)
    assert collect_sorted_rows(warehouse.read(OFFLINE.raw), "src_id") == [
        (1,),
        (2,),
        (5,),
    ]
    ingest(warehouse, str(corrections_dir), force=True, corrects={OFFLINE: ["a"]})
    assert get_ingested_transaction_ids(warehouse) == ["b3"]
