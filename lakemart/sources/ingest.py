"""Ingest batch files from the landing folder into the raw tables, exactly once per batch.

The landing folder contains `offline/` and `online/`, each with `initial/` and `incremental/`.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import timestamp_literal, utc_now
from lakemart.model.feeds import FEEDS, Feed
from lakemart.model.tables import INGEST_LOG
from lakemart.session import SPARK_ERRORS, describe_error, run_concurrently
from lakemart.sources.extracts import (
    find_extracts,
    run_with_bisection,
    read_compatible_extracts,
    read_extracts,
)
from lakemart.sources.files import Folder, path_of
from lakemart.sources.scratch import create_literal_df
from lakemart.sources.warehouse import Transaction, Warehouse, WriteResult

LOAD_TYPES = {
    "initial": ("initial",),
    "incremental": ("incremental",),
    "all": ("initial", "incremental"),
}
LOADED = "LOADED"
SKIPPED = "SKIPPED"
PURGED = "PURGED"
FAILED = "FAILED"
# Broadcast the file metadata for up to this many files (about 20 MB) to avoid shuffling the rows.
_MAX_BROADCAST_FILES = 50_000


@dataclass(frozen=True)
class BatchPart:
    """Row count and ingest outcome for one batch in one file. Purged parts have no source file."""

    source_system: str
    source_file: str | None
    batch_id: str | None = None
    row_count: int = 0
    outcome: str = LOADED
    error_message: str | None = None
    file_uri: str | None = None


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingest run. Its batch parts are also written to the ingest log."""

    pieces: list[BatchPart]

    def rows(self, outcome: str) -> int:
        return sum(part.row_count for part in self.pieces if part.outcome == outcome)

    def files(self, outcome: str) -> list[str]:
        return sorted(
            {part.source_file for part in self.pieces if part.outcome == outcome}
        )

    def __str__(self) -> str:
        return (
            f"{self.rows(LOADED)} rows loaded, {self.rows(PURGED)} purged; "
            f"{len(self.files(SKIPPED))} files skipped, {len(self.files(FAILED))} failed"
        )


class IngestFailed(RuntimeError):
    """Some files failed to load. Unaffected batches were committed; see `report` for details."""

    def __init__(self, report: IngestReport):
        super().__init__(f"{report}: {', '.join(report.files(FAILED))}")
        self.report = report


def ingest(
    warehouse: Warehouse,
    landing: str,
    load_type: str = "all",
    feeds: Sequence[Feed] = FEEDS,
    file: str | None = None,
    force: bool = False,
    corrects: Mapping[Feed, Sequence[str]] | None = None,
) -> IngestReport:
    """Append new batches to the raw tables; with `force`, also replace existing batches.

    `load_type` and `feeds` select the folders, or `file` selects one file or folder in `landing`.
    Files with the same batch id in a run are treated as a single batch.
    A forced run also purges the batches listed in `corrects`, since a correction may be empty.
    All changes are committed atomically, so an interrupted run never leaves a batch partially
    loaded, duplicated or missing.
    """
    if load_type not in LOAD_TYPES:
        raise ValueError(
            f"Unknown load type {load_type!r}; choose from {list(LOAD_TYPES)}."
        )
    spark = warehouse.spark
    folder = Folder(warehouse.spark, landing)

    def get_search_paths(feed: Feed) -> list[str]:
        if file:
            return [file] if file.startswith(f"{feed.name}/") else []
        return [f"{feed.name}/{subfolder}" for subfolder in LOAD_TYPES[load_type]]

    files_by_feed = {
        feed: files
        for feed in feeds
        if (files := find_extracts(spark, folder, get_search_paths(feed)))
    }
    if not files_by_feed:
        raise FileNotFoundError(f"No batch files to load in {folder.path}.")

    now, corrects = utc_now(), defaultdict(tuple, corrects or {})
    with warehouse.transaction() as txn:
        tasks = [
            partial(
                _FeedIngest(txn, feed, folder, now).run, files, force, corrects[feed]
            )
            for feed, files in files_by_feed.items()
        ]
        parts = [
            part for feed_parts in run_concurrently(spark, tasks) for part in feed_parts
        ]
        run_metadata = {"ingest_run": txn.last_id(INGEST_LOG) + 1, "logged_at": now}
        log_entries = (asdict(part) | run_metadata for part in parts)
        txn.append(INGEST_LOG, create_literal_df(spark, log_entries, INGEST_LOG.ddl))

    report = IngestReport(parts)
    if report.files(FAILED):
        raise IngestFailed(report)
    return report


@dataclass(frozen=True)
class _FeedIngest:
    """Ingests a single feed. Only per-file counts are collected to the driver."""

    tables: Transaction
    feed: Feed
    landing: Folder
    now: datetime

    def run(
        self, files: Sequence[str], force: bool, corrected_ids: Sequence[str]
    ) -> list[BatchPart]:
        parts = self._take_stock(files)
        existing_counts = self._stored_rows(
            _get_batch_ids(parts, LOADED).union(corrected_ids)
        )
        if not force:
            parts = [
                replace(p, outcome=SKIPPED) if p.batch_id in existing_counts else p
                for p in parts
            ]
        try:
            write_result = self._write(parts)
        except SPARK_ERRORS:
            # Corruption within a file only surfaces when all of its columns are read.
            parts = self._without_damaged(parts)
            write_result = self._write(parts)

        incoming_ids = _get_batch_ids(parts, LOADED)
        if force and not _get_batch_ids(parts, FAILED):
            incoming_ids.update(corrected_ids)
        if replaced_ids := sorted(incoming_ids.intersection(existing_counts)):
            self.tables.delete(self.feed.raw, F.col("batch_id").isin(replaced_ids))
        if write_result:
            self.tables.add(self.feed.raw, write_result)
        return parts + [
            BatchPart(self.feed.system, None, b, existing_counts[b], PURGED)
            for b in replaced_ids
        ]

    def _piece(self, path: str, **fields) -> BatchPart:
        return BatchPart(
            self.feed.system, path.removeprefix(self.landing / ""), **fields
        )

    def _take_stock(self, files: Sequence[str]) -> list[BatchPart]:
        """Count rows per file and batch, reading only the batch id column."""

        def count_rows(paths: Sequence[str]) -> list:
            df = read_compatible_extracts(self.tables.spark, self.feed, paths)
            return df.groupBy("file_uri", "batch_id").count().collect()

        results, errors = run_with_bisection(files, count_rows)
        parts = [
            self._piece(
                path_of(uri), batch_id=batch_id, row_count=row_count, file_uri=uri
            )
            for counts in results
            for uri, batch_id, row_count in counts
        ]
        file_errors = {
            p.source_file: "Rows without a batch_id"
            for p in parts
            if p.batch_id is None
        }
        unreadable = {
            self._piece(path): describe_error(error) for path, error in errors.items()
        }
        file_errors |= {
            part.source_file: message for part, message in unreadable.items()
        }
        return _propagate_failures(
            [*parts, *(_infer_batch(part, parts) for part in unreadable)], file_errors
        )

    def _stored_rows(self, batch_ids: set[str]) -> dict[str, int]:
        """Return row counts for the given batches that already exist in the raw table."""
        if not batch_ids or self.tables.is_empty(self.feed.raw):
            return {}
        existing_df = self.tables.read(self.feed.raw).where(
            F.col("batch_id").isin(sorted(batch_ids))
        )
        return dict(existing_df.groupBy("batch_id").count().collect())

    def _without_damaged(self, parts: Sequence[BatchPart]) -> list[BatchPart]:
        def check_readable(paths: Sequence[str]) -> None:
            read_compatible_extracts(self.tables.spark, self.feed, paths).write.save(
                format="noop", mode="append"
            )

        files = sorted(
            {self.landing / p.source_file for p in parts if p.outcome == LOADED}
        )
        _, errors = run_with_bisection(files, check_readable)
        file_errors = {
            self._piece(path).source_file: describe_error(error)
            for path, error in errors.items()
        }
        return _propagate_failures(parts, file_errors)

    def _write(self, parts: Sequence[BatchPart]) -> WriteResult | None:
        if not _get_batch_ids(parts, LOADED):
            return None
        return self.tables.warehouse.write(
            self.feed.raw, self._stamped(parts), "batch_id"
        )

    def _stamped(self, parts: Sequence[BatchPart]) -> DataFrame:
        """Return the rows to load, with audit columns and ids ordered by file, then row position.

        Id ranges are preallocated per file to avoid a shuffle. Initial-load files sort first,
        with ties broken by file name.
        """
        row_counts: dict[tuple[str, str], int] = defaultdict(int)
        files_to_load = {part.source_file for part in parts if part.outcome == LOADED}
        for part in parts:
            if part.source_file in files_to_load:
                row_counts[part.source_file, part.file_uri] += part.row_count

        id_ranges = []
        first_id = self.tables.last_id(self.feed.raw) + 1
        for name, uri in sorted(
            row_counts, key=lambda file: (_infer_load_type(file[0]) != "INITIAL", file)
        ):
            id_ranges.append(
                {
                    "file_uri": uri,
                    "name": name,
                    "kind": _infer_load_type(name),
                    "first_id": first_id,
                }
            )
            first_id += row_counts[name, uri]

        spark = self.tables.spark
        now = timestamp_literal(self.now)
        ddl = "file_uri string, name string, kind string, first_id bigint"
        files_df = create_literal_df(spark, id_ranges, ddl)
        files_df = files_df.hint(
            "broadcast" if len(id_ranges) <= _MAX_BROADCAST_FILES else "merge"
        )
        return (
            read_extracts(
                spark,
                self.feed,
                [self.landing / name for name in sorted(files_to_load)],
            )
            .where(F.col("batch_id").isin(sorted(_get_batch_ids(parts, LOADED))))
            .join(files_df, "file_uri")
            .withColumns(
                {
                    "src_id": F.col("first_id") + F.col("file_row"),
                    "load_type": F.coalesce("load_type", "kind"),
                    "batch_dt": F.coalesce("batch_dt", now),
                    "staged_at": now,
                    "source_file": F.col("name"),
                    "src_insert_dt": now,
                    "src_filename": F.substring_index("name", "/", -1),
                }
            )
        )


def _infer_load_type(source_file: str) -> str:
    return "INITIAL" if source_file.split("/")[1] == "initial" else "INCREMENTAL"


def _get_batch_ids(parts: Sequence[BatchPart], outcome: str) -> set[str]:
    return {part.batch_id for part in parts if part.outcome == outcome}


def _infer_batch(unreadable: BatchPart, readable: Sequence[BatchPart]) -> BatchPart:
    """Infer an unreadable file's batch id if its subfolder contains exactly one batch."""
    folder = dirname(unreadable.source_file)
    sibling_batch_ids = {
        part.batch_id for part in readable if dirname(part.source_file) == folder
    }
    if folder.count("/") > 1 and len(sibling_batch_ids) == 1:
        return replace(unreadable, batch_id=sibling_batch_ids.pop())
    return unreadable


def _propagate_failures(
    parts: Sequence[BatchPart], file_errors: dict[str, str]
) -> list[BatchPart]:
    """Mark the files in `file_errors` as failed, along with the other parts of their batches."""
    failed_batch_ids = {
        part.batch_id for part in parts if part.source_file in file_errors
    }
    default_error = "Another file of this batch could not be loaded"
    return [
        (
            replace(
                part,
                outcome=FAILED,
                error_message=file_errors.get(part.source_file, default_error),
            )
            if part.outcome == LOADED and part.batch_id in failed_batch_ids
            else part
        )
        for part in parts
    ]
