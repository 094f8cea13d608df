"""Parquet tables with atomic multi-table transactions.

Each write goes to a new, immutable folder. A small JSON manifest lists the folders that make up
each table, and a transaction commits by adding the next manifest version. Partial writes from
a failed load are therefore never visible to readers.
"""

import hashlib
import uuid
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from posixpath import basename
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.model.conventions import ACTION_COLUMN, INSERTED
from lakemart.model.tables import ETL_LOG, ETL_RUN, Table
from lakemart.sources.files import Folder, Journal, path_of
from lakemart.sources.run_log import RowCounts, RunLog
from lakemart.sources.scratch import COMPRESSION, create_literal_df

MANIFESTS = "_manifests"


class ConcurrentChangeError(RuntimeError):
    """Another writer modified the same table first, so this transaction was not committed."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, data folders and id high-water mark (None if not yet computed).

    If a merge rewrote only some files in a folder, the remaining files are listed individually.
    """

    schema: str
    folders: list[str]
    last_id: int | None


@dataclass(frozen=True)
class WriteResult:
    """The output folders, row counts and maximum id of a write."""

    folders: list[str]
    counts: RowCounts
    last_id: int


class Warehouse:
    """All tables and the run log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.manifests = Journal(spark, self.root / MANIFESTS)
        self.run_log = RunLog(spark, self.root / ETL_RUN.schema)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables at `version`, defaulting to the latest."""
        return Snapshot(self, version)

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot. Later commits do not affect the DataFrame."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction and commit it atomically if the block exits without an error."""
        txn = Transaction(self)
        yield txn
        txn.commit()

    def locate(self, folder: str) -> str:
        """Resolve a data folder to an absolute path. Paths from `adopt` are already absolute."""
        return folder if ":/" in folder else self.root / folder

    def scan(
        self, table: Table, folders: list[str], with_action: bool = False
    ) -> DataFrame:
        """Read folders using the table's schema. Merge output also has an `action` column."""
        ddl = f"{table.ddl}, {ACTION_COLUMN} string" if with_action else table.ddl
        if not folders:
            return create_literal_df(self.spark, [], ddl)
        reader = self.spark.read.schema(ddl)
        paths = [self.locate(folder) for folder in folders]
        if not table.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.root / _get_table_path(table))
            .parquet(*paths)
            .drop("write")
        )

    def write(
        self, table: Table, rows: DataFrame, folder_per: str | None = None
    ) -> WriteResult:
        """Write rows to new, uncommitted folders, collecting row counts during the write.

        `folder_per` partitions the output by that column, making deletes by its value cheap.
        """
        with_action = ACTION_COLUMN in rows.columns
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        rows = rows.selectExpr(*cast_exprs, *([ACTION_COLUMN] if with_action else []))
        if table.partition_by:
            # Split skewed partitions across tasks and coalesce small ones into fewer files.
            rows = rows.hint("rebalance", table.partition_by)
        if folder_per:
            rows = rows.withColumn("piece", F.md5(folder_per))

        # Observe metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        rows = rows.observe(
            observation,
            F.expr("count(*) AS total"),
            F.expr(
                f"count_if({ACTION_COLUMN} != '{INSERTED}')" if with_action else "0"
            ).alias("updated"),
            F.expr(f"max({table.id_column})" if table.numbered else "0").alias(
                "last_id"
            ),
        )
        folder = f"{_get_table_path(table)}/write=w{uuid.uuid4().hex}"
        partition_column = "piece" if folder_per else table.partition_by
        rows.write.parquet(
            self.root / folder, partitionBy=partition_column, compression=COMPRESSION
        )

        metrics = observation.get
        if folder_per:
            folders = [
                f"{folder}/{partition}" for partition in self.root.subfolders(folder)
            ]
        else:
            folders = [folder] if metrics["total"] else []
        counts = RowCounts(
            inserted=metrics["total"] - metrics["updated"], updated=metrics["updated"]
        )
        return WriteResult(folders, counts, metrics["last_id"] or 0)

    def compact(self, table: Table) -> None:
        """Compact a table's small files into a single folder of larger files."""
        with self.transaction() as txn:
            txn.replace(table, txn.read(table))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: those superseded by later writes or left by failed loads.

        Nothing is deleted. Remove them only when no load or reader of an older snapshot is active.
        """
        unreferenced = []
        for name, metadata in self.snapshot().tables.items():
            table_path = name.replace(".", "/")
            for folder in (
                f"{table_path}/{subfolder}"
                for subfolder in self.root.subfolders(table_path)
            ):
                if not any(path.startswith(folder) for path in metadata.folders):
                    unreferenced.append(self.root / folder)
        return unreferenced


def _get_table_path(table: Table) -> str:
    return f"{table.schema}/{table.name}"


class Snapshot:
    """A consistent view of all tables and the progress markers committed with them."""

    def __init__(self, warehouse: Warehouse, version: int | None = None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = warehouse.manifests.last_number() if version is None else version
        manifest = warehouse.manifests.read(self.version)
        self.tables = {
            name: TableMetadata(**metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._scans: dict[tuple, DataFrame] = {}

    def has(self, table: Table) -> bool:
        return table.qualified_name in self.tables

    def contents(self, table: Table) -> TableMetadata:
        return self.tables.get(table.qualified_name, TableMetadata(table.ddl, [], 0))

    def is_empty(self, table: Table) -> bool:
        return not self.contents(table).folders

    def paths(self, table: Table) -> list[str]:
        return [
            self.warehouse.locate(folder) for folder in self.contents(table).folders
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table (empty if never written). Run log tables always show the latest state."""
        if table is ETL_RUN:
            return self.warehouse.run_log.runs()
        if table is ETL_LOG:
            return self.warehouse.run_log.steps()
        folders = self.contents(table).folders
        cache_key = (table, *folders)
        if cache_key not in self._scans:
            self._scans[cache_key] = self.warehouse.scan(table, folders)
        return self._scans[cache_key]

    def read_pieces(self, table: Table, values: Iterable[str]) -> DataFrame:
        """Read only the partitions matching `values` from a table written with `folder_per`."""
        partitions = {
            f"piece={hashlib.md5(value.encode()).hexdigest()}" for value in values
        }
        folders = [f for f in self.contents(table).folders if basename(f) in partitions]
        return self.warehouse.scan(table, folders)

    def written_since(self, table: Table, version: int) -> list[str]:
        """Return the table's folders written after `version`, which contain all changed rows."""
        base_folders = set(self.warehouse.snapshot(version).contents(table).folders)
        return [
            f
            for f in self.contents(table).folders
            if not _find_enclosing_folder(f, base_folders)
        ]

    def appended_since(self, table: Table, version: int) -> list[str] | None:
        """Return the folders appended after `version`, or None if changes were not append-only."""
        base_folders = set(self.warehouse.snapshot(version).contents(table).folders)
        folders = self.contents(table).folders
        return (
            [f for f in folders if f not in base_folders]
            if base_folders.issubset(folders)
            else None
        )


class Transaction(Snapshot):
    """A snapshot that reads its own writes. Threads may modify different tables concurrently."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._tables_before = dict(self.tables)
        self._marks_before = dict(self.marks)
        self._found_last_ids: dict[Table, int] = {}

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.tables[table.qualified_name] = self.contents(table)

    def adopt(self, table: Table, paths: list[str]) -> None:
        """Register existing Parquet data as a table without copying or ever modifying it."""
        if table.partition_by or not self.is_empty(table):
            raise ValueError(
                f"{table.qualified_name} has rows or partitions and cannot adopt any."
            )
        folders = [Folder(self.spark, path).path for path in paths]
        self.tables[table.qualified_name] = TableMetadata(table.ddl, folders, None)

    def last_id(self, table: Table) -> int:
        """Return the table's id high-water mark. New ids must be greater."""
        recorded_id = self.contents(table).last_id
        if recorded_id is not None:
            return recorded_id
        if table not in self._found_last_ids:
            max_id = self.read(table).agg(F.max(table.id_column)).first()[0]
            self._found_last_ids[table] = max(max_id or 0, 0)
        return self._found_last_ids[table]

    def add(self, table: Table, write_result: WriteResult) -> WriteResult:
        """Add the output of `Warehouse.write` to the table."""
        self._record(table, self.contents(table).folders, write_result)
        return write_result

    def append(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append rows to the table."""
        return self.add(table, self.warehouse.write(table, rows))

    def replace(
        self, table: Table, rows: DataFrame, retained_paths: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite the table with `rows`, preserving the data in `retained_paths`."""
        write_result = self.warehouse.write(table, rows)
        self._record(table, list(retained_paths), write_result)
        return write_result

    def replace_pieces(self, table: Table, rows: DataFrame, column: str) -> None:
        """Overwrite the partitions present in `rows`, for a table written with `folder_per=column`."""
        write_result = self.warehouse.write(
            table, rows.hint("rebalance", column), folder_per=column
        )
        new_partitions = set(map(basename, write_result.folders))
        retained_paths = [
            f for f in self.contents(table).folders if basename(f) not in new_partitions
        ]
        self._record(table, retained_paths, write_result)

    def merge(self, table: Table, changes_df: DataFrame) -> WriteResult:
        """Upsert `changes_df` into the table by id.

        Only files containing updated rows are rewritten. The changes are written first, so Spark
        knows their size and can broadcast a small change set instead of shuffling the table.
        """
        write_result = self.warehouse.write(table, changes_df)
        retained_paths = self.contents(table).folders
        if write_result.counts.updated:
            written_df = self.warehouse.scan(
                table, write_result.folders, with_action=True
            )
            updated_ids_df = written_df.where(
                f"{ACTION_COLUMN} != '{INSERTED}'"
            ).select(table.id_column)
            retained_paths = self._without_ids(table, updated_ids_df)
        self._record(table, retained_paths, write_result)
        return write_result

    def _without_ids(self, table: Table, ids_df: DataFrame) -> list[str]:
        """Rewrite affected files to exclude the given ids and return the table's resulting paths."""
        df, id_column = self.read(table), table.id_column
        affected_files = files = set(map(path_of, df.inputFiles()))
        if len(files) > 1:
            matched_df = df.select(id_column, "_metadata.file_path").join(
                ids_df, id_column, "left_semi"
            )
            affected_files = {
                path_of(row[0])
                for row in matched_df.select("file_path").distinct().collect()
            }
        remaining_df = self.warehouse.scan(table, sorted(affected_files)).join(
            ids_df, id_column, "left_anti"
        )

        folders = {
            self.warehouse.locate(folder): folder
            for folder in self.contents(table).folders
        }
        affected_folders = {
            _find_enclosing_folder(file, folders) for file in affected_files
        }
        retained_paths = [
            folder for path, folder in folders.items() if path not in affected_folders
        ]
        for file in sorted(files - affected_files):
            if (path := _find_enclosing_folder(file, folders)) in affected_folders:
                retained_paths.append(folders[path] + file.removeprefix(path))
        return retained_paths + self.warehouse.write(table, remaining_df).folders

    def delete(self, table: Table, condition: Column) -> None:
        """Delete rows matching `condition`, rewriting only the folders that contain them."""
        if self.is_empty(table):
            return
        files = (
            self.read(table)
            .where(condition)
            .select("_metadata.file_path")
            .distinct()
            .collect()
        )
        folders = {
            self.warehouse.locate(folder): folder
            for folder in self.contents(table).folders
        }
        affected_folders = {
            folders[_find_enclosing_folder(path_of(file[0]), folders)] for file in files
        }
        if affected_folders:
            remaining_df = self.warehouse.scan(table, sorted(affected_folders)).where(
                ~condition.eqNullSafe(True)
            )
            retained_paths = [
                folder for folder in folders.values() if folder not in affected_folders
            ]
            self._record(
                table, retained_paths, self.warehouse.write(table, remaining_df)
            )

    def _record(
        self, table: Table, retained_paths: list[str], write_result: WriteResult
    ) -> None:
        folders = retained_paths + write_result.folders
        if folders != self.contents(table).folders or not self.has(table):
            last_id = (
                max(self.last_id(table), write_result.last_id) if table.numbered else 0
            )
            self.tables[table.qualified_name] = TableMetadata(
                table.ddl, folders, last_id
            )

    def commit(self) -> None:
        """Commit the changes, rebasing onto any concurrent commits to other tables."""
        if self.tables == self._tables_before and self.marks == self._marks_before:
            return
        while True:
            latest = self.warehouse.snapshot()
            tables = _rebase(self._tables_before, self.tables, latest.tables)
            manifest = {
                "tables": {name: asdict(metadata) for name, metadata in tables.items()},
                "marks": _rebase(self._marks_before, self.marks, latest.marks),
            }
            if self.warehouse.manifests.try_add(latest.version + 1, manifest):
                return


def _find_enclosing_folder(path: str, folders: Container[str]) -> str:
    while path and path not in folders:
        path = path.rpartition("/")[0]
    return path


def _rebase(base: Mapping, pending: Mapping, latest: Mapping) -> dict:
    changes = {
        name: value for name, value in pending.items() if base.get(name) != value
    }
    conflicts = sorted(name for name in changes if latest.get(name) != base.get(name))
    if conflicts:
        raise ConcurrentChangeError(
            f"Changed by another writer: {', '.join(conflicts)}"
        )
    return {**latest, **changes}
