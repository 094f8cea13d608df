"""A single run of a layer: a warehouse transaction and its record in the load log."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import timestamp_literal, utc_now
from lakemart.model.tables import DIMENSIONS, Table
from lakemart.model.unknown import build_unknown_member
from lakemart.operators.keys import assign_surrogate_keys
from lakemart.operators.merge import with_merge_actions
from lakemart.operators.rows import union_all
from lakemart.session import run_concurrently
from lakemart.sources.run_log import RowCounts, Run
from lakemart.sources.scratch import create_literal_df, materialized
from lakemart.sources.warehouse import Transaction, Warehouse, WriteResult


@dataclass
class LayerRun:
    """Context shared by a layer's steps. `written` holds the merge result for each table."""

    tables: Transaction
    log: Run
    load_date: date
    rebuild: bool = False
    now: datetime = field(default_factory=utc_now)
    written: dict[Table, WriteResult] = field(default_factory=dict)

    def step(self, name: str, func: Callable[..., RowCounts], *args: Any) -> None:
        """Call `func(self, *args)` and log it as the step `name`."""
        self.log.step(name, partial(func, self, *args))

    def steps(self, steps: Mapping[str, Callable[[], RowCounts]]) -> None:
        """Run independent steps concurrently, logging each under its name."""
        tasks = [partial(self.log.step, name, func) for name, func in steps.items()]
        run_concurrently(self.tables.spark, tasks)

    @contextmanager
    def shared(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize `df` for reuse by several steps, deleting the temporary copy on exit.

        Materialization is logged as a step with zero row counts so that failures are recorded.
        """
        with ExitStack() as stack:
            materialized_df = df

            def materialize_df() -> RowCounts:
                nonlocal materialized_df
                materialized_df = stack.enter_context(materialized(df, name))
                return RowCounts()

            self.log.step(name, materialize_df)
            yield materialized_df

    def take_new_rows(self, table: Table) -> DataFrame | None:
        """Return the rows appended to an input table since a successful run last consumed it.

        Return None if a full scan is required: on the first run, on a `rebuild`, or after any of
        the table's rows were replaced.
        """
        return self._take(table, self.tables.appended_since)

    def take_changed_rows(self, table: Table) -> DataFrame:
        """Return the rows merged since the watermark, or all rows on a first run or `rebuild`."""
        changed_df = self._take(table, self.tables.written_since)
        return self.tables.read(table) if changed_df is None else changed_df

    def _take(
        self, table: Table, get_folders_since: Callable[[Table, int], list | None]
    ) -> DataFrame | None:
        watermark_key = f"taken.{table.qualified_name}"
        last_version = None if self.rebuild else self.tables.marks.get(watermark_key)
        folders = (
            None if last_version is None else get_folders_since(table, last_version)
        )
        if folders != []:
            self.tables.marks[watermark_key] = self.tables.version
        return None if folders is None else self.tables.warehouse.scan(table, folders)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the audit timestamps: update time on every row, insert time only where missing."""
        now = timestamp_literal(self.now)
        inserted_at = (
            F.coalesce("ta_insert_dt", now) if "ta_insert_dt" in df.columns else now
        )
        return df.withColumns({"ta_insert_dt": inserted_at, "ta_update_dt": now})

    def merge(
        self, table: Table, changes_df: DataFrame, key_cols: Sequence[str]
    ) -> RowCounts:
        """Merge changes with audit timestamps. `key_cols` determines new surrogate keys' order."""
        keyed_df = assign_surrogate_keys(
            changes_df, table.id_column, key_cols, self.tables.last_id(table)
        )
        return self.store(table, self.stamp(keyed_df))

    def store(self, table: Table, changes_df: DataFrame) -> RowCounts:
        """Merge fully prepared rows, adding the unknown member on a dimension's initial load."""
        if table in DIMENSIONS and self.tables.is_empty(table):
            unknown_df = create_literal_df(
                self.tables.spark, [build_unknown_member(table)], table.ddl
            )
            changes_df = union_all([changes_df, unknown_df])
        self.written[table] = self.tables.merge(table, changes_df)
        return self.written[table].counts

    def changes(self, table: Table) -> DataFrame:
        """Read back the rows that this run inserted or updated in the table."""
        return self.tables.warehouse.scan(
            table, self.written[table].folders, with_action=True
        )

    def merged(self, table: Table) -> DataFrame:
        """Return the merged table with the `action` that this run applied to each row."""
        return with_merge_actions(
            self.tables.read(table), self.changes(table), table.id_column
        )


@contextmanager
def layer_run(
    warehouse: Warehouse,
    layer: str,
    load_date: date | None = None,
    rebuild: bool = False,
    **metadata: Any,
) -> Iterator[LayerRun]:
    """Run a layer's steps atomically: commit all changes on success and none on error.

    New versions are effective from `load_date`, which defaults to today. `metadata` is added to
    the run's log record.
    """
    load_date = load_date or utc_now().date()
    log = warehouse.run_log.start(
        layer, load_date=load_date, rebuild=rebuild, **metadata
    )
    try:
        with warehouse.transaction() as tables:
            yield LayerRun(tables, log, load_date, rebuild)
    except Exception as error:
        log.finish(warehouse.manifests.last_number(), error)
        raise
    log.finish(warehouse.manifests.last_number())
