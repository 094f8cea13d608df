"""ETL audit log with one run per layer and one log row per step.

Start and end events are separate small files, written outside the load's transaction. Failures
are therefore logged even when the load is rolled back, and a killed process leaves a start
event with no matching end event.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import utc_now
from lakemart.model.conventions import FAILED, RUNNING, STARTED, SUCCESS
from lakemart.model.tables import ETL_LOG, ETL_RUN, ROW_COUNTS, Table, id_columns
from lakemart.operators.rows import first_per_key
from lakemart.session import describe_error
from lakemart.sources.files import Folder, Journal
from lakemart.sources.scratch import read_json

# log_id = run_id * _MAX_STEPS_PER_RUN + the step's sequence number within the run.
_MAX_STEPS_PER_RUN = 1000

# Run records also store the state needed to resume a load and the resulting warehouse version.
_RUNS_TABLE = replace(
    ETL_RUN,
    columns={
        **ETL_RUN.columns,
        "load_id": "string",
        "attempt": "int",
        "load_date": "date",
        "later_layers": "array<string>",
        "warehouse_version": "bigint",
    },
)
_STEPS_TABLE = replace(ETL_LOG, columns={**ETL_LOG.columns, **id_columns(*ROW_COUNTS)})


@dataclass(frozen=True)
class RowCounts:
    """Number of rows inserted, updated and skipped by a step."""

    inserted: int = 0
    updated: int = 0
    skipped: int = 0


class RunLog:
    """Log of a warehouse's ETL runs and their steps."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._starts = Journal(spark, self._folder / _RUNS_TABLE.name)

    def start(self, layer: str, **metadata: Any) -> "Run":
        """Log the start of a run for `layer`."""
        record = {
            "job_name": layer,
            "run_status": RUNNING,
            "run_start": utc_now(),
            "run_by": self._spark.sparkContext.sparkUser(),
            **metadata,
        }
        return Run(
            self._folder, {**record, "run_id": self._starts.add(record, "run_id")}
        )

    def last_run(self) -> dict[str, Any]:
        """Return the latest run record, or an empty dict if there are no runs."""
        run_id = self._starts.last_number()
        end_path = _get_event_path(_RUNS_TABLE, run_id, "end")
        return (
            self._folder.read_json(end_path)
            if self._folder.has(end_path)
            else self._starts.read(run_id)
        )

    def runs(self) -> DataFrame:
        return self._current(_RUNS_TABLE, "run_end")

    def steps(self) -> DataFrame:
        return self._current(_STEPS_TABLE, "finished_at")

    def _current(self, table: Table, end_time_column: str) -> DataFrame:
        events_df = read_json(self._spark, self._folder, table.name, table.ddl)
        return first_per_key(
            events_df, [table.id_column], F.desc_nulls_last(end_time_column)
        )


def _get_event_path(table: Table, record_id: int, event: str) -> str:
    return f"{table.name}/{record_id:010d}.{event}.json"


class Run:
    """A run in progress. Its steps may be logged from multiple threads."""

    def __init__(self, folder: Folder, record: dict[str, Any]):
        self._folder = folder
        self._record = record
        self._log_ids = itertools.count(record["run_id"] * _MAX_STEPS_PER_RUN + 1)

    def step(self, name: str, step_fn: Callable[[], RowCounts]) -> RowCounts:
        """Run `step_fn`, logging its start and then its row counts or error."""
        log_id = next(self._log_ids)
        record = {
            "log_id": log_id,
            "run_id": self._record["run_id"],
            "procedure_name": name,
            "layer": self._record["job_name"],
            "status": STARTED,
            "started_at": utc_now(),
            "run_by": self._record["run_by"],
        }

        def log_end(**outcome: Any) -> None:
            end_record = {**record, **outcome, "finished_at": utc_now()}
            self._folder.add_json(
                _get_event_path(_STEPS_TABLE, log_id, "end"), [end_record]
            )

        self._folder.add_json(_get_event_path(_STEPS_TABLE, log_id, "start"), [record])
        try:
            counts = step_fn()
        except Exception as error:
            log_end(status=FAILED, error_message=describe_error(error))
            raise
        log_end(
            status=SUCCESS,
            rows_inserted=counts.inserted,
            rows_updated=counts.updated,
            rows_skipped=counts.skipped,
        )
        return counts

    def finish(
        self, warehouse_version: int, error: BaseException | None = None
    ) -> None:
        """Log the run's final status and the warehouse version visible to readers at that time."""
        end_record = {
            **self._record,
            "run_status": FAILED if error else SUCCESS,
            "run_end": utc_now(),
            "notes": describe_error(error) if error else None,
            "warehouse_version": warehouse_version,
        }
        self._folder.add_json(
            _get_event_path(_RUNS_TABLE, end_record["run_id"], "end"), [end_record]
        )
