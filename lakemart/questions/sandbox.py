"""The final guardrail: run untrusted SQL with read-only access to an allowlist of tables.

Spark parses and analyzes each statement in an isolated session; this module only inspects the
resulting plans. It substitutes for database privileges, which Spark doesn't have.
"""

import json
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import WHITE_SPACE
from lakemart.model.feeds import RAW_TABLES
from lakemart.model.tables import (
    CE_EMPLOYEES,
    CORE_TABLES,
    DM_EMPLOYEES,
    EMPLOYEES_PUBLIC,
    ETL_LOG,
    ETL_RUN,
    SQL_REQUESTS,
    Table,
)
from lakemart.questions.dialect import to_spark_dialect
from lakemart.questions.faults import is_statement_error
from lakemart.reports.employees import employees_public
from lakemart.session import MAX_CONCURRENT_ACTIONS, SPARK_ERRORS, get_error_message
from lakemart.sources.catalog import PUBLIC_TABLES, register_tables
from lakemart.sources.tables import open_tables
from lakemart.sources.warehouse import Warehouse

MALFORMED = "malformed"
FORBIDDEN = "forbidden"
FAILED = "failed"
OUTCOME_SCHEMA = "statement_id string, fault string, fault_message string"
STATEMENTS_PER_PAGE = 256

_STATEMENT_PREFETCH_SIZE = 4096
_LOG_TABLES = (ETL_RUN, ETL_LOG, SQL_REQUESTS)
_INTERNAL_SCHEMAS = ("src", "stg_cln", "bl_3nf", "bl_cn", "public")
_INHERITED_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")
_ELIMINATE_LIMITS_RULE = "org.apache.spark.sql.catalyst.optimizer.EliminateLimits"
_SANDBOX_SETTINGS = {
    # ANSI SQL: double quotes delimit identifiers, and reserved keywords are not valid identifiers.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.ansi.enforceReservedKeywords": "true",
    # Block querying files by path and reading config or environment variables through ${...}.
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    # The row limit puts a stage boundary between the query and the single task that writes the
    # result. If it were optimized away for a small result, that task would run the last join alone.
    "spark.sql.optimizer.excludedRules": _ELIMINATE_LIMITS_RULE,
    "spark.sql.adaptive.optimizer.excludedRules": _ELIMINATE_LIMITS_RULE,
    # AQE sizes partitions by compressed bytes, and a key column can compress by 100x.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Plan nodes that let a query execute arbitrary code: TRANSFORM, reflect() and its variants.
_CODE_EXECUTION_NODES = {
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
}


@dataclass(frozen=True)
class Limits:
    """Per-statement timeout in seconds and the maximum number of concurrent statements."""

    timeout: float = 300
    concurrency: int = MAX_CONCURRENT_ACTIONS


class Refused(Exception):
    """A statement was rejected or timed out. `fault` is MALFORMED, FORBIDDEN or FAILED."""

    def __init__(self, fault: str, message: str):
        super().__init__(message)
        self.fault = fault


def _get_plan_nodes(plan: Any) -> list[dict[str, Any]]:
    """Return a plan's operators and expressions, including subqueries, each with its `kind`."""
    nodes = []

    def collect_node(node: dict[str, Any]) -> dict[str, Any]:
        if "class" in node:
            nodes.append({**node, "kind": node["class"].rpartition(".")[2]})
        return node

    try:
        json.loads(plan.toJSON(), object_hook=collect_node)
    except SPARK_ERRORS as error:
        raise Refused(
            FAILED, "The statement is too intricate to be checked."
        ) from error
    return nodes


def _parse_name_parts(raw_parts: str | list) -> list[str]:
    return raw_parts.lower().strip("[]").split(", ") if raw_parts else []


class Sandbox:
    """An isolated session that can read only exposed views and `catalog_tables`.

    Referencing a `restricted` table or any table in `restricted_schemas` is forbidden, whether or
    not it exists. All other tables are treated as unknown. Statements are parsed as ANSI SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        restricted: Iterable[Table],
        catalog_tables: Iterable[Table] = (),
        restricted_schemas: Iterable[str] = (),
        limits: Limits = Limits(),
    ):
        self.session = spark.newSession()
        inherited_settings = {
            name: spark.conf.get(name) for name in _INHERITED_SETTINGS
        }
        for name, value in (inherited_settings | _SANDBOX_SETTINGS).items():
            self.session.conf.set(name, value)
        self._restricted = {table.name for table in restricted}
        self._permitted = {table.qualified_name for table in catalog_tables}
        self._restricted_schemas = set(restricted_schemas)
        self._limits = limits

    def expose(self, name: str, df: DataFrame) -> None:
        """Register `df`, which must belong to `session`, as a temp view statements can read."""
        df.createOrReplaceTempView(name)
        self._permitted.add(name)

    def prepare(self, statement: str) -> DataFrame:
        """Validate a query and return it lazily. Raises `Refused` or Spark errors."""
        statement = to_spark_dialect(statement.rstrip(WHITE_SPACE + ";"))
        try:
            # `sql` executes commands eagerly, so first verify that the statement is a query.
            with self._parser() as parser:
                parsed_nodes = _get_plan_nodes(parser.parseQuery(statement))
        except ParseException as error:
            raise Refused(MALFORMED, get_error_message(error)) from error
        for node in parsed_nodes:
            if node["kind"] == "UnresolvedRelation":
                self._check_name(_parse_name_parts(node["multipartIdentifier"]))

        result = self.session.sql(statement)
        for node in _get_plan_nodes(result._jdf.queryExecution().analyzed()):
            if node["kind"] in _CODE_EXECUTION_NODES:
                raise Refused(FAILED, "Programs and Java methods are not available.")
            if node["kind"] == "SubqueryAlias":
                self._check_origin(node["identifier"])
        return result

    @contextmanager
    def _parser(self) -> Iterator[Any]:
        """Yield Spark's parser, which takes its dialect from the thread's active session."""
        session_class = getattr(
            self.session._jvm, "org.apache.spark.sql.classic.SparkSession"
        )
        previous = session_class.getActiveSession()
        session_class.setActiveSession(self.session._jsparkSession)
        try:
            yield self.session._jsparkSession.sessionState().sqlParser()
        finally:
            session_class.setActiveSession(
                previous.get() if previous.isDefined() else None
            )

    def _check_name(self, parts: list[str]) -> None:
        if parts[-1] in self._restricted or self._restricted_schemas.intersection(
            parts[-2:-1]
        ):
            raise Refused(FORBIDDEN, f"No permission to read {'.'.join(parts)}.")

    def _check_origin(self, identifier: dict[str, Any]) -> None:
        """Reject catalog tables outside the allowlist. Only catalog tables have a qualifier."""
        if qualifier := _parse_name_parts(identifier["qualifier"]):
            name = f"{qualifier[-1]}.{identifier['name'].lower()}"
            if name not in self._permitted:
                self._check_name(name.split("."))
                raise Refused(FAILED, f"The table {name} is not available.")

    def run(
        self, statement: str, action: Callable[[DataFrame], dict[str, Any]]
    ) -> dict[str, Any]:
        """Apply `action` to the statement's result, or return a `fault` and its message.

        Storage and cluster failures are re-raised, since they are not caused by the statement.
        """
        try:
            with self._time_limit():
                return action(self.prepare(statement))
        except Refused as rejection:
            return {"fault": rejection.fault, "fault_message": str(rejection)}
        except (*SPARK_ERRORS, RecursionError) as error:
            if not is_statement_error(error):
                raise
            return {"fault": FAILED, "fault_message": get_error_message(error)}

    @contextmanager
    def running(
        self, statements: DataFrame, action: Callable[[Row, DataFrame], dict[str, Any]]
    ) -> Iterator[Iterator[tuple[Row, Future]]]:
        """Run each row's `sql_text` concurrently and yield an ordered iterator of (row, future).

        Only the driver can submit queries, so statements are streamed to it through a bounded
        queue. Later statements keep running while the caller waits for a slow one.
        """
        pool = ThreadPoolExecutor(self._limits.concurrency)
        inherit_properties = inheritable_thread_target(statements.sparkSession)

        def submit_statements() -> Iterator[tuple[Row, Future]]:
            pending = deque()
            for row in statements.toLocalIterator():
                future = pool.submit(
                    inherit_properties(self.run), row["sql_text"], partial(action, row)
                )
                pending.append((row, future))
                if len(pending) > _STATEMENT_PREFETCH_SIZE:
                    yield pending.popleft()
            yield from pending

        try:
            yield submit_statements()
        finally:
            pool.shutdown(cancel_futures=True)

    @contextmanager
    def _time_limit(self) -> Iterator[None]:
        sc = self.session.sparkContext
        tag = uuid.uuid4().hex
        timeout = self._limits.timeout
        done = threading.Event()
        timed_out = threading.Event()

        def cancel_on_timeout() -> None:
            # A query can launch several jobs in sequence, so keep cancelling until it terminates.
            while not done.wait(1 if timed_out.is_set() else timeout):
                timed_out.set()
                sc.cancelJobsWithTag(tag)

        sc.addJobTag(tag)
        threading.Thread(target=cancel_on_timeout, daemon=True).start()
        try:
            yield
        except SPARK_ERRORS as error:
            if not timed_out.is_set():
                raise
            message = (
                f"The statement was ended at the time limit of {timeout:g} seconds."
            )
            raise Refused(FAILED, message) from error
        finally:
            done.set()
            sc.removeJobTag(tag)


def create_core_sandbox(
    spark: SparkSession, location: str, limits: Limits = Limits()
) -> Sandbox:
    """Create a sandbox over the core tables, exposing employees only as `v_employees_public`."""
    sandbox = Sandbox(spark, (CE_EMPLOYEES, *RAW_TABLES, *_LOG_TABLES), limits=limits)
    tables = open_tables(sandbox.session, location)
    for table in CORE_TABLES:
        if table is not CE_EMPLOYEES:
            sandbox.expose(table.name, tables.read(table))
    sandbox.expose(EMPLOYEES_PUBLIC.name, employees_public(sandbox.session, location))
    return sandbox


def create_star_sandbox(warehouse: Warehouse, limits: Limits = Limits()) -> Sandbox:
    """Create a sandbox over the warehouse's star schema. The `bl_dm.` qualifier is optional."""
    register_tables(warehouse.snapshot(), PUBLIC_TABLES)
    spark = warehouse.spark
    sandbox = Sandbox(spark, [DM_EMPLOYEES], PUBLIC_TABLES, _INTERNAL_SCHEMAS, limits)
    sandbox.session.catalog.setCurrentDatabase(PUBLIC_TABLES[0].schema)
    return sandbox


def statement_id(statement: str) -> Column:
    """Return the SHA-256 hash used as the key for a statement's stored outcome."""
    return F.sha2(statement, 256)
