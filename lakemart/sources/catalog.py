"""SQL access to a warehouse under its schema names, such as `bl_dm.fct_transactions_dd`."""

from collections.abc import Iterable, Iterator
from posixpath import commonprefix

from lakemart.model.feeds import FEEDS, RAW_TABLES, STREAMED_TABLES
from lakemart.model.tables import (
    CORE_TABLES,
    DM_EMPLOYEES,
    EMPLOYEES_PUBLIC,
    INGEST_LOG,
    REJECT_SALES,
    STAR_TABLES,
    Table,
)
from lakemart.sources.files import literal_path
from lakemart.sources.warehouse import Snapshot

# Tables exposed to analysts and the question service: the star schema, with employee data masked.
PUBLIC_TABLES = (
    *(table for table in STAR_TABLES if table is not DM_EMPLOYEES),
    EMPLOYEES_PUBLIC,
)
INTERNAL_TABLES = (
    *RAW_TABLES,
    *STREAMED_TABLES.values(),
    *(feed.staged for feed in FEEDS),
    REJECT_SALES,
    *CORE_TABLES,
    DM_EMPLOYEES,
    INGEST_LOG,
)
_TABLE_COMMENT = "Kept by lakemart; do not write to it."


def register_tables(
    snapshot: Snapshot, tables: Iterable[Table] = PUBLIC_TABLES
) -> None:
    """Register the snapshot's tables as external catalog tables. Call again after each load.

    Treat them as read-only. Raises ValueError if a name is used by a table lakemart didn't create.
    """
    spark = snapshot.spark
    for table in tables:
        name = table.qualified_name
        database_path = snapshot.warehouse.root / f"_catalog/{table.schema}"
        if spark.catalog.tableExists(name):
            existing_table = spark.catalog.getTable(name)
            if (existing_table.description, existing_table.tableType) != (
                _TABLE_COMMENT,
                "EXTERNAL",
            ):
                raise ValueError(f"The catalog already has another table named {name}.")
            spark.sql(f"DROP TABLE {name}")

        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {table.schema} LOCATION {_quote_sql_string(database_path)}"
        )
        paths = snapshot.paths(table)
        definition = f"({table.ddl}) USING parquet"
        if table.partition_by:
            # A month has one directory per load that wrote to it, so also partition by `write`.
            partition_clause = f"PARTITIONED BY (write, {table.partition_by})"
            definition = f"({table.ddl}, write string) USING parquet {partition_clause}"
        location = (
            _build_path_glob(paths)
            if paths and not table.partition_by
            else database_path
        )
        spark.sql(
            f"CREATE TABLE {name} {definition} LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(_TABLE_COMMENT)}"
        )
        if paths and table.partition_by:
            spark.sql(
                f"ALTER TABLE {name} ADD {' '.join(_iter_partition_specs(snapshot, table))}"
            )


def _iter_partition_specs(snapshot: Snapshot, table: Table) -> Iterator[str]:
    root = snapshot.warehouse.root
    for folder in snapshot.contents(table).folders:
        write_id = _quote_sql_string(folder.rpartition("=")[2])
        for partition in root.subfolders(folder):
            yield f"PARTITION (write={write_id}, {partition}) LOCATION {_quote_sql_string(root / f'{folder}/{partition}')}"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_path_glob(paths: list[str]) -> str:
    """Build a glob that matches exactly these paths, which must be on the same file system."""
    parent = commonprefix(paths).rpartition("/")[0]
    relative_paths = (
        literal_path(path[len(parent) + 1 :]).replace(",", r"\,") for path in paths
    )
    return f"{literal_path(parent)}/{{{','.join(relative_paths)}}}"
