"""Shared test helpers."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from lakemart.model.feeds import Feed
from lakemart.sources.scratch import create_literal_df

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# A valid, synthetic raw sales record.
_DEFAULT_SALE = {
    "batch_id": "b1",
    "load_type": "INITIAL",
    "staged_at": datetime(2024, 7, 1, 2),
    "source_file": "b1.parquet",
    "customer_id": "C1",
    "customer_firstname": "ada",
    "customer_email": "ada@example.test",
    "product_id": "P1",
    "product_category": "hats",
    "unit_cost": "4.00",
    "unit_price": "10.00",
    "transaction_date": "2024-06-15",
    "quantity_sold": "1",
    "sales_amount": "10.00",
    "payment_method": "cash",
    "employee_id": "E1",
    "employee_title": "clerk",
    "employee_salary": "30000",
    "storebranch_id": "B1",
    "storebranch_city": "leeds",
    "supplier_id": "S1",
    "shipping_id": "H1",
}


def sale(src_id: int, **values) -> dict:
    """Build a raw sale with a transaction ID derived from `src_id`; `values` override the defaults."""
    return {**_DEFAULT_SALE, "src_id": src_id, "transaction_id": f"T{src_id}", **values}


def make_df(spark, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return create_literal_df(spark, (dict(zip(column_names, row)) for row in rows), ddl)


def append_raw_sales(warehouse, feed: Feed, *sales: dict) -> None:
    """Append sales to a feed's raw table."""
    with warehouse.transaction() as txn:
        txn.append(feed.raw, create_literal_df(warehouse.spark, sales, feed.raw.ddl))


def write_parquet_file(path: Path, rows: list[dict], **options) -> Path:
    """Write the rows to a single Parquet file, inferring the schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), path, **options)
    return path


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_column_function(
    spark, function, values: list, sql_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = make_df(spark, f"value {sql_type}", *((value,) for value in values))
    return [row[0] for row in df.select(function(df["value"])).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Run the query and return the column names and row count of each shuffle."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((set(node.schema().fieldNames()), row_count))
        nodes.extend(map(node.children().apply, range(node.children().size())))
    return stats


def get_scanned_paths(df: DataFrame) -> list[str]:
    """Return the paths the query reads, listing each once per scan in the optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        path
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
        for path in leaf.relation().location().rootPaths().mkString("\n").splitlines()
    ]


@contextmanager
def noted_writes():
    """Record the columns and scanned paths (see `get_scanned_paths`) of each Parquet write in the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        writes.append((set(writer._df.columns), get_scanned_paths(writer._df)))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not (unexpected or missing), (
        f"{len(unexpected)} surplus: {sorted(unexpected, key=str)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(
    df: DataFrame, connection, sql: str, allow_generated_ids: bool = False
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query.

    With `allow_generated_ids`, the query returns null in its first column for newly generated IDs.
    The DataFrame's generated IDs must be unique, positive and greater than all explicit IDs.
    """
    relation = connection.sql(sql)
    assert df.columns == relation.columns
    actual, expected = df.collect(), relation.fetchall()
    if allow_generated_ids:
        explicit_ids = {row[0] for row in expected} - {None}
        generated_ids = [row[0] for row in actual if row[0] not in explicit_ids]
        assert len(set(generated_ids)) == len(generated_ids)
        assert not generated_ids or min(generated_ids) > max(explicit_ids | {0})
        actual = [
            (row[0] if row[0] in explicit_ids else None, *row[1:]) for row in actual
        ]
    assert_same_rows(actual, expected)
