"""Read tables from either a warehouse or a folder of Parquet tables."""

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lakemart.model.tables import Table
from lakemart.sources.files import Folder
from lakemart.sources.scratch import new_scratch_path
from lakemart.sources.warehouse import MANIFESTS, Warehouse


class Tables(Protocol):
    """Read interface for a consistent set of tables."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame: ...

    def paths(self, table: Table) -> list[str]: ...


class TableFolder:
    """A folder that stores each table as a file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self._folder = folder

    def paths(self, table: Table) -> list[str]:
        return [self._folder / f"{table.name}.parquet"]

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(*self.paths(table))


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at `location`, either a warehouse root or a folder of Parquet tables."""
    folder = Folder(spark, location)
    if folder.has(MANIFESTS):
        return Warehouse(spark, location).snapshot()
    return TableFolder(spark, folder)


def create_shallow_clone(
    spark: SparkSession, location: str, tables: Iterable[Table]
) -> Warehouse:
    """Shallow-clone the given tables from `location` into a new warehouse in scratch storage.

    No data is copied, and writes to the clone do not affect the source tables.
    """
    source_tables = open_tables(spark, location)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction() as txn:
        for table in tables:
            txn.adopt(table, source_tables.paths(table))
    return warehouse
