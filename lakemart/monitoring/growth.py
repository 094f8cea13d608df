"""Table growth metrics computed from historical warehouse snapshots."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import money_total
from lakemart.model.tables import (
    CE_CUSTOMERS,
    CE_PRODUCTS,
    CE_TRANSACTIONS,
    FCT_TRANSACTIONS,
    Table,
)
from lakemart.operators.rows import union_all
from lakemart.sources.scratch import create_literal_df
from lakemart.sources.tables import Tables
from lakemart.sources.warehouse import Snapshot, Warehouse

_ROW_COUNT_TABLES = {
    "product_rows": CE_PRODUCTS,
    "customer_rows": CE_CUSTOMERS,
    "transaction_rows": CE_TRANSACTIONS,
    "fact_rows": FCT_TRANSACTIONS,
}


def _group_folders_by_versions(
    snapshots: Iterable[Snapshot], table: Table
) -> dict[tuple, list[str]]:
    """Group the table's folders by the snapshot versions that reference them."""
    versions_by_folder = defaultdict(list)
    for snapshot in snapshots:
        for folder in snapshot.contents(table).folders:
            versions_by_folder[folder].append(snapshot.version)
    folders_by_versions = defaultdict(list)
    for folder, versions in versions_by_folder.items():
        folders_by_versions[tuple(versions)].append(folder)
    return folders_by_versions


def get_last_load_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each finished run of the latest load with the row counts visible right after it.

    Folders are immutable, so each is counted once for all versions that reference it.
    """
    is_latest_load = F.col("load_id") == warehouse.run_log.last_run().get("load_id")
    runs_df = warehouse.run_log.runs().where(
        is_latest_load & F.col("run_end").isNotNull()
    )
    versions = {row[0] for row in runs_df.select("warehouse_version").collect()}
    snapshots = [warehouse.snapshot(version) for version in versions]
    ddl = ", ".join(
        f"{name} bigint" for name in ("warehouse_version", *_ROW_COUNT_TABLES)
    )
    count_dfs = [create_literal_df(warehouse.spark, [], ddl)]
    for name, table in _ROW_COUNT_TABLES.items():
        for folder_versions, folders in _group_folders_by_versions(
            snapshots, table
        ).items():
            count_df = warehouse.scan(table, folders).agg(F.count("*").alias(name))
            count_dfs.append(
                count_df.withColumn(
                    "warehouse_version", F.explode(F.lit(list(folder_versions)))
                )
            )
    row_counts_df = (
        union_all(count_dfs)
        .groupBy("warehouse_version")
        .agg(*(F.sum(name).alias(name) for name in _ROW_COUNT_TABLES))
    )
    return (
        runs_df.join(row_counts_df, "warehouse_version", "left")
        .fillna(0, list(_ROW_COUNT_TABLES))
        .withColumns(
            {"layer": F.col("job_name"), "has_error": F.col("notes").isNotNull()}
        )
        .select("attempt", "layer", "run_status", "has_error", *_ROW_COUNT_TABLES)
    )


def fact_growth_by_month(before: Tables, after: Tables) -> DataFrame:
    """Return prior and added fact row counts, plus current revenue and profit, per sale month."""
    before_df = before.read(FCT_TRANSACTIONS).select(
        "event_month", F.lit(True).alias("earlier")
    )
    before_count = F.count("earlier")
    return (
        union_all([before_df, after.read(FCT_TRANSACTIONS)])
        .groupBy(F.col("event_month").alias("month_key"))
        .agg(
            before_count.alias("facts_before"),
            (F.count("transaction_src_id") - before_count).alias("facts_added"),
            money_total("transaction_sale_amount").alias("revenue"),
            money_total("transaction_gross_profit").alias("gross_profit"),
        )
    )
