"""Key, referential integrity and accepted value checks for the core tables and the ETL log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.model.conventions import (
    FAILED,
    LOG_LAYERS,
    RUNNING,
    STARTED,
    SUCCESS,
    UNKNOWN_ID,
)
from lakemart.model.entities import ENTITIES, SALE_ENTITIES, SALE_KEY
from lakemart.model.tables import (
    CE_TRANSACTIONS,
    DIM_DATES,
    DM_JUNK,
    ETL_LOG,
    ETL_RUN,
    FCT_TRANSACTIONS,
    JUNK_ATTRIBUTES,
    Table,
)
from lakemart.operators.rows import union_all
from lakemart.sources.scratch import create_literal_df
from lakemart.sources.tables import Tables, open_tables

# Maps each table to the tables it references. A foreign key is named after its target's id column.
FOREIGN_KEYS: dict[Table, tuple[Table, ...]] = {
    CE_TRANSACTIONS: tuple(entity.core for entity in SALE_ENTITIES),
    **{entity.core: (entity.parent.core,) for entity in ENTITIES if entity.parent},
    ETL_LOG: (ETL_RUN,),
}
NATURAL_KEYS: dict[Table, tuple[str, ...]] = {
    **{entity.core: entity.row_key for entity in ENTITIES},
    CE_TRANSACTIONS: SALE_KEY,
}
STAR_KEYS: dict[Table, tuple[str, ...]] = {
    **{entity.dimension: (entity.src_id,) for entity in ENTITIES},
    DIM_DATES: ("date_key",),
    DM_JUNK: tuple(JUNK_ATTRIBUTES),
    FCT_TRANSACTIONS: ("transaction_src_id",),
}
ALLOWED_VALUES = {
    (ETL_RUN, "run_status"): (RUNNING, SUCCESS, FAILED),
    (ETL_LOG, "status"): (STARTED, SUCCESS, FAILED),
    (ETL_LOG, "layer"): LOG_LAYERS,
}


def sum_counts_where(condition: Column) -> Column:
    """Sum the `count` column over pre-aggregated rows that match `condition`."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def foreign_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Count null, unknown-member and dangling references for each foreign key.

    Each table is read once and pre-aggregated by value, so each id is joined once per foreign key.
    """
    tables = open_tables(spark, location)
    references = union_all(
        tables.read(table)
        .unpivot([], [target.id_column for target in targets], "column_name", "id")
        .withColumn("table_name", F.lit(table.name))
        for table, targets in FOREIGN_KEYS.items()
    )
    target_ids = union_all(
        tables.read(target).unpivot([], [target.id_column], "column_name", "id")
        for target in dict.fromkeys(sum(FOREIGN_KEYS.values(), ()))
    ).withColumn("found", F.lit(True))
    zero_counts = [
        {"table_name": table.name, "column_name": target.id_column, "count": 0}
        for table, targets in FOREIGN_KEYS.items()
        for target in targets
    ]
    reference_counts = references.groupBy("table_name", "column_name", "id").count()
    is_dangling = (F.col("id") != UNKNOWN_ID) & F.col("found").isNull()
    return (
        reference_counts.join(target_ids, ["column_name", "id"], "left")
        .unionByName(
            create_literal_df(
                spark,
                zero_counts,
                "table_name string, column_name string, count bigint",
            ),
            allowMissingColumns=True,
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_counts_where(F.col("id").isNull()).alias("null_rows"),
            sum_counts_where(F.col("id") == UNKNOWN_ID).alias("unknown_rows"),
            sum_counts_where(is_dangling).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_ids"),
        )
    )


def count_key_violations(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return a one-row summary of the duplicates and nulls in the `key` columns."""
    has_null = F.expr(" OR ".join(f"{column} IS NULL" for column in key))
    is_duplicate = F.col("count") > 1
    return (
        rows.groupBy(*key)
        .count()
        .select(
            F.lit(", ".join(key)).alias("key_columns"),
            sum_counts_where(F.lit(True)).alias("total_rows"),
            sum_counts_where(has_null).alias("null_rows"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            sum_counts_where(is_duplicate).alias("repeated_rows"),
        )
    )


def _check_keys(
    tables: Tables, keys_by_table: dict[Table, tuple[str, ...]]
) -> DataFrame:
    return union_all(
        count_key_violations(tables.read(table), key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, key in keys_by_table.items()
    )


def natural_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Check that each core table's natural key is non-null and unique, as the merges assume."""
    return _check_keys(open_tables(spark, location), NATURAL_KEYS)


def star_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Check each star schema table for duplicate keys. Only junk dimension keys may have nulls."""
    return _check_keys(open_tables(spark, location), STAR_KEYS)


def log_domain_check(spark: SparkSession, location: str) -> DataFrame:
    """Count each status and layer value in the ETL log and flag whether it is allowed."""
    tables = open_tables(spark, location)
    return union_all(
        tables.read(table)
        .groupBy(F.col(column).alias("found_value"))
        .count()
        .select(
            F.lit(f"{table.name}.{column}").alias("column_name"),
            "found_value",
            F.col("count").alias("row_count"),
            F.col("found_value").isin(*allowed).eqNullSafe(True).alias("is_allowed"),
        )
        for (table, column), allowed in ALLOWED_VALUES.items()
    )
