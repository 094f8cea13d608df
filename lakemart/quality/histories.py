"""Checks for the customer and employee SCD Type 2 histories and the sales that reference them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.model.conventions import MIN_DATE, MAX_DATE, FEED_KEY, UNKNOWN_ID
from lakemart.model.entities import VERSIONED_ENTITIES, Entity
from lakemart.model.tables import CE_TRANSACTIONS, VALIDITY_COLUMNS
from lakemart.operators.lookup import join_lookup, resolve_versions_as_of
from lakemart.operators.rows import union_all
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import Tables, open_tables

_MEMBER_KEY = ("entity", "member_src_id", *FEED_KEY)


def _read_versions(tables: Tables, entity: Entity) -> DataFrame:
    return tables.read(entity.core).selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.src_id} AS member_src_id",
        *FEED_KEY,
        f"{entity.id} AS version_id",
        *VALIDITY_COLUMNS,
    )


def _read_all_versions(tables: Tables) -> DataFrame:
    return union_all(_read_versions(tables, entity) for entity in VERSIONED_ENTITIES)


def history_integrity_check(spark: SparkSession, location: str) -> DataFrame:
    """Find members with validity gaps, overlaps, invalid bounds or not exactly one active version.

    Versions with identical dates are aggregated first, so each window partition holds only a
    member's distinct periods, however many duplicates a faulty load has written.
    """
    start = F.col("start_dt")
    end = F.col("end_dt")
    duplicate_count = F.col("copies") - 1
    member_window = Window.partitionBy(*_MEMBER_KEY).orderBy(start, end)
    periods = (
        _read_all_versions(open_tables(spark, location))
        .groupBy(*_MEMBER_KEY, start, end)
        .agg(F.count("*").alias("copies"), F.count_if("is_active").alias("active"))
        .withColumn("next_start", F.lead(start).over(member_window))
    )
    next_start = F.col("next_start")
    gaps = F.count_if(end < next_start) + F.sum(
        F.when(end < start, duplicate_count).otherwise(0)
    )
    overlaps = F.count_if(end > next_start) + F.sum(
        F.when(end > start, duplicate_count).otherwise(0)
    )
    ends_early = next_start.isNull() & (end != F.lit(MAX_DATE))
    bad_bounds = (F.min(start) != F.lit(MIN_DATE)) | F.bool_or(
        ends_early | (end <= start)
    )
    return (
        periods.groupBy(*_MEMBER_KEY)
        .agg(
            F.sum("copies").alias("versions"),
            F.sum("active").alias("active_versions"),
            gaps.alias("gap_count"),
            overlaps.alias("overlap_count"),
            bad_bounds.alias("bad_bounds"),
        )
        .where(
            "active_versions != 1 OR gap_count > 0 OR overlap_count > 0 OR bad_bounds"
        )
    )


def _find_suspect_version_links(tables: Tables, entity: Entity) -> DataFrame:
    """Find sales dated outside their version's validity period, or on or after the next's start."""
    member_window = Window.partitionBy(*_MEMBER_KEY).orderBy("start_dt", "version_id")
    versions = (
        _read_versions(tables, entity)
        .withColumn(
            "undisputed_until",
            F.least("end_dt", F.lead("start_dt").over(member_window)),
        )
        .where(F.col("version_id") != UNKNOWN_ID)
    )
    return (
        tables.read(CE_TRANSACTIONS)
        .selectExpr("transaction_id", "transaction_dt", f"{entity.id} AS version_id")
        .join(versions, "version_id")
        .where("transaction_dt < start_dt OR transaction_dt >= undisputed_until")
        .selectExpr(
            "transaction_id", "transaction_dt", "version_id AS booked_id", *_MEMBER_KEY
        )
    )


def point_in_time_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find sales that reference the wrong customer or employee version for their sale date.

    An equi-join on version id rules out most sales. Only the rest need the point-in-time join.
    """
    tables = open_tables(spark, location)
    suspect_sales = materialize(
        union_all(
            _find_suspect_version_links(tables, entity) for entity in VERSIONED_ENTITIES
        ),
        "doubtful",
    )
    as_of_versions = resolve_versions_as_of(
        suspect_sales,
        _read_all_versions(tables),
        _MEMBER_KEY,
        "transaction_dt",
        "version_id",
    )
    return (
        join_lookup(suspect_sales, as_of_versions, [*_MEMBER_KEY, "transaction_dt"])
        .withColumn("expected_id", F.coalesce("version_id", F.lit(UNKNOWN_ID)))
        .where("expected_id != booked_id")
        .select(
            "transaction_id", "entity", "transaction_dt", "booked_id", "expected_id"
        )
    )
