"""Per-batch metrics for valid, duplicate and invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import sum_money_or_zero
from lakemart.layers.staging import union_feeds
from lakemart.layers.validation import RULES, invalid_columns, is_faultless
from lakemart.model.feeds import FEEDS, FIELDS
from lakemart.model.tables import INGEST_LOG
from lakemart.operators.rows import union_all
from lakemart.plans.staging import compute_staged_sales
from lakemart.sources.ingest import LOADED, PURGED, SKIPPED
from lakemart.sources.tables import Tables, open_tables

_BATCH_KEY = ["source_system", "batch_id"]


def _read_raw_rows(tables: Tables) -> DataFrame:
    return union_feeds({feed: tables.read(feed.raw) for feed in FEEDS})


def batch_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize row counts by validity, plus valid sales' revenue and dates, per feed and batch."""
    tables = open_tables(spark, location)
    raw_df = _read_raw_rows(tables).select(
        *_BATCH_KEY, is_faultless().alias("faultless")
    )
    valid_df = compute_staged_sales(tables).select(
        *_BATCH_KEY, "transaction_dt", "transaction_sale_amount"
    )
    valid_count = F.count("transaction_dt")
    return (
        union_all([raw_df, valid_df])
        .groupBy(_BATCH_KEY)
        .agg(
            F.count("faultless").alias("total_rows"),
            valid_count.alias("valid_rows"),
            (F.count_if("faultless") - valid_count).alias("duplicate_rows"),
            F.count_if(~F.col("faultless")).alias("invalid_rows"),
            sum_money_or_zero("transaction_sale_amount").alias("revenue"),
            F.min("transaction_dt").alias("first_sale_dt"),
            F.max("transaction_dt").alias("last_sale_dt"),
        )
    )


def summarize_raw_batches(tables: Tables) -> DataFrame:
    """Return the raw row count, distinct id count and id range per feed and batch."""
    return (
        _read_raw_rows(tables)
        .groupBy(_BATCH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("src_id").alias("distinct_src_ids"),
            F.min("src_id").alias("first_src_id"),
            F.max("src_id").alias("last_src_id"),
        )
    )


def summarize_ingested_batches(tables: Tables) -> DataFrame:
    """Return the run that last loaded each batch, with its skip, row and non-null value counts."""
    non_null_count_sql = " + ".join(
        f"int({field.raw_name} IS NOT NULL)" for field in FIELDS
    )
    raw_counts_df = (
        _read_raw_rows(tables)
        .groupBy(_BATCH_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.expr(non_null_count_sql)).alias("filled_values"),
        )
    )
    ingest_run = F.col("ingest_run")
    outcome = F.col("outcome")
    runs_df = (
        tables.read(INGEST_LOG)
        .groupBy(_BATCH_KEY)
        .agg(
            F.max(F.when(outcome == LOADED, ingest_run))
            .cast("int")
            .alias("loaded_in_run"),
            F.count_distinct(F.when(outcome == SKIPPED, ingest_run))
            .cast("int")
            .alias("times_skipped"),
        )
    )
    return runs_df.join(raw_counts_df, _BATCH_KEY)


def detect_reloaded_batches(before: Tables, after: Tables) -> DataFrame:
    """Compare batch row counts between two warehouse snapshots and flag reloaded batches."""
    purges_df = (
        after.read(INGEST_LOG)
        .where(F.col("outcome") == PURGED)
        .join(before.read(INGEST_LOG), "ingest_run", "left_anti")
    )
    dfs_by_label = {
        "purge": purges_df,
        "before": _read_raw_rows(before),
        "after": _read_raw_rows(after),
    }
    return (
        union_all(
            df.select(*_BATCH_KEY, F.lit(label).alias("part"))
            for label, df in dfs_by_label.items()
        )
        .groupBy(_BATCH_KEY)
        .agg(
            F.expr("bool_or(part = 'purge') AS reloaded"),
            F.expr("count_if(part = 'before') AS rows_before"),
            F.expr("count_if(part = 'after') AS rows_after"),
        )
    )


def count_violations_by_batch(rejects_df: DataFrame) -> DataFrame:
    """Count stored rejects per feed, batch and violated rule.

    The rules are re-evaluated against the JSON payload. Parsing the reject reason would be
    unreliable because it quotes raw input.
    """
    payload_schema = ", ".join(
        f"{name} string" for name in ("batch_id", *(rule.column for rule in RULES))
    )
    return (
        rejects_df.select(
            "source_system",
            "src_id",
            F.from_json("raw_data", payload_schema).alias("raw"),
        )
        .select("source_system", "src_id", "raw.*")
        .withColumn("rule", F.explode(invalid_columns()))
        .groupBy("source_system", "batch_id", "rule")
        .agg(F.count("*").alias("rejects"), F.min("src_id").alias("first_src_id"))
    )
