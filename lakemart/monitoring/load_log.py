"""Load log reports, read from a warehouse or a directory containing `etl_run` and `etl_log`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import SECONDS, seconds_between, timestamp_literal
from lakemart.functions.formats import to_csv_record
from lakemart.functions.numbers import safe_divide
from lakemart.model.conventions import FAILED, STARTED, SUCCESS
from lakemart.model.tables import ETL_LOG, ETL_RUN, ROW_COUNTS
from lakemart.operators.rows import first_per_key
from lakemart.sources.export import write_csv
from lakemart.sources.scratch import new_scratch_path
from lakemart.sources.tables import open_tables

DEFAULT_NOW = datetime(2025, 1, 1)
STALL_THRESHOLD_MINUTES = 30


def _read_step_log(spark: SparkSession, location: str) -> DataFrame:
    duration = seconds_between(F.col("started_at"), F.col("finished_at"))
    return (
        open_tables(spark, location).read(ETL_LOG).withColumn("duration_sec", duration)
    )


def _has_status(status: str) -> Column:
    return F.col("status") == status


def _if_status(status: str, column: str) -> Column:
    return F.when(_has_status(status), F.col(column))


def _sum_successful(column: str) -> Column:
    return F.coalesce(F.sum(_if_status(SUCCESS, column)), F.lit(0)).alias(
        f"total_{column}"
    )


def latest_step_runs(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest execution of each load step, regardless of status."""
    newest_first = (F.desc("started_at"), F.desc("log_id"))
    return first_per_key(
        _read_step_log(spark, location), ["procedure_name"], *newest_first
    ).select(
        "procedure_name",
        "log_id",
        "layer",
        "status",
        "started_at",
        "finished_at",
        "duration_sec",
        *ROW_COUNTS,
        "error_message",
        "run_by",
    )


def failed_and_stalled_steps(
    spark: SparkSession, location: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return steps that failed or are still running past the stall threshold as of `now`."""
    is_failed = _has_status(FAILED)
    is_overdue = F.col("started_at") < timestamp_literal(
        now - timedelta(minutes=STALL_THRESHOLD_MINUTES)
    )
    end_time = F.when(is_failed, F.col("finished_at")).otherwise(timestamp_literal(now))
    stalled_message = f"Procedure started but no SUCCESS/FAILED after {STALL_THRESHOLD_MINUTES}+ minutes"
    return (
        _read_step_log(spark, location)
        .where(is_failed | (_has_status(STARTED) & is_overdue))
        .select(
            "log_id",
            "run_id",
            "procedure_name",
            "layer",
            F.when(is_failed, FAILED).otherwise("STALLED").alias("issue_type"),
            "started_at",
            _if_status(FAILED, "finished_at").alias("finished_at"),
            seconds_between(F.col("started_at"), end_time).alias("duration_sec"),
            _if_status(FAILED, "error_message")
            .otherwise(stalled_message)
            .alias("error_message"),
        )
    )


def step_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each step's success rate and the durations and row counts of its successful runs."""
    success_count = F.count_if(_has_status(SUCCESS))
    duration = _if_status(SUCCESS, "duration_sec")
    return (
        _read_step_log(spark, location)
        .groupBy("layer", "procedure_name")
        .agg(
            F.count("*").alias("total_runs"),
            success_count.alias("successful_runs"),
            F.count_if(_has_status(FAILED)).alias("failed_runs"),
            F.count_if(_has_status(STARTED)).alias("started_not_finished"),
            safe_divide(success_count * 100, F.count("*"), 1)
            .cast("decimal(4,1)")
            .alias("success_rate_pct"),
            safe_divide(F.sum(duration), F.count(duration), 2)
            .cast(SECONDS)
            .alias("avg_duration_sec"),
            F.max(duration).alias("max_duration_sec"),
            F.min(duration).alias("min_duration_sec"),
            *map(_sum_successful, ROW_COUNTS),
            F.max("started_at").alias("last_run_at"),
            F.max(_if_status(SUCCESS, "started_at")).alias("last_success_at"),
            F.max(_if_status(FAILED, "started_at")).alias("last_failure_at"),
        )
    )


def run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each run's step statuses, row counts, slowest step and throughput."""
    duration_sort_key = F.when(
        _has_status(SUCCESS), F.struct("duration_sec", F.bitwise_not("log_id"))
    )
    count_exprs = {
        "procedures_called": F.count("*"),
        "procedures_ok": F.count_if(_has_status(SUCCESS)),
        "procedures_failed": F.count_if(_has_status(FAILED)),
        "procedures_still_running": F.count_if(_has_status(STARTED)),
        "total_rows_inserted": _sum_successful("rows_inserted"),
        "total_rows_updated": _sum_successful("rows_updated"),
    }
    run_metrics_df = (
        _read_step_log(spark, location)
        .groupBy("run_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max_by("procedure_name", duration_sort_key).alias("slowest_procedure"),
        )
    )
    duration = seconds_between(F.col("run_start"), F.col("run_end"))
    throughput = F.when(
        duration > 0, safe_divide(F.col("total_rows_inserted"), duration, 0)
    )
    return (
        open_tables(spark, location)
        .read(ETL_RUN)
        .join(run_metrics_df, "run_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "run_id",
            "job_name",
            "run_status",
            "run_start",
            "run_end",
            duration.alias("run_duration_sec"),
            "run_by",
            *count_exprs,
            "slowest_procedure",
            throughput.cast("bigint").alias("rows_per_sec"),
        )
    )


def register_log_views(spark: SparkSession, location: str, now: datetime) -> None:
    """Register the four reports above as temporary views over the current snapshot of the log."""
    latest_step_runs(spark, location).createOrReplaceTempView("v_latest_runs")
    failed_and_stalled_steps(spark, location, now).createOrReplaceTempView(
        "v_failed_runs"
    )
    step_summary(spark, location).createOrReplaceTempView("v_etl_summary")
    run_summary(spark, location).createOrReplaceTempView("v_pipeline_runs")


def export_log_csv(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the step log as CSV files to a new directory and return each row's CSV record."""
    columns = [
        "log_id",
        "run_id",
        "procedure_name",
        "status",
        "rows_inserted",
        "error_message",
    ]
    log_df = open_tables(spark, location).read(ETL_LOG).select(columns)
    write_csv(log_df, output or new_scratch_path(spark, "log-csv"))
    return log_df.select(
        "log_id", to_csv_record(*map(F.col, columns)).alias("csv_record")
    )
