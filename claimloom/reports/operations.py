"""Operational reports on run logs, either from a single warehouse or consolidated across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import count_total
from claimloom.sources.warehouse import Source, open_tables

_STEP_COLUMNS = (
    "run_id",
    "job_name",
    "source",
    "target",
    "status",
    "start_time",
    "end_time",
    "duration_seconds",
    "rows_read",
    "rows_written",
    "rows_rejected",
    "error_message",
)


def get_latest_steps(run_log: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` steps for each layer.

    Spark also applies the limit before the shuffle, which avoids shuffling every row of a layer.
    """
    recency_window = Window.partitionBy("layer").orderBy(
        F.desc("end_time"), "run_id", "target"
    )
    ranked = run_log.select(
        "layer", F.row_number().over(recency_window).alias("recency"), *_STEP_COLUMNS
    )
    return ranked.filter(F.col("recency") <= limit)


def summarize_step_health(run_log: DataFrame) -> DataFrame:
    """Summarize failures, row counts, duration and latest status by job, layer and target.

    Row counts and duration include successful steps only.
    """
    is_success = F.col("status") == "SUCCESS"
    step_stats = run_log.groupBy("job_name", "layer", "target").agg(
        F.count("*").alias("step_count"),
        F.count_if(F.col("status") == "FAILED").alias("failed_steps"),
        count_total(F.when(is_success, F.col("rows_written"))).alias("rows_written"),
        count_total(F.when(is_success, F.col("rows_rejected"))).alias("rows_rejected"),
        F.avg(F.when(is_success, F.col("duration_seconds"))).alias("avg_seconds"),
        F.max(F.when(is_success, F.col("end_time"))).alias("last_success"),
        F.max(F.struct("end_time", "run_id", "status")).alias("last"),
    )
    return step_stats.withColumns(
        {
            "last_run_id": F.col("last.run_id"),
            "last_status": F.col("last.status"),
            "needs_rerun": F.col("last.status") == "FAILED",
        }
    ).drop("last")


def run_log_latest(spark: SparkSession, source: Source, limit: int = 50) -> DataFrame:
    """Return the latest steps for each layer in the ``run_log`` table."""
    return get_latest_steps(open_tables(spark, source)["run_log"], limit)


def run_log_step_health(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize failures, row counts and duration per step in ``run_log``, and flag steps that need a rerun."""
    return summarize_step_health(open_tables(spark, source)["run_log"])
