"""Streaming ingestion of claim lines: bronze writes, silver validation, and deduplication of retried deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.measures import count_total, sum_amounts
from claimloom.operators.columns import union_with_label
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.plans.silver import write_validated_lines
from claimloom.sources.schemas import LINE_AMOUNTS
from claimloom.sources.warehouse import Layer, Warehouse
from claimloom.streaming.batches import (
    AVAILABLE_NOW,
    Trigger,
    event_time,
    start_foreach_batch,
    start_with_quarantine,
)

DISTINCT_LINES = "claims_lines_distinct"


def start_bronze_ingest(
    df: DataFrame,
    warehouse: Warehouse,
    table: str = "claims_lines",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every incoming row, unchanged, to a bronze table, and log the row count per batch."""

    def write_batch(batch: DataFrame, run: Run) -> RowCounts:
        rows_written = warehouse.bronze.table(table).write(
            batch, "append", mark=run.mark
        )
        return RowCounts(rows_written, rows_written)

    return start_foreach_batch(
        df, warehouse, Step("bronze", "stream", table), write_batch, trigger
    )


def summarize_bronze_loads(lines: DataFrame) -> DataFrame:
    """Return counts and the ingestion time range for each bronze load. Claim ids are counted without normalization."""
    return lines.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.countDistinct("claim_id").alias("claim_ids"),
        F.count_if(F.isnull("claim_id")).alias("null_claim_ids"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def start_silver_validation(
    lines: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Apply the silver validation rules to incoming lines and append each to claims_clean or the quarantine table."""

    def write_batch(batch: DataFrame, run: Run) -> RowCounts:
        return write_validated_lines(run, batch, "append")

    return start_foreach_batch(
        lines, warehouse, Step("silver", "stream", "claims_clean"), write_batch, trigger
    )


def summarize_validation_results(silver: Layer) -> DataFrame:
    """Aggregate line counts, units and amounts by load and validation outcome (CLEAN or REJECTED)."""
    outputs = union_with_label(
        {"CLEAN": silver["claims_clean"], "REJECTED": silver["claims_rejects"]},
        "outcome",
    )
    return outputs.groupBy("run_id", "outcome").agg(
        F.count("*").alias("line_count"),
        F.count("paid_date").alias("dated_lines"),
        count_total("units").alias("units"),
        *sum_amounts(*LINE_AMOUNTS),
    )


def start_line_dedup(
    lines: DataFrame,
    warehouse: Warehouse,
    watermark_delay: str = "1 day",
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate lines and append them to silver. A line resent in another load has new load metadata and is kept.

    State is evicted for loads more than ``watermark_delay`` behind the latest. A late line for such a load cannot
    be distinguished from a retry, so it goes to the quarantine table ``claims_lines_distinct_late``.

    Uses a stateful aggregation because ``dropDuplicates`` would shuffle every duplicate of a row to one task.
    Duplicates are combined map-side, and a row is new if its first-seen and last-seen batch timestamps are equal.
    """
    batch_time = F.current_timestamp()
    aggregated_df = (
        lines.withColumns({"_event_time": event_time(), "_seen": batch_time})
        .withWatermark("_event_time", watermark_delay)
        .groupBy(*lines.columns, "_event_time")
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    )
    deduped_df = aggregated_df.filter(
        F.col("_first_seen") == F.col("_last_seen")
    ).select(*lines.columns)
    return start_with_quarantine(
        deduped_df,
        {"claims_lines": lines},
        warehouse,
        DISTINCT_LINES,
        trigger,
        "update",
    )
