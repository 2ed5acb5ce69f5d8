"""Helpers for streaming files from an inbox directory and writing micro-batches with ``foreachBatch``."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.dates import to_utc_instant
from claimloom.operators.columns import union_by_name, union_with_label
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.session import checkpoint, get_small_task_settings
from claimloom.sources.files import Folder
from claimloom.sources.schemas import get_landing_schema
from claimloom.sources.warehouse import Warehouse

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep a stream running.
AVAILABLE_NOW = {"availableNow": True}

Trigger = Mapping[str, object]


def read_inbox(
    spark: SparkSession, inbox: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the landing schema of ``table``."""
    reader = spark.readStream.schema(get_landing_schema(table)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(inbox)


def configure_for_batch_size(spark: SparkSession, rows_per_batch: int) -> None:
    """Configure the session for the given micro-batch size so that task size stays bounded as batches grow.

    Call this before a stream first starts, as its number of state partitions cannot change afterwards.
    """
    for name, value in get_small_task_settings(spark, rows_per_batch).items():
        spark.conf.set(name, value)


def event_time() -> Column:
    """Return the ingestion time as the timezone-aware timestamp that watermarks require."""
    return to_utc_instant(F.col("ingestion_timestamp"))


def get_checkpoint_folder(warehouse: Warehouse, stream_name: str) -> Folder:
    """Return the checkpoint directory that holds a stream's progress and state."""
    return Folder(warehouse.spark, f"{warehouse.root}/checkpoints/{stream_name}")


def get_or_init_stream_setting(
    warehouse: Warehouse, stream_name: str, name: str, initial_value: object
) -> object:
    """Return a setting the stream's state depends on, persisting ``initial_value`` with the checkpoint on first use."""
    folder = get_checkpoint_folder(warehouse, stream_name)
    if not folder.has(f"{name}.json"):
        folder.publish_text(f"{name}.json", [json.dumps(initial_value)])
    return json.loads(folder.read_text(f"{name}.json"))


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    step: Step,
    write_batch: Callable[[DataFrame, Run], RowCounts],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch and logs it as ``step``.

    The stream is a single run whose id is stored with the checkpoint; each restart is a new attempt. Spark replays
    the last batch after a crash, so ``write_batch`` must write with ``run.mark``, the batch's idempotency key.
    """
    run_id = get_or_init_stream_setting(
        warehouse, step.target, "run_id", str(uuid.uuid4())
    )
    stream_run = Run(warehouse, run_id, job_name=f"stream_{step.target}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = stream_run.for_batch(batch_id)
        if not run.perform(
            replace(
                step, action=lambda: write_batch(batch_df, run), batch=str(batch_id)
            )
        ):
            # The batch was already written, but Spark commits its state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", get_checkpoint_folder(warehouse, step.target).path
    ).start()


def get_late_event_watermark(checkpoint_dir: Folder, batch_id: int) -> Column:
    """Return the event-time cutoff for dropping a batch's late rows: the watermark logged for the previous batch."""

    def read_offset_metadata(log_batch_id: int) -> dict:
        return json.loads(
            checkpoint_dir.read_text(f"offsets/{log_batch_id}").splitlines()[1]
        )

    # Sessions that allow only one stateful operator use the current batch's watermark instead.
    use_previous = (
        checkpoint_dir.spark.conf.get(
            "spark.sql.streaming.statefulOperator.allowMultiple"
        ).lower()
        == "true"
    )
    return F.timestamp_millis(
        F.lit(read_offset_metadata(max(batch_id - use_previous, 0))["batchWatermarkMs"])
    )


def start_with_quarantine(
    results_df: DataFrame,
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append a watermarked stream's results to the silver table ``target`` and quarantine late rows from ``inputs``.

    Spark silently drops rows that arrive behind the watermark, so the inputs are unioned with the results, without
    a shuffle. Late rows are appended to ``<target>_late`` with their ``table_name`` and logged as rejected.
    """
    input_df = union_with_label(inputs, "table_name").select(
        F.struct("*").alias("arrival"), event_time().alias("time")
    )
    is_result = F.isnotnull("result")
    checkpoint_dir = get_checkpoint_folder(warehouse, target)
    silver = warehouse.silver

    def write_batch(batch_df: DataFrame, run: Run) -> RowCounts:
        is_late = F.col("time") <= get_late_event_watermark(
            checkpoint_dir, run.mark.number
        )
        metrics = Observation()
        observed_df = batch_df.observe(
            metrics,
            F.count_if(~is_result).alias("read"),
            F.count_if(is_late).alias("late"),
        )
        output_df = checkpoint(observed_df.filter(is_result | is_late))
        if metrics.get["late"]:
            late_df = output_df.filter(is_late).select("arrival.*")
            silver.table(f"{target}_late").write(late_df, "append", mark=run.mark)
        num_written = silver.table(target).write(
            output_df.filter(is_result).select("result.*"), "append", mark=run.mark
        )
        return RowCounts(metrics.get["read"], num_written, metrics.get["late"])

    union_df = union_by_name(
        [results_df.select(F.struct("*").alias("result")), input_df]
    )
    return start_foreach_batch(
        union_df,
        warehouse,
        Step("silver", "stream", target),
        write_batch,
        trigger,
        output_mode,
    )
