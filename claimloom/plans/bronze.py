"""Bronze layer: ingest source CSV files unchanged, as strings, with lineage columns identifying the load."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.errors import MissingTableError
from claimloom.functions.dates import timestamp_literal
from claimloom.operators.columns import (
    existing_columns,
    union_by_name,
    union_with_label,
    with_clean_names,
)
from claimloom.plans.runs import SUCCESS, RowCounts, Run, Step
from claimloom.quality.inventory import content_profile, inventory
from claimloom.sources.claims import ClaimsData
from claimloom.sources.constants import payers
from claimloom.sources.delimited import read_csv
from claimloom.sources.files import Folder
from claimloom.sources.schemas import (
    CODE_TABLES,
    SOURCE_TABLES,
    ENTITY_TABLES,
    LOAD_COLUMNS,
)
from claimloom.sources.tables import WRITE_MODES, IdempotencyKey, Table
from claimloom.sources.warehouse import Source

# Spreadsheet headers whose normalized form differs from the expected column name.
COLUMN_RENAMES = {"place_of_service_code_s": "place_of_service_code"}

BRONZE_TABLES = (*SOURCE_TABLES, "payers")

INGESTION_MODES = (*WRITE_MODES, "replace")


def ingest_to_bronze(
    df: DataFrame,
    table: Table,
    run_id: str,
    ingested_at: datetime,
    source_file: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    replaced_run_ids: Collection[str] = (),
) -> int:
    """Write source rows with lineage columns and return the number ingested. Idempotent per ``run_id``.

    Existing lineage values, as in a historical replay, are preserved. ``replace`` appends, but first removes stored
    rows whose run id is in ``replaced_run_ids`` or in the input. Collecting the input's run ids costs an extra scan.
    """
    lineage = {
        "run_id": F.lit(run_id),
        "ingestion_timestamp": timestamp_literal(ingested_at),
        "source_file": F.lit(source_file),
    }
    for name in existing_columns(df, lineage):
        source_value = (
            F.col(name).cast("timestamp_ntz")
            if name == "ingestion_timestamp"
            else F.col(name)
        )
        lineage[name] = F.coalesce(source_value, lineage[name])
    with_lineage_df = df.withColumns(lineage)
    if mode == "replace" and table.exists():
        incoming_run_ids = (
            df.select("run_id").dropna().distinct().collect()
            if "run_id" in df.columns
            else []
        )
        is_replaced = F.col("run_id").isin(
            run_id,
            *replaced_run_ids,
            *(incoming_id for (incoming_id,) in incoming_run_ids),
        )
        if not table.read().filter(is_replaced).isEmpty():
            combined_df = union_by_name(
                [table.read().filter(~is_replaced), with_lineage_df]
            )
            observation = Observation()
            table.rewrite(
                combined_df.observe(observation, F.count_if(is_replaced).alias("rows")),
                IdempotencyKey(run_id),
            )
            return observation.get["rows"]
    return table.write(
        with_lineage_df,
        "append" if mode == "replace" else mode,
        partition_by,
        IdempotencyKey(run_id),
    )


def read_source_csv(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of part files, as string columns with normalized header names."""
    return with_clean_names(
        read_csv(spark, path, splittable=splittable), COLUMN_RENAMES
    )


def _register_and_get_prior_runs(run: Run, fingerprint: str) -> list[str]:
    """Register this run for the source file fingerprint and return the ids of runs already registered for it."""
    journal = run.warehouse.landings
    prior_run_ids = (
        [run_id for (run_id,) in journal.read(fingerprint).collect()]
        if journal.topics(fingerprint)
        else []
    )
    journal.append(fingerprint, "runs", [{"run_id": run.run_id}])
    return prior_run_ids


def run_bronze(
    run: Run,
    source_dir: str,
    mode: str = "append",
    tables: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    count_rows: bool = False,
    splittable: Collection[str] = (),
) -> DataFrame:
    """Ingest ``<source_dir>/<table>.csv`` for each table (all by default) and return the table inventory.

    Member months are ingested if present, and payers default to the built-in list if their file is missing.
    ``replace`` removes only the loads whose run ids appear in the input and earlier ingestions of the same files.
    Files of ``splittable`` tables are read in parallel splits and must not contain multiline values.

    A missing source file is logged as FAILED before anything is ingested. Rows are counted during the write, and a
    malformed row fails its step instead of being dropped.
    """
    source = Folder(run.spark, source_dir)
    bronze = run.warehouse.bronze
    if tables is None:
        tables = (
            (*BRONZE_TABLES, "membership_month")
            if source.has("membership_month.csv")
            else BRONZE_TABLES
        )
    files = {
        name: f"{name}.csv"
        for name in tables
        if name != "payers" or source.has("payers.csv")
    }

    def ingest_table(name: str) -> RowCounts:
        if name in files:
            source_file = source.child(files[name])
            df = read_source_csv(run.spark, source_file.path, name in splittable)
            fingerprint = source_file.fingerprint()
        else:
            df = payers(run.spark)
            fingerprint = "constant payers"
        if name == "payers":
            df = df.withColumn("payer_id", F.col("payer_id").cast("bigint"))
        lineage = run.run_id, run.started, files.get(name, name)
        rows_written = ingest_to_bronze(
            df,
            bronze.table(name),
            *lineage,
            mode,
            partition_by,
            _register_and_get_prior_runs(run, fingerprint),
        )
        return RowCounts(rows_written, rows_written)

    source_paths = {
        name: f"{source.path}/{files[name]}" if name in files else "constants"
        for name in tables
    }
    steps = [
        Step("bronze", source_path, name, partial(ingest_table, name))
        for name, source_path in source_paths.items()
    ]
    for step in steps:
        if step.target in files and not source.has(files[step.target]):
            with run.logging_failure(step):
                raise MissingTableError(f"File not found: {step.source}")
    run.perform_together(steps)
    return inventory(bronze, tables, count_rows)


def build_ingestion_summary(
    run: Run, tables: Sequence[str] = BRONZE_TABLES
) -> DataFrame:
    """Return each table's logged row counts and its bronze value and character counts, for source reconciliation."""
    successful_steps_df = run.log().filter(
        (F.col("layer") == "bronze") & (F.col("status") == SUCCESS)
    )
    logged_counts_df = successful_steps_df.select(
        F.col("target").alias("table_name"),
        "run_id",
        "status",
        "rows_read",
        "rows_written",
    )
    profile_df = content_profile({name: run.warehouse.bronze[name] for name in tables})
    return logged_counts_df.join(profile_df, "table_name", "left").fillna(
        0, profile_df.columns[1:]
    )


def unpivot_code_tables(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the bronze code tables, one row per code and text column, so they can be searched together."""

    def to_long_format(df: DataFrame) -> DataFrame:
        code_column, *text_columns = df.drop(*LOAD_COLUMNS).columns
        id_columns = [
            F.lit(code_column).alias("code_column"),
            F.col(code_column).alias("code"),
        ]
        return df.unpivot(id_columns, text_columns, "text_column", "text_value")

    return union_with_label(
        {name: to_long_format(bronze[name]) for name in CODE_TABLES}, "code_set"
    )


def latest_batch_by_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's latest batch, its row count, and whether it matches the latest claim lines batch.

    Silver processes the latest claim lines batch, so this identifies tables that are behind or ahead of it.
    """
    data = ClaimsData.open(spark, source)
    lineage_columns = ("run_id", "ingestion_timestamp")
    lineage_df = union_with_label(
        {name: data.typed(name, *lineage_columns) for name in ENTITY_TABLES},
        "table_name",
    )
    batch_stats_df = lineage_df.groupBy("table_name", "run_id").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        F.count("*").alias("batch_rows"),
    )
    table_stats_df = batch_stats_df.groupBy("table_name").agg(
        F.max(F.struct("ingestion_timestamp", "run_id", "batch_rows")).alias("latest"),
        F.sum("batch_rows").alias("total_rows"),
        F.count("*").alias("load_count"),
    )
    global_window = (
        Window.partitionBy()
    )  # Safe without partitioning: only five rows, one per table.
    lines_run_id = F.max(
        F.when(F.col("table_name") == "claims_lines", F.col("latest.run_id"))
    ).over(global_window)
    return table_stats_df.select(
        "table_name",
        "latest.run_id",
        "latest.ingestion_timestamp",
        "latest.batch_rows",
        "total_rows",
        "load_count",
        F.col("latest.run_id").eqNullSafe(lines_run_id).alias("same_as_lines"),
    )
