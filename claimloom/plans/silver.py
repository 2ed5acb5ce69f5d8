"""Silver layer: clean and cast claim lines, quarantine those missing a key, and write trimmed source table copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.errors import EmptyBatchError
from claimloom.functions.dates import REPORTING_HORIZON, age_in_years, timestamp_literal
from claimloom.functions.parsing import iso_date
from claimloom.operators.cleaning import (
    QualityGateResult,
    lacks_required_key,
    split_on_required_keys,
    standardize,
    trim_string_columns,
)
from claimloom.operators.columns import existing_columns, require_columns, union_by_name
from claimloom.operators.latest import ALL, LATEST, count_rows_by_load, select_batch
from claimloom.operators.partitioning import spread
from claimloom.plans.runs import RowCounts, Run, Step, utc_now
from claimloom.sources.schemas import (
    CLAIM_TABLES,
    DELIVERED_CLAIM_ID,
    SOURCE_COLUMNS,
    SOURCE_TABLES,
    ENTITY_TABLES,
    OPTIONAL_TABLES,
)
from claimloom.sources.warehouse import Source, open_tables, require_table

# Clean lines are partitioned by load. The partition value is a hash because a load id can be any string.
LOAD_KEY = "load_key"


def _load_key() -> Column:
    return F.xxhash64("run_id").alias(LOAD_KEY)


def with_lineage(df: DataFrame, run: Run, batch: str | None = None) -> DataFrame:
    """Add the silver run id, processing timestamp and bronze run id (``batch`` if there is no ``run_id`` column)."""
    return df.withColumns(
        {
            "silver_run_id": F.lit(run.run_id),
            "bronze_run_id": (
                F.col("run_id")
                if "run_id" in df.columns
                else F.lit(batch).cast("string")
            ),
            "silver_processed_timestamp": timestamp_literal(run.started),
        }
    )


def validate_required_keys(df: DataFrame, run: Run) -> QualityGateResult:
    """Split rows into valid and rejected by their required keys, then standardize both and add lineage columns."""
    return QualityGateResult(
        *(
            with_lineage(standardize(split_df), run)
            for split_df in split_on_required_keys(df)
        )
    )


def trim_bronze_table(
    df: DataFrame, table_name: str, as_of: date = REPORTING_HORIZON
) -> DataFrame:
    """Trim a bronze table's string columns. For members, also add their age on ``as_of``.

    Headers keep the raw claim id alongside the trimmed one, since it is the tiebreaker for the current version.
    """
    if table_name == "claims_header" and existing_columns(df, ["claim_id"]):
        return trim_string_columns(df.withColumn(DELIVERED_CLAIM_ID, F.col("claim_id")))
    trimmed_df = trim_string_columns(df)
    if table_name == "members" and existing_columns(df, ["birth_date"]):
        return trimmed_df.withColumn(
            "age", age_in_years(iso_date(F.col("birth_date")), as_of)
        )
    return trimmed_df


def store_clean(
    run: Run,
    clean_df: DataFrame,
    mode: str = "overwrite",
    load_keys: Sequence[int] = (),
) -> int:
    """Write claims_clean. In append mode, replace the existing partitions for ``load_keys``."""
    table = run.warehouse.silver.table("claims_clean")
    return table.write(
        clean_df.select("*", _load_key()),
        mode,
        [LOAD_KEY],
        run.mark,
        replacing=load_keys,
    )


def write_rejects(run: Run, rejected_df: DataFrame) -> int:
    """Append to the quarantine table, which retains every run's rejects. Idempotent when a run is resumed."""
    return run.warehouse.silver.table("claims_rejects").write(
        rejected_df, "append", mark=run.mark
    )


def write_validated_lines(
    run: Run, lines: DataFrame, mode: str = "overwrite", load_keys: Sequence[int] = ()
) -> RowCounts:
    """Write valid lines to claims_clean and rejected lines to the quarantine table."""
    validation = validate_required_keys(spread(lines, "run_id"), run)
    rows_rejected = write_rejects(run, validation.rejected)
    rows_written = store_clean(run, validation.passed, mode, load_keys)
    return RowCounts(rows_written + rows_rejected, rows_written, rows_rejected)


def build_rejects_step(run: Run, lines: DataFrame) -> Step:
    """Build a step that only quarantines the lines missing a required key."""

    def action() -> RowCounts:
        rows_rejected = write_rejects(run, validate_required_keys(lines, run).rejected)
        return RowCounts(None, rows_rejected, rows_rejected)

    return Step("silver", "claims_lines", "claims_rejects", action, ALL)


def build_lines_step(
    run: Run, lines: DataFrame, batch: str, mode: str = "overwrite"
) -> Step:
    """Build a step that validates and writes a batch of lines. Append mode replaces the batch's load partitions."""

    def action() -> RowCounts:
        load_keys = (
            [row[0] for row in lines.select(_load_key()).distinct().collect()]
            if mode == "append"
            else []
        )
        return write_validated_lines(run, lines, mode, load_keys)

    return Step("silver", "claims_lines", "claims_clean", action, batch)


def _find_missing_loads(bronze_df: DataFrame, silver_df: DataFrame) -> list[str] | None:
    """Return the load ids missing from silver, or None if a copied load's row count no longer matches bronze."""
    bronze_counts = count_rows_by_load(bronze_df)
    silver_counts = count_rows_by_load(silver_df)
    return (
        sorted(bronze_counts.keys() - silver_counts.keys())
        if silver_counts.items() <= bronze_counts.items()
        else None
    )


def build_copy_step(
    run: Run,
    bronze: Mapping[str, DataFrame],
    table_name: str,
    batch: str,
    as_of: date = REPORTING_HORIZON,
    mode: str = "overwrite",
) -> Step:
    """Build a step that syncs all loads of a bronze table to its silver copy.

    With ``append``, only new loads are written to the large claim tables, to avoid rewriting their history.
    """

    def action() -> RowCounts:
        df = require_table(bronze, table_name)
        table = run.warehouse.silver.table(table_name)
        write_mode = "overwrite"
        if table_name in ENTITY_TABLES:
            require_columns(df, ("run_id", "ingestion_timestamp"), table_name)
        if mode == "append" and table_name in CLAIM_TABLES and table.exists():
            missing_loads = _find_missing_loads(df, table.read())
            if missing_loads is not None:
                df = df.filter(F.col("run_id").isin(missing_loads))
                write_mode = "append"
        rows_written = table.write(
            with_lineage(trim_bronze_table(df, table_name, as_of), run, batch),
            write_mode,
            mark=run.mark,
        )
        return RowCounts(rows_written, rows_written, 0)

    return Step("silver", table_name, table_name, action, batch)


def run_silver(
    run: Run,
    bronze: Mapping[str, DataFrame] | None = None,
    batch: str = LATEST,
    mode: str = "overwrite",
    as_of: date = REPORTING_HORIZON,
    copies: Sequence[str] | None = None,
) -> None:
    """Clean one batch of lines (``latest``, ``all`` or a load id) and refresh the trimmed copies.

    ``overwrite`` leaves only that batch in claims_clean; ``append`` keeps the other loads. ``bronze``
    defaults to the warehouse's bronze layer, and ``copies`` to all source tables.
    """
    bronze = run.warehouse.bronze if bronze is None else bronze
    if copies is None:
        copies = [*SOURCE_TABLES, *(name for name in OPTIONAL_TABLES if name in bronze)]
    with run.logging_failure(
        Step("silver", "claims_lines", "claims_clean", batch=batch)
    ):
        lines, batch = select_batch(
            require_table(bronze, "claims_lines"), batch, "claims_lines"
        )
    copy_steps = [
        build_copy_step(run, bronze, name, batch, as_of, mode) for name in copies
    ]
    run.perform_together([build_lines_step(run, lines, batch, mode), *copy_steps])


def backfill(run: Run, lines: DataFrame, load_ids: Sequence[str] | None = None) -> None:
    """Clean the given loads (default: all) in one pass and log each. Other loads in claims_clean are preserved."""
    start_time = utc_now()
    step = Step("silver", "claims_lines", "claims_clean", batch=ALL)
    if run.has_finished(step):
        return
    with run.logging_failure(step):
        lines = (
            lines if load_ids is None else lines.filter(F.col("run_id").isin(*load_ids))
        )
        counts_df = lines.groupBy("run_id").agg(
            F.count("*").alias("read"),
            F.count_if(lacks_required_key(lines)).alias("rejected"),
        )
        load_stats = counts_df.select("*", _load_key()).collect()
        if unknown_ids := set(load_ids or ()) - {load.run_id for load in load_stats}:
            raise EmptyBatchError(
                f"claims_lines has no rows in the loads {sorted(unknown_ids)}"
            )
        write_validated_lines(
            run, lines, "append", [load[LOAD_KEY] for load in load_stats]
        )
    counts = {
        load.run_id: RowCounts(load.read, load.read - load.rejected, load.rejected)
        for load in load_stats
    }
    run.record(step, counts, start_time)


def _read_silver_lines(run: Run, table_name: str) -> DataFrame:
    """Read a silver lines table, selecting the source columns, bronze run id and reject reason where present."""
    lines = run.warehouse.silver[table_name]
    return lines.select(
        *existing_columns(
            lines, [*SOURCE_COLUMNS["claims_lines"], "bronze_run_id", "reject_reason"]
        )
    )


def silver_run(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the silver layer on the latest load and return its log: rows read, written and rejected per table."""
    run = Run.at(spark, warehouse_dir)
    run_silver(run, open_tables(spark, source))
    count_columns = ("rows_read", "rows_written", "rows_rejected")
    return run.log().select(
        "target", F.col("batch").alias("bronze_run_id"), "status", *count_columns
    )


def silver_claims_clean(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    batch: str = LATEST,
) -> DataFrame:
    """Write and return the cleaned, typed lines of one load, by default the latest."""
    run = Run.at(spark, warehouse_dir)
    run_silver(run, open_tables(spark, source), batch, copies=())
    return _read_silver_lines(run, "claims_clean")


def silver_claims_backfill(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the cleaned, typed lines of every load."""
    run = Run.at(spark, warehouse_dir)
    backfill(run, open_tables(spark, source)["claims_lines"])
    return _read_silver_lines(run, "claims_clean")


def silver_claims_rejects(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines missing a claim id across all loads, and return the quarantine table."""
    run = Run.at(spark, warehouse_dir)
    run.perform(build_rejects_step(run, open_tables(spark, source)["claims_lines"]))
    return _read_silver_lines(run, "claims_rejects")


def silver_header_gate(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid headers, quarantine those missing a claim or member id, and return both with any reject reason."""
    run = Run.at(spark, warehouse_dir)
    silver = run.warehouse.silver
    valid_df, rejected_df = validate_required_keys(
        open_tables(spark, source)["claims_header"], run
    )

    def action() -> RowCounts:
        rows_rejected = silver.table("claims_header_rejects").write(
            rejected_df, "append", mark=run.mark
        )
        rows_written = silver.table("claims_header_clean").write(
            valid_df, mark=run.mark
        )
        return RowCounts(rows_written + rows_rejected, rows_written, rows_rejected)

    run.perform(Step("silver", "claims_header", "claims_header_clean", action, ALL))
    current_run_rejects = silver["claims_header_rejects"].filter(
        F.col("silver_run_id") == run.run_id
    )
    return union_by_name([silver["claims_header_clean"], current_run_rejects]).select(
        "claim_id",
        "member_id",
        "claim_type",
        "payer_type",
        "service_from_date",
        "place_of_service_code",
        "bronze_run_id",
        "reject_reason",
    )


def silver_members(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_HORIZON,
) -> DataFrame:
    """Write and return the trimmed member records with each member's age on ``as_of``."""
    run = Run.at(spark, warehouse_dir)
    run.perform(build_copy_step(run, open_tables(spark, source), "members", ALL, as_of))
    return run.warehouse.silver["members"].select(*SOURCE_COLUMNS["members"], "age")
