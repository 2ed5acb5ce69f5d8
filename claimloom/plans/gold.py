"""Gold layer: write the star schema, the payer-month mart and the denormalized reporting tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.errors import EmptyBatchError
from claimloom.functions.dates import REPORTING_HORIZON, timestamp_literal
from claimloom.model.dimensions import SOURCE_DIMENSIONS, has_business_key
from claimloom.model.facts import CLAIM_BUSINESS_KEYS
from claimloom.model.star import BUILD_ORDER, GOLD_TABLES, StarSchema
from claimloom.operators.columns import union_with_label
from claimloom.operators.latest import ALL, select_batch
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.quality.checks import (
    GRAINS,
    record_duplicate_grain,
    find_duplicate_keys,
    find_duplicates,
)
from claimloom.quality.inventory import inventory
from claimloom.session import small_tasks
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import SOURCE_TABLES
from claimloom.sources.warehouse import Source, open_tables, require_table

LINEAGE_COLUMNS = ("gold_run_id", "gold_processed_timestamp")

# The batch id and timestamp columns of each supported claim lines source table.
BATCH_COLUMNS = {
    "claims_clean": ("silver_run_id", "silver_processed_timestamp"),
    "claims_lines": ("run_id", "ingestion_timestamp"),
}

# Maps each claim fact table to the source table whose grain it relies on.
GRAIN_CHECKS = {"fact_claim_header": "claims_header", "fact_claim_line": "claims_lines"}


def make_table_step(
    run: Run,
    star: StarSchema,
    table_name: str,
    mode: str = "overwrite",
    batch: str = ALL,
) -> Step:
    """Create the step that writes one gold table, with the run id and timestamp as lineage columns.

    The step logs its source tables and reports the first one's row count as rows read (metadata-only in Parquet).
    """
    input_tables = star.inputs(table_name)

    def read_input(table: str) -> DataFrame:
        return star.stored[table] if table in star.stored else star.data.table(table)

    def write_table() -> RowCounts:
        lineage_columns = (
            map(str.upper, LINEAGE_COLUMNS)
            if table_name.endswith("_view")
            else LINEAGE_COLUMNS
        )
        df = star.table(table_name).withColumns(
            dict(
                zip(
                    lineage_columns, (F.lit(run.run_id), timestamp_literal(run.started))
                )
            )
        )
        rows_read = (
            read_input(input_tables[0]).count() if input_tables else len(star.payers)
        )
        return RowCounts(
            rows_read,
            run.warehouse.gold.table(table_name).write(df, mode, mark=run.mark),
        )

    source_names = (
        star.data.lines_table if table == "claims_lines" else table
        for table in input_tables
    )
    return Step(
        "gold", ", ".join(source_names) or "constants", table_name, write_table, batch
    )


def make_grain_check_step(
    run: Run, star: StarSchema, fact_table: str, batch: str = ALL
) -> Step:
    """Create the step that records duplicate keys in a claim fact's source as a non-blocking data quality issue."""
    source = GRAIN_CHECKS[fact_table]

    def check_duplicate_keys() -> RowCounts:
        if fact_table == "fact_claim_header":
            duplicate_key_count = (
                star.table(fact_table).filter("header_rows > 1").count()
            )
        elif shared_lines := star.shared_lines():
            duplicate_key_count = shared_lines.apply(
                lambda lines_df, _: find_duplicates(lines_df, GRAINS[source])
            ).count()
        else:
            with small_tasks(run.spark):
                duplicate_key_count = find_duplicate_keys(star.data, source).count()
        record_duplicate_grain(run, fact_table, GRAINS[source], duplicate_key_count)
        return RowCounts(None, 1 if duplicate_key_count else 0)

    return Step("quality", source, fact_table, check_duplicate_keys, batch)


def build_gold(
    run: Run,
    data: ClaimsData,
    tables: Sequence[str] = GOLD_TABLES,
    mode: str = "overwrite",
    horizon: date = REPORTING_HORIZON,
    batch: str = ALL,
    check_grain: bool = True,
) -> None:
    """Build and write the given gold tables, skipping any dimension whose source lacks its business key column."""
    if unknown_tables := set(tables) - set(GOLD_TABLES):
        raise ValueError(f"Not gold tables: {sorted(unknown_tables)}")
    star = StarSchema(run.spark, data, horizon)
    with run.logging_failure(Step("gold", "silver", "gold", batch=batch)):
        pending_tables = [
            name
            for name in tables
            if name not in SOURCE_DIMENSIONS or has_business_key(data, name)
        ]

    def get_grain_checks(fact_table: str, table_names: Sequence[str]) -> list[Step]:
        return (
            [make_grain_check_step(run, star, fact_table, batch)]
            if check_grain and fact_table in table_names
            else []
        )

    # Check line grain while its fact table is built. Defer the header check, which reads counts from its fact table.
    deferred_checks = []
    with star.building(pending_tables):
        for group in BUILD_ORDER:
            table_names = [name for name in group if name in pending_tables]
            steps = [
                make_table_step(run, star, name, mode, batch) for name in table_names
            ]
            run.perform_together(
                [
                    *steps,
                    *get_grain_checks("fact_claim_line", table_names),
                    *deferred_checks,
                ]
            )
            pending_tables, deferred_checks = [
                name for name in pending_tables if name not in table_names
            ], get_grain_checks("fact_claim_header", table_names)
            for name in table_names if pending_tables or deferred_checks else ():
                stored_df = run.warehouse.gold[name]
                star.stored[name] = (
                    stored_df
                    if mode == "overwrite"
                    else stored_df.filter(F.col("gold_run_id") == run.run_id)
                )
    run.perform_together(deferred_checks)


def validate_gold_inputs(data: ClaimsData) -> None:
    """Raise unless every source table exists and at least one claim has a valid service date for the date dimension."""
    for name in SOURCE_TABLES:
        data.table(name)
    if (
        data.header_versions("service_from_date")
        .dropna(subset="service_from_date")
        .isEmpty()
    ):
        raise EmptyBatchError("No claim has a valid service_from_date")


def run_gold(
    run: Run,
    source: Mapping[str, DataFrame] | None = None,
    batch: str = ALL,
    mode: str = "overwrite",
    horizon: date = REPORTING_HORIZON,
    lines_table: str = "claims_clean",
) -> DataFrame:
    """Build all fifteen tables, by default from the silver layer, and return their inventory with row counts.

    ``batch`` selects claim lines by run id, ``latest`` or ``all``. ``overwrite`` replaces each table;
    ``append`` adds this run's rows, identified by ``gold_run_id``. Inputs are validated before any
    table is written. With ``lines_table="claims_lines"``, raw lines are cleaned during the build.
    """
    source = run.warehouse.silver if source is None else source
    with run.logging_failure(Step("gold", "silver", "gold", batch=batch)):
        lines_df, batch = select_batch(
            require_table(source, lines_table),
            batch,
            lines_table,
            *BATCH_COLUMNS[lines_table],
        )
        data = ClaimsData.with_lines(source, lines_df, lines_table)
        validate_gold_inputs(data)
    build_gold(run, data, GOLD_TABLES, mode, horizon, batch)
    return inventory(run.warehouse.gold, GOLD_TABLES, count_rows=True)


def _build_and_read_table(
    spark: SparkSession, source: Source, warehouse_dir: str | None, table_name: str
) -> DataFrame:
    """Build a single gold table and read it back without its lineage columns."""
    run = Run.at(spark, warehouse_dir)
    build_gold(run, ClaimsData.open(spark, source), [table_name])
    return run.warehouse.gold[table_name].drop(*LINEAGE_COLUMNS)


def gold_run(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    batch: str = ALL,
    mode: str = "overwrite",
) -> DataFrame:
    """Build and write the whole gold layer from silver or raw tables, and return each table's row count."""
    tables = open_tables(spark, source)
    lines_table = "claims_clean" if "claims_clean" in tables else "claims_lines"
    inventory_df = run_gold(
        Run.at(spark, warehouse_dir), tables, batch, mode, lines_table=lines_table
    )
    return inventory_df.filter("table_exists").select("table_name", "row_count")


def gold_dim_members(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the latest record for each member, with a stable surrogate key and their age."""
    members_df = _build_and_read_table(spark, source, warehouse_dir, "dim_members")
    return members_df.select(
        "member_id",
        "member_key",
        "gender",
        "birth_date",
        "age",
        "state",
        "zip3",
        "payer_type",
    )


def gold_dim_providers(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the latest record for each rendering provider, with a stable surrogate key."""
    return _build_and_read_table(spark, source, warehouse_dir, "dim_providers")


def gold_code_dimensions(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the diagnosis, procedure, revenue, place of service and payer dimensions; return them as one code list."""
    dimension_specs = {
        "diagnosis": ("dim_diagnosis_codes", "short_description", "long_description"),
        "procedure": ("dim_procedures_codes", "short_description", "long_description"),
        "revenue": ("dim_revenue_codes", "description"),
        "place_of_service": (
            "dim_place_of_service",
            "place_of_service_name",
            "place_of_service_description",
        ),
    }
    run = Run.at(spark, warehouse_dir)
    gold = run.warehouse.gold
    build_gold(
        run,
        ClaimsData.open(spark, source),
        ["dim_payers", *(name for name, *_ in dimension_specs.values())],
    )

    def select_code_columns(table_name: str, *text_columns: str) -> DataFrame:
        column_aliases = zip(
            (*SOURCE_DIMENSIONS[table_name], *text_columns),
            ("code", "code_key", "short_text", "long_text"),
        )
        return gold[table_name].select(
            *(F.col(column).alias(alias) for column, alias in column_aliases)
        )

    null_string = F.lit(None).cast("string")
    payers_df = gold["dim_payers"].select(
        F.col("payer_type").alias("code"),
        F.col("payer_key").alias("code_key"),
        "payer_id",
        null_string.alias("short_text"),
        null_string.alias("long_text"),
    )
    code_dfs = {
        dimension: select_code_columns(*spec)
        for dimension, spec in dimension_specs.items()
        if spec[0] in gold
    }
    return union_with_label({"payer": payers_df, **code_dfs}, "dimension")


def gold_dim_date(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the date dimension covering the claims' service date range."""
    return _build_and_read_table(spark, source, warehouse_dir, "dim_date")


def gold_fact_claim_header(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one row per claim, with foreign keys to payer, member, provider, place of service and date."""
    return _build_and_read_table(
        spark, source, warehouse_dir, "fact_claim_header"
    ).drop(*CLAIM_BUSINESS_KEYS, "header_rows")


def gold_fact_claim_line(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one row per service line, with missing measures set to 0 and flagged."""
    return _build_and_read_table(spark, source, warehouse_dir, "fact_claim_line").drop(
        "bronze_run_id"
    )


def gold_bridge_claim_diagnosis(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the bridge table between claims and their listed diagnoses."""
    return _build_and_read_table(spark, source, warehouse_dir, "bridge_claim_diagnosis")


def gold_fact_membership(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one row per member month, with foreign keys to member and payer."""
    return _build_and_read_table(spark, source, warehouse_dir, "fact_membership").drop(
        "payer_id"
    )


def gold_mart_payer_month(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return claim counts, billed, allowed, paid and unpaid amounts and units by payer and service month."""
    return _build_and_read_table(spark, source, warehouse_dir, "mart_payer_month")


def gold_claim_header_view(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the denormalized table of claims with their attributes and summed line amounts."""
    return _build_and_read_table(spark, source, warehouse_dir, "fact_claim_header_view")


def gold_claim_line_view(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the denormalized table of service lines with their claim attributes."""
    return _build_and_read_table(spark, source, warehouse_dir, "fact_claim_line_view")
