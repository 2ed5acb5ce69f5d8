"""Data quality checks on source tables: duplicate keys, unmatched foreign keys and unparseable values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import year_month
from claimloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    count_total,
    money_total,
    sum_amounts,
    safe_divide,
)
from claimloom.functions.rules import known_payer
from claimloom.functions.text import is_blank
from claimloom.model.star import ENRICHED_CLAIM_COLUMNS, StarSchema
from claimloom.operators.cleaning import COLUMN_PARSERS
from claimloom.operators.columns import union_by_name, union_with_label
from claimloom.operators.latest import get_latest_records
from claimloom.plans.runs import Run, utc_now
from claimloom.session import checkpoint_with_metrics, small_tasks
from claimloom.sources.claims import LINE_VERSION_ORDER, ClaimsData
from claimloom.sources.constants import create_literal_df
from claimloom.sources.delimited import fixed_width_codes
from claimloom.sources.schemas import LINE_MEASURES
from claimloom.sources.warehouse import Source

DUPLICATE_GRAIN = "DUPLICATE_GRAIN"

# The columns that should uniquely identify a row in each table.
GRAINS = {
    "claims_header": ("claim_id",),
    "claims_lines": ("claim_id", "service_line_number"),
}

# The columns that reference another table.
FOREIGN_KEYS = {
    "claims_header": ("member_id", "rendering_npi", "place_of_service_code"),
    "claims_lines": ("claim_id", "procedure_code", "revenue_code"),
    "claims_diagnosis": ("claim_id", "diagnosis_code"),
}


def find_duplicates(
    rows: DataFrame, grain: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return the ``grain`` values that occur more than once, with ``row_count`` and the given aggregations."""
    return (
        rows.groupBy(*grain)
        .agg(F.count("*").alias("row_count"), *aggregations)
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_keys(
    data: ClaimsData, table: str, count_loads: bool = False
) -> DataFrame:
    """Return a table's duplicate keys with ``row_count`` and, optionally, ``load_count``."""
    grain = GRAINS[table]
    rows = data.typed(table, *grain, "run_id").dropna(subset="claim_id")
    aggregations = (
        [F.countDistinct("run_id").alias("load_count")] if count_loads else []
    )
    return find_duplicates(rows, grain, *aggregations)


def record_duplicate_grain(
    run: Run, table: str, grain: Sequence[str], duplicate_key_count: int
) -> None:
    """Record an issue for a table with duplicate keys. A resumed run does not report it again."""
    if duplicate_key_count and table not in run.warehouse.issues.topics(run.run_id):
        issue = {
            "gold_run_id": run.run_id,
            "issue_timestamp": utc_now(),
            "issue_type": DUPLICATE_GRAIN,
            "table_name": table,
            "record_count": duplicate_key_count,
            "details": f"{duplicate_key_count} values of ({', '.join(grain)}) were delivered more than once",
        }
        run.warehouse.issues.append(run.run_id, table, [issue])


def dq_duplicate_grain(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the duplicate claim and service line keys, and record an issue per affected table."""
    data = ClaimsData.open(spark, source)
    run = Run.at(spark, warehouse_dir)
    with small_tasks(spark, max(data.table(table).count() for table in GRAINS)):
        duplicates, duplicate_key_counts = checkpoint_with_metrics(
            union_with_label(
                {
                    table: find_duplicate_keys(data, table, count_loads=True)
                    for table in GRAINS
                },
                "table_name",
            ),
            **{table: F.count_if(F.col("table_name") == table) for table in GRAINS},
        )
    for table, grain in GRAINS.items():
        record_duplicate_grain(run, table, grain, duplicate_key_counts[table])
    issue_type = F.lit(DUPLICATE_GRAIN).alias("issue_type")
    return duplicates.select(
        "table_name",
        "claim_id",
        "service_line_number",
        issue_type,
        "row_count",
        "load_count",
    )


def repeated_line_overcount(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amounts the mart overcounts due to duplicate or restated lines, by payer and service month.

    The mart sums every source line. The overcount is the difference from summing only the latest version of
    each numbered line.
    """
    data = ClaimsData.open(spark, source)
    amounts = ("charge", "paid")
    lines = data.lines("service_line_number", *LINE_VERSION_ORDER).dropna(
        subset="service_line_number"
    )
    raw_totals = {f"all_{name}": money_total(f"line_{name}") for name in amounts}
    latest_lines = get_latest_records(
        lines,
        GRAINS["claims_lines"],
        LINE_VERSION_ORDER,
        copies=F.count("*"),
        **raw_totals,
    )
    overcounts = {
        f"overcounted_{name}": F.col(f"all_{name}") - F.zeroifnull(f"line_{name}")
        for name in amounts
    }
    duplicates = latest_lines.filter(F.col("copies") > 1).withColumns(overcounts)
    claim_overcounts = duplicates.groupBy("claim_id").agg(
        F.sum(F.col("copies") - 1).alias("surplus_rows"), *sum_amounts(*overcounts)
    )
    return (
        claim_overcounts.join(
            data.claims("payer_type", "service_from_date"), "claim_id"
        )
        .groupBy(
            known_payer().alias("payer_type"),
            year_month("service_from_date").alias("year_month"),
        )
        .agg(
            F.count("*").alias("claims"),
            F.sum("surplus_rows").alias("surplus_rows"),
            *sum_amounts(*overcounts),
        )
    )


def dq_unmatched_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing and unmatched values per foreign key, which cause null keys or dropped rows downstream.

    Each table is scanned once and reduced to distinct values before matching against the reference keys. All
    eight checks share one aggregation, and even a heavily skewed key is a single row by the time it is matched.
    """
    data = ClaimsData.open(spark, source)
    checks = [
        {"table_name": table, "column_name": column}
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]

    def unpivot_foreign_keys(table: str) -> DataFrame:
        return data.typed(table, *FOREIGN_KEYS[table]).unpivot(
            [], None, "column_name", "value"
        )

    def get_reference_values(column: str) -> DataFrame:
        reference_df = (
            data.typed("claims_header", column)
            if column == "claim_id"
            else data.listed_values(column)
        )
        return reference_df.toDF("value").dropna()

    fk_columns = sorted({check["column_name"] for check in checks})
    fk_values = union_with_label(
        {table: unpivot_foreign_keys(table) for table in FOREIGN_KEYS}, "table_name"
    )
    reference_values = union_with_label(
        {column: get_reference_values(column) for column in fk_columns}, "column_name"
    )
    value_counts = (
        union_by_name([fk_values, reference_values])
        .groupBy("column_name", "value")
        .agg(
            F.bool_or(F.isnull("table_name")).alias("listed"),
            *(
                F.count_if(F.col("table_name") == table).alias(table)
                for table in FOREIGN_KEYS
            ),
        )
        .unpivot(
            ["column_name", "value", "listed"], list(FOREIGN_KEYS), "table_name", "rows"
        )
        .filter(F.col("rows") > 0)
    )
    is_unmatched = F.isnotnull("value") & ~F.col("listed")
    return (
        union_by_name(
            [
                value_counts,
                create_literal_df(
                    spark, checks, "table_name string, column_name string"
                ),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            count_total("rows").alias("rows_checked"),
            count_total(F.when(F.isnull("value"), F.col("rows"))).alias("missing_rows"),
            count_total(F.when(is_unmatched, F.col("rows"))).alias("unmatched_rows"),
            F.count_if(is_unmatched).alias("unmatched_values"),
        )
    )


def dq_imputed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing or unparseable values imputed as zero, per load and line measure."""
    lines = (
        ClaimsData.open(spark, source)
        .table("claims_lines")
        .filter(~is_blank(F.col("claim_id")))
    )
    measure_counts = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count_if(is_blank(F.col(name))).alias("missing_values"),
            F.count_if(F.isnull(COLUMN_PARSERS[name](F.col(name)))).alias(
                "imputed_values"
            ),
        )
        for name in LINE_MEASURES
    ]
    load_stats = lines.groupBy("run_id").agg(
        F.count("*").alias("line_count"), F.array(*measure_counts).alias("tallies")
    )
    return load_stats.select("run_id", "line_count", F.inline("tallies")).select(
        "run_id",
        "measure",
        "line_count",
        "missing_values",
        (F.col("imputed_values") - F.col("missing_values")).alias("unreadable_values"),
        "imputed_values",
        safe_divide("imputed_values", "line_count").alias("imputed_share"),
    )


def diagnosis_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return how much each claim's amounts are overstated if lines are joined to the diagnosis bridge before summing.

    The overstatement is the product of two per-claim totals, so the fan-out join is never materialized.
    """
    data = ClaimsData.open(spark, source)
    claims = data.claims_with_totals((), ("line_charge", "line_paid"), "inner")
    joined_df = claims.join(data.listed_diagnosis_counts(), "claim_id", "left").fillna(
        0, "diagnosis_rows"
    )
    fanout_factor = F.greatest("diagnosis_rows", F.lit(1))
    return joined_df.select(
        "claim_id",
        "line_count",
        F.col("diagnosis_rows").alias("bridge_rows"),
        "line_charge",
        "line_paid",
        (F.col("line_charge") * fanout_factor)
        .cast(MONEY_TOTAL_TYPE)
        .alias("fanout_charge"),
        (F.col("line_paid") * fanout_factor)
        .cast(MONEY_TOTAL_TYPE)
        .alias("fanout_paid"),
        (F.col("line_charge") * (fanout_factor - 1))
        .cast(MONEY_TOTAL_TYPE)
        .alias("overstated_charge"),
    )


def claim_header_view_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the denormalized claim table as if lines were summed after joining to the diagnosis bridge.

    The measures are intentionally overstated, to reconcile with dashboards built on that join.
    """
    data = ClaimsData.open(spark, source)
    star = StarSchema(spark, data)
    totals = star.claim_totals(*ENRICHED_CLAIM_COLUMNS).join(
        data.listed_diagnosis_counts(), "claim_id", "left"
    )
    fanout_factor = F.coalesce("diagnosis_rows", F.lit(1))
    inflated_measures = {
        name: (F.col(name) * fanout_factor).cast(totals.schema[name].dataType)
        for name in LINE_MEASURES
    }
    return star.header_view_of(totals.withColumns(inflated_measures))


def fixed_width_code_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each code in a fixed-width release, whether it is in the reference sheet, and its claim usage count."""
    data = ClaimsData.open(spark, source)
    codes_by_origin = {
        "release": fixed_width_codes(data.table("icd10_code_file"), "raw_line"),
        "sheet": data.listed_values("diagnosis_code"),
        "claims": data.typed("claims_diagnosis", "diagnosis_code"),
    }
    origin = F.col("origin")
    grouped_codes = union_with_label(codes_by_origin, "origin").groupBy(
        "diagnosis_code"
    )
    return grouped_codes.agg(
        F.count_if(origin == "release").alias("file_lines"),
        F.bool_or(origin == "sheet").alias("in_sheet"),
        F.count_if(origin == "claims").alias("diagnosis_rows"),
    ).filter(F.col("file_lines") > 0)
