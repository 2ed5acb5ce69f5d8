"""Data quality profiling of source feeds across loads: missing values, date formats and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.measures import count_total, safe_divide
from claimloom.functions.parsing import parse_dates_by_format
from claimloom.functions.text import is_blank
from claimloom.operators.cleaning import get_source_string_columns
from claimloom.operators.columns import union_with_label
from claimloom.operators.latest import get_latest_records
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import DELIVERED_CLAIM_ID, ENTITY_TABLES
from claimloom.sources.warehouse import Source

# Header columns that, when corrected, change which report row a claim is grouped under.
CORRECTABLE_COLUMNS = (
    "member_id",
    "claim_type",
    "payer_type",
    "service_from_date",
    "service_to_date",
    "place_of_service_code",
    "rendering_npi",
)


def profile_columns(rows: DataFrame, usual_length: int) -> DataFrame:
    """Compute missing, padded and overlong counts and the maximum length per load and source column, in one scan."""
    stats_sql = ", ".join(f"""named_struct(
            'column_name', '{name}',
            'missing_values', count_if(`{name}` IS NULL OR trim(`{name}`) = ''),
            'padded_values', count_if(trim(`{name}`) NOT IN ('', `{name}`)),
            'overlong_values', count_if(length(`{name}`) > {usual_length}),
            'max_length', max(length(`{name}`))
        )""" for name in get_source_string_columns(rows))
    per_load = rows.groupBy("run_id").agg(
        F.count("*").alias("row_count"), F.expr(f"array({stats_sql}) AS tallies")
    )
    return per_load.select("run_id", F.inline("tallies"), "row_count")


def dq_column_profile(
    spark: SparkSession, source: Source, usual_length: int = 255
) -> DataFrame:
    """Count missing, padded and overlong values per table, load and column to detect drift in a feed.

    A value is overlong if it exceeds ``usual_length`` characters. ``usual_missing_share`` is the baseline: the
    column's share of missing values across all other loads.
    """
    data = ClaimsData.open(spark, source)
    profiles = {
        name: profile_columns(data.table(name), usual_length) for name in ENTITY_TABLES
    }
    column_window = Window.partitionBy("table_name", "column_name")
    other_load_totals = (
        F.sum(name).over(column_window) - F.col(name)
        for name in ("missing_values", "row_count")
    )
    return union_with_label(profiles, "table_name").withColumns(
        {
            "missing_share": safe_divide("missing_values", "row_count"),
            "usual_missing_share": safe_divide(*other_load_totals),
        }
    )


def dq_paid_date_layouts(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each biller's payment date formats and count dates likely parsed with day and month swapped.

    Cleaning parses ``03/04/2025`` as month-first. That is wrong for a biller whose unambiguous dates, such as
    ``25/04/2025``, are mostly day-first; their ambiguous lines are reported as ``likely_misread_lines``.
    """
    data = ClaimsData.open(spark, source)
    raw_date = F.col("paid_date")
    by_format = parse_dates_by_format(raw_date)
    parsed_lines = data.typed(
        "claims_lines",
        "claim_id",
        (
            is_blank(raw_date)
            | F.isnotnull(F.coalesce(by_format["yyyy-MM-dd"], by_format["dd-MM-yyyy"]))
        ).alias("clear"),
        by_format["M/d/yyyy"].alias("month_first"),
        by_format["dd/MM/yyyy"].alias("day_first"),
    )
    per_claim = parsed_lines.groupBy("claim_id").agg(
        F.count("*").alias("line_count"),
        F.expr(
            "count_if(month_first IS NOT NULL AND day_first IS NULL) AS month_first_lines"
        ),
        F.expr(
            "count_if(month_first IS NULL AND day_first IS NOT NULL) AS day_first_lines"
        ),
        F.expr("count_if(month_first <> day_first) AS ambiguous_lines"),
        F.expr(
            "count_if(NOT clear AND month_first IS NULL AND day_first IS NULL) AS unreadable_lines"
        ),
    )
    per_biller = (
        per_claim.join(data.claims("billing_npi"), "claim_id")
        .groupBy("billing_npi")
        .agg(*(count_total(name).alias(name) for name in per_claim.columns[1:]))
    )
    uses_day_first = F.col("day_first_lines") > F.col("month_first_lines")
    return per_biller.withColumn(
        "likely_misread_lines",
        F.when(uses_day_first, F.col("ambiguous_lines")).otherwise(0),
    )


def dq_header_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Count resent claims per load and header column, and how many of them changed that column.

    This explains changes to a closed month. Deduplicating first gives the window one row per claim and load.
    """
    versions = ClaimsData.open(spark, source).header_versions(
        *CORRECTABLE_COLUMNS, "run_id"
    )
    deduplicated = get_latest_records(
        versions, ["claim_id", "ingestion_timestamp"], [DELIVERED_CLAIM_ID]
    )
    previous = F.lag(F.struct(*CORRECTABLE_COLUMNS)).over(
        Window.partitionBy("claim_id").orderBy("ingestion_timestamp")
    )
    resent = deduplicated.withColumn("before", previous).dropna(subset="before")
    change_counts = (
        F.count_if(~F.col(name).eqNullSafe(F.col(f"before.{name}"))).alias(name)
        for name in CORRECTABLE_COLUMNS
    )
    per_load = resent.groupBy("run_id").agg(
        F.count("*").alias("resent_claims"), *change_counts
    )
    return per_load.unpivot(
        ["run_id", "resent_claims"], None, "column_name", "changed_claims"
    ).select("run_id", "column_name", "resent_claims", "changed_claims")
