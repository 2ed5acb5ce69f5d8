"""Top-N spend rankings by diagnosis, procedure and provider, matching the dashboard definitions.

The dashboards join every listed diagnosis row of a claim to each of its lines, so a line is counted once per
diagnosis ("listed" means present in the reference table). These rankings produce the same figures without the
join fan-out by pre-aggregating both sides per claim and multiplying the resulting counts and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.keys import surrogate_key
from claimloom.functions.measures import money_total, safe_divide
from claimloom.operators.joins import lookup_join
from claimloom.operators.ordered import get_top_rows
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Source

METRIC_COLUMNS = ("total_rows", "claims", "line_charge", "average_line_charge")


def aggregate_spend(claim_totals: DataFrame, *columns: str) -> DataFrame:
    """Aggregate spend by ``columns``. Expects one row per claim and group, with diagnosis counts and line totals."""
    totals = claim_totals.groupBy(*columns).agg(
        F.sum(F.col("diagnosis_rows") * F.col("line_count")).alias("total_rows"),
        F.count("*").alias("claims"),
        money_total(F.col("diagnosis_rows") * F.col("line_charge")).alias(
            "line_charge"
        ),
    )
    return totals.withColumn(
        "average_line_charge", safe_divide("line_charge", "claims")
    )


def aggregate_diagnosis_spend(
    data: ClaimsData, primary_only: bool = False
) -> DataFrame:
    """Aggregate spend by listed diagnosis, attributing the full claim charge to each diagnosis row."""
    diagnoses = data.primary_diagnoses() if primary_only else data.diagnoses()
    diagnosis_counts = (
        data.only_listed(diagnoses, "diagnosis_code")
        .groupBy("claim_id", "diagnosis_code")
        .agg(F.count("*").alias("diagnosis_rows"))
    )
    claims = data.claims_with_totals((), ("line_charge",), "inner")
    return aggregate_spend(diagnosis_counts.join(claims, "claim_id"), "diagnosis_code")


def aggregate_procedure_spend(data: ClaimsData) -> DataFrame:
    """Aggregate spend by listed procedure, counting each line once per listed diagnosis row on its claim."""
    line_totals = data.only_listed(
        data.line_totals("line_charge", by=("procedure_code",)), "procedure_code"
    )
    claims = data.listed_diagnosis_counts().join(data.claims(), "claim_id")
    return aggregate_spend(line_totals.join(claims, "claim_id"), "procedure_code")


def aggregate_provider_spend(data: ClaimsData) -> DataFrame:
    """Aggregate spend by listed rendering provider, counting each line once per listed diagnosis row on its claim."""
    claims = data.claims_with_totals(("rendering_npi",), ("line_charge",), "inner")
    spend = aggregate_spend(
        claims.join(data.listed_diagnosis_counts(), "claim_id"), "rendering_npi"
    )
    return data.only_listed(spend, "rendering_npi").withColumn(
        "provider_key", surrogate_key("rendering_npi")
    )


def exact_average() -> Column:
    """Return the average charge per claim as a decimal, so floating-point error cannot break ties."""
    return F.col("line_charge") / F.col("claims")


def _top_codes(
    data: ClaimsData,
    spend: DataFrame,
    code: str,
    text: str,
    measure: Column,
    limit: int,
) -> DataFrame:
    top_rows = get_top_rows(spend, [measure.desc(), F.col(code)], limit)
    return (
        lookup_join(top_rows, data.listing(code, text), code)
        .select("rank", code, text, *METRIC_COLUMNS)
        .orderBy("rank")
    )


def _top_diagnoses(
    data: ClaimsData, measure: Column, limit: int, primary_only: bool = False
) -> DataFrame:
    return _top_codes(
        data,
        aggregate_diagnosis_spend(data, primary_only),
        "diagnosis_code",
        "long_description",
        measure,
        limit,
    )


def _top_procedures(data: ClaimsData, measure: Column, limit: int) -> DataFrame:
    return _top_codes(
        data,
        aggregate_procedure_spend(data),
        "procedure_code",
        "short_description",
        measure,
        limit,
    )


def top_providers_by_charge(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top providers by total charge, summed across their claims' diagnoses."""
    spend = aggregate_provider_spend(ClaimsData.open(spark, source)).select(
        "provider_key", *METRIC_COLUMNS
    )
    return get_top_rows(spend, [F.desc("line_charge"), F.col("provider_key")], limit)


def top_procedures_by_charge(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top procedures by total charge, summed across their claims' diagnoses."""
    return _top_procedures(ClaimsData.open(spark, source), F.col("line_charge"), limit)


def top_procedures_by_avg_charge(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top procedures by average charge per claim, with charges summed across their claims' diagnoses."""
    return _top_procedures(ClaimsData.open(spark, source), exact_average(), limit)


def top_diagnoses_by_charge(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top diagnoses, in any position, by total claim charge."""
    return _top_diagnoses(ClaimsData.open(spark, source), F.col("line_charge"), limit)


def top_diagnoses_by_avg_charge(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top diagnoses by average charge per claim. No minimum claim count is applied."""
    return _top_diagnoses(ClaimsData.open(spark, source), exact_average(), limit)


def top_primary_diagnoses_by_charge(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top primary diagnoses by total claim charge."""
    return _top_diagnoses(
        ClaimsData.open(spark, source), F.col("line_charge"), limit, primary_only=True
    )


def top_primary_diagnoses_by_claims(
    spark: SparkSession, source: Source, limit: int = 25
) -> DataFrame:
    """Return the top primary diagnoses by claim count."""
    ranking = _top_diagnoses(
        ClaimsData.open(spark, source), F.col("claims"), limit, primary_only=True
    )
    return ranking.drop("average_line_charge")
