"""Fast approximate metrics for dashboards, with shuffles that stay small regardless of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import year_month
from claimloom.functions.parsing import MONEY_TYPE
from claimloom.operators.pairs import find_frequent_combinations
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Source

# 2^14 HyperLogLog registers give a standard error of 0.8%.
MEMBER_SKETCH_BITS = 14

# Quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_members(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct members per payer for each month, each year and ``all``, over every header row.

    Builds one HyperLogLog sketch per payer and month, then unions them for the yearly and overall estimates.
    """
    headers = ClaimsData.open(spark, source).typed(
        "claims_header", "payer_type", "member_id", "service_from_date"
    )
    monthly_sketches = (
        headers.dropna(subset=["member_id", "service_from_date"])
        .groupBy("payer_type", F.trunc("service_from_date", "month").alias("month"))
        .agg(
            F.count("*").alias("header_rows"),
            F.hll_sketch_agg("member_id", MEMBER_SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.array(
        year_month("month"), F.substring(year_month("month"), 1, 4), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("payer_type", "period")
        .agg(
            F.sum("header_rows").alias("header_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members_estimate"),
        )
    )


def approx_charge_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact range and approximate median, 90th and 99th percentiles of line charges per procedure.

    The approximation uses floating point, so estimates are clamped to the exact range.
    """
    lines = ClaimsData.open(spark, source).lines("procedure_code", "line_charge")
    quantiles = F.percentile_approx(
        F.col("line_charge").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    procedure_stats = lines.groupBy("procedure_code").agg(
        F.count("line_charge").alias("line_count"),
        F.min("line_charge").alias("min_charge"),
        F.max("line_charge").alias("max_charge"),
        quantiles.alias("quantiles"),
    )

    def clamp_to_range(estimate: Column) -> Column:
        return F.least(
            "max_charge", F.greatest("min_charge", estimate.cast("decimal(20,2)"))
        ).cast(MONEY_TYPE)

    estimates = {
        name: clamp_to_range(F.col("quantiles")[index])
        for index, name in enumerate(QUANTILES)
    }
    return (
        procedure_stats.filter(F.col("line_count") > 0)
        .withColumns(estimates)
        .drop("quantiles")
    )


def approx_frequent_diagnosis_procedures(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find combinations of primary diagnosis and procedure that make up at least ``min_share`` of all such lines.

    Pruning infrequent codes first bounds the work as a sketch would, while keeping the counts exact.
    """
    data = ClaimsData.open(spark, source)
    combinations = find_frequent_combinations(
        data.primary_diagnoses().withColumnRenamed("diagnosis_code", "tag"),
        data.lines("procedure_code")
        .dropna()
        .withColumnRenamed("procedure_code", "event"),
        "claim_id",
        min_share,
    )
    return combinations.toDF(
        "diagnosis_code", "procedure_code", "lines_estimate", "total_occurrences"
    )
