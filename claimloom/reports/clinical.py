"""Clinical reports on diagnoses, hospital stays and episodes of care."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import REPORTING_HORIZON
from claimloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    claim_volume_aggs,
    count_total,
    sum_amounts,
    safe_divide,
)
from claimloom.model.facts import member_months
from claimloom.operators.columns import union_by_name
from claimloom.operators.intervals import merge_intervals, with_next_start
from claimloom.operators.pairs import find_frequent_pairs
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Source

INSTITUTIONAL_CLAIM = "I"
INPATIENT_HOSPITAL = "21"
EMERGENCY_ROOM = "23"

# The prefix of an ICD-10 code is its category, such as E11 for type 2 diabetes.
CATEGORY_LENGTH = 3


def claims_by_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims, members and payments per diagnosis, for codes in the reference table.

    ``line_paid`` attributes a claim's full payment to each of its diagnoses. ``allocated_paid`` splits the
    payment evenly, so it is additive across diagnoses. A claim's codes are collected into a set whose size
    is bounded by the reference table.
    """
    data = ClaimsData.open(spark, source)
    code_col = "diagnosis_code"
    claim_codes = (
        data.only_listed(data.diagnoses("diagnosis_seq"), code_col)
        .groupBy("claim_id")
        .agg(
            F.collect_set(code_col).alias("codes"),
            F.collect_set(F.when(F.col("diagnosis_seq") == 1, F.col(code_col))).alias(
                "primary_codes"
            ),
        )
    )
    claims = data.claims_with_totals(("member_id",), ("line_paid",)).join(
        claim_codes, "claim_id"
    )
    allocations = claims.select(
        "member_id",
        "line_paid",
        F.round(F.col("line_paid") / F.size("codes"), 2).alias("allocated_paid"),
        F.size("primary_codes").alias("primaries"),
        F.array_union("primary_codes", "codes").alias("primary_first"),
    )
    return (
        allocations.select("*", F.posexplode("primary_first").alias("place", code_col))
        .groupBy(code_col)
        .agg(
            *claim_volume_aggs(),
            F.count_if(F.col("place") < F.col("primaries")).alias("primary_claims"),
            *sum_amounts("line_paid", "allocated_paid"),
        )
    )


def diagnosis_pairs(
    spark: SparkSession, source: Source, min_claims: int = 5
) -> DataFrame:
    """Find pairs of valid diagnoses that co-occur on at least ``min_claims`` claims; ``lift`` is observed / expected."""
    data = ClaimsData.open(spark, source)
    valid_diagnoses = data.only_listed(data.diagnoses(), "diagnosis_code")
    pairs = find_frequent_pairs(
        valid_diagnoses, "claim_id", "diagnosis_code", min_claims
    ).toDF("code_a", "code_b", "claims_both", "claims_a", "claims_b", "claims")
    expected_claims = safe_divide("claims_a", "claims") * F.col("claims_b")
    return pairs.withColumn("lift", safe_divide("claims_both", expected_claims)).drop(
        "claims"
    )


def _is_inpatient_stay() -> Column:
    """Match institutional inpatient hospital claims with a member id and a valid service date range."""
    return (
        (F.col("claim_type") == INSTITUTIONAL_CLAIM)
        & (F.col("place_of_service_code") == INPATIENT_HOSPITAL)
        & F.isnotnull("member_id")
        & (F.col("service_from_date") <= F.col("service_to_date"))
    )


def inpatient_readmissions(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Link each inpatient stay to the member's next stay after discharge; flag readmissions within ``within_days``."""
    stay_cols = ("member_id", "service_from_date", "service_to_date")
    claims = ClaimsData.open(spark, source).claims(
        *stay_cols, "claim_type", "place_of_service_code"
    )
    stays = claims.filter(_is_inpatient_stay()).select("claim_id", *stay_cols)
    days_to_next = F.datediff("next_start", "service_to_date")
    return with_next_start(stays, *stay_cols, "claim_id").select(
        "claim_id",
        *stay_cols,
        F.col("next_id").alias("next_claim_id"),
        days_to_next.alias("days_to_next"),
        F.coalesce(days_to_next <= within_days, F.lit(False)).alias("readmitted"),
    )


def hospital_use_per_thousand(
    spark: SparkSession, source: Source, horizon: date = REPORTING_HORIZON
) -> DataFrame:
    """Compute admissions, bed days and emergency visits per 1,000 member years, to compare payers of any size.

    A stay counts as at least one bed day and is attributed to its start year. A member's emergency-room claims
    on the same day count as one visit. Member months are deduplicated across overlapping spans.
    """
    data = ClaimsData.open(spark, source)
    start_col = "service_from_date"
    columns = (
        "payer_type",
        "member_id",
        start_col,
        "service_to_date",
        "claim_type",
        "place_of_service_code",
    )
    claims = (
        data.claims(*columns)
        .dropna(subset=["payer_type", "member_id"])
        .filter(F.col(start_col) <= horizon)
    )
    emergency_claims = claims.filter(F.col("place_of_service_code") == EMERGENCY_ROOM)
    enrolled_months = member_months(data.spans().dropna(), horizon)
    length_of_stay = F.greatest(F.datediff("service_to_date", start_col), F.lit(1))

    def agg_by_year(df: DataFrame, date_col: str, **aggs: Column) -> DataFrame:
        grouped = df.groupBy("payer_type", F.year(date_col).alias("year"))
        return grouped.agg(*(expr.alias(name) for name, expr in aggs.items()))

    yearly_dfs = [
        agg_by_year(
            enrolled_months,
            "date_id",
            member_months=F.countDistinct("member_id", "date_id"),
        ),
        agg_by_year(
            claims.filter(_is_inpatient_stay()),
            start_col,
            admissions=F.count("*"),
            bed_days=F.sum(length_of_stay),
        ),
        agg_by_year(
            emergency_claims,
            start_col,
            emergency_visits=F.countDistinct("member_id", start_col),
        ),
    ]
    metrics = ("admissions", "bed_days", "emergency_visits")
    sum_exprs = (count_total(name).alias(name) for name in ("member_months", *metrics))
    totals = union_by_name(yearly_dfs).groupBy("payer_type", "year").agg(*sum_exprs)
    return totals.withColumns(
        {
            f"{name}_per_1000": safe_divide(F.col(name) * 12_000, "member_months")
            for name in metrics
        }
    )


def episodes_of_care(
    spark: SparkSession, source: Source, clean_days: int = 30
) -> DataFrame:
    """Group each member's claims into episodes per condition, with the total paid for each episode.

    The condition is the category of the claim's primary diagnosis found in the reference table (the lowest code
    if there are several), so a claim belongs to at most one episode. An episode ends after a gap of more than
    ``clean_days`` without care. A claim with a missing or invalid end date is treated as lasting one day.
    """
    data = ClaimsData.open(spark, source)
    date_cols = ("service_from_date", "service_to_date")
    conditions = (
        data.only_listed(data.primary_diagnoses(), "diagnosis_code")
        .groupBy("claim_id")
        .agg(F.substring(F.min("diagnosis_code"), 1, CATEGORY_LENGTH).alias("category"))
    )
    claims = (
        data.claims_with_totals(("member_id", *date_cols), ("line_paid",))
        .dropna(subset="member_id")
        .join(conditions, "claim_id")
        .withColumn("service_to_date", F.greatest(*date_cols))
    )
    metrics = {"claims": F.lit(1), "line_paid": F.coalesce("line_paid", F.lit(0))}
    return merge_intervals(
        claims, ["member_id", "category"], *date_cols, clean_days, **metrics
    ).select(
        "member_id",
        "category",
        F.col("period").alias("episode"),
        F.col("service_from_date").alias("first_day"),
        F.col("service_to_date").alias("last_day"),
        "claims",
        F.col("line_paid").cast(MONEY_TOTAL_TYPE),
    )
