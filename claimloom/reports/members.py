"""Member enrollment, utilization and spend reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.dates import (
    REPORTING_HORIZON,
    age_in_years,
    count_covered_months,
    year_month,
)
from claimloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    claim_volume_aggs,
    count_total,
    sum_amounts,
    safe_divide,
)
from claimloom.functions.rules import age_band
from claimloom.functions.text import blank_to_null
from claimloom.model.facts import member_months
from claimloom.operators.columns import union_by_name, union_with_label
from claimloom.operators.intervals import merge_intervals, compute_span_coverage
from claimloom.operators.joins import lookup_join, salted_lookup
from claimloom.operators.ordered import with_running_totals
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import ELIGIBILITY_DATES
from claimloom.sources.warehouse import Source


def _aggregate_enrollment(data: ClaimsData, horizon: date) -> DataFrame:
    """Aggregate enrollment by payer and start year, computing member months without exploding the spans."""
    by_payer_year = data.spans().groupBy(
        "payer_type", F.year("eligibility_start_date").alias("enroll_year")
    )
    return by_payer_year.agg(
        F.count("member_id").alias("enrollments"),
        F.sum(count_covered_months(*ELIGIBILITY_DATES, horizon)).alias("membership"),
    ).dropna(subset=["payer_type", "enroll_year"])


def _aggregate_utilization(data: ClaimsData) -> DataFrame:
    claims = data.claims("payer_type", "year", "member_id").dropna(
        subset=["payer_type", "year"]
    )
    return (
        claims.groupBy("payer_type", "year")
        .agg(*claim_volume_aggs())
        .withColumnRenamed("members", "utilization")
    )


def membership_by_payer_year(
    spark: SparkSession, source: Source, horizon: date = REPORTING_HORIZON
) -> DataFrame:
    """Count enrollments and member months by payer and eligibility start year."""
    return _aggregate_enrollment(ClaimsData.open(spark, source), horizon)


def utilization_by_payer_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count claims and distinct members with a claim, by payer and claim header year."""
    return _aggregate_utilization(ClaimsData.open(spark, source))


def membership_utilization(
    spark: SparkSession, source: Source, horizon: date = REPORTING_HORIZON
) -> DataFrame:
    """Return member months and the number of members with a claim, for each payer and year that has both."""
    data = ClaimsData.open(spark, source)
    enrollment = (
        _aggregate_enrollment(data, horizon)
        .filter(F.col("membership") > 0)
        .withColumnRenamed("enroll_year", "year")
    )
    joined = enrollment.join(_aggregate_utilization(data), ["payer_type", "year"])
    return joined.select("payer_type", "year", "membership", "utilization")


def paid_per_member_month(
    spark: SparkSession, source: Source, horizon: date = REPORTING_HORIZON
) -> DataFrame:
    """Compute paid per member per month (PMPM) and claims per 1,000 members, by payer and month.

    A member with overlapping eligibility spans is counted once.
    """
    data = ClaimsData.open(spark, source)
    enrollment = (
        member_months(data.spans().dropna(), horizon)
        .groupBy("payer_type", F.col("date_id").alias("month"))
        .agg(F.countDistinct("member_id").alias("members"))
    )
    claims = (
        data.claims_with_totals(("payer_type", "service_from_date"), ("line_paid",))
        .dropna(subset=["payer_type", "service_from_date"])
        .select(
            "payer_type",
            F.trunc("service_from_date", "month").alias("month"),
            "claim_id",
            "line_paid",
        )
    )
    monthly_totals = (
        union_by_name([enrollment, claims])
        .groupBy("payer_type", "month")
        .agg(
            count_total("members").alias("members"),
            F.count("claim_id").alias("claims"),
            *sum_amounts("line_paid"),
        )
    )
    return monthly_totals.select(
        "payer_type",
        year_month("month").alias("year_month"),
        "members",
        "claims",
        "line_paid",
        safe_divide("line_paid", "members").alias("paid_per_member"),
        safe_divide(F.col("claims") * 1000, "members").alias("claims_per_1000"),
    )


def continuous_enrollment(
    spark: SparkSession,
    source: Source,
    max_gap_days: int = 0,
    horizon: date = REPORTING_HORIZON,
) -> DataFrame:
    """Return continuous coverage periods per member and payer, with the gap preceding each period.

    Overlapping, duplicate and adjacent spans are merged, with end dates capped at ``horizon``. Use
    ``max_gap_days`` to tolerate short coverage gaps, as quality measures often do.
    """
    start_col, end_col = ELIGIBILITY_DATES
    spans = ClaimsData.open(spark, source).spans().dropna(subset=["member_id", end_col])
    capped_spans = spans.withColumn(end_col, F.least(end_col, F.lit(horizon)))
    return merge_intervals(
        capped_spans,
        ["member_id", "payer_type"],
        start_col,
        end_col,
        max_gap_days,
        spans=F.lit(1),
    ).select(
        "member_id",
        "payer_type",
        "period",
        F.col(start_col).alias("first_day"),
        F.col(end_col).alias("last_day"),
        (F.datediff(end_col, start_col) + 1).alias("days"),
        "spans",
        "gap_days",
    )


def get_member_demographics(data: ClaimsData) -> DataFrame:
    """Return one birth date and gender per member, taking the minimum of each when records conflict."""
    members = data.typed("members", "member_id", "birth_date", "gender").dropna(
        subset="member_id"
    )
    return members.groupBy("member_id").agg(
        F.min("birth_date").alias("birth_date"),
        F.min(F.upper("gender")).alias("gender"),
    )


def spend_by_age_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims and payments by member gender and age band on the service date."""
    data = ClaimsData.open(spark, source)
    claims = data.claims_with_totals(("member_id", "service_from_date"), ("line_paid",))
    age_band_expr = age_band(age_in_years("birth_date", F.col("service_from_date")))
    enriched = salted_lookup(
        claims,
        get_member_demographics(data),
        "member_id",
        data.hot_keys("claims_header"),
    )
    totals = enriched.groupBy(age_band_expr.alias("age_band"), "gender").agg(
        *claim_volume_aggs(), *sum_amounts("line_paid")
    )
    return totals.withColumn("paid_per_claim", safe_divide("line_paid", "claims"))


def high_cost_members(
    spark: SparkSession, source: Source, percent: int = 1
) -> DataFrame:
    """Return the top ``percent`` of members by paid amount per year, with rank and cumulative share of payments."""
    member_totals = (
        ClaimsData.open(spark, source)
        .claims_with_totals(("member_id", "service_from_date"), ("line_paid",))
        .dropna(subset=["member_id", "service_from_date"])
        .groupBy(F.year("service_from_date").alias("service_year"), "member_id")
        .agg(F.count("*").alias("claims"), *sum_amounts("line_paid"))
    )
    order_cols = [F.desc("line_paid"), "member_id"]
    ranked = with_running_totals(
        member_totals,
        ["service_year"],
        order_cols,
        members=F.lit(1),
        paid=F.col("line_paid"),
    )
    return ranked.filter(
        (F.col("running_members") - 1) * 100 < F.col("total_members") * percent
    ).select(
        "service_year",
        "member_id",
        F.col("running_members").alias("rank"),
        "claims",
        "line_paid",
        safe_divide("running_paid", "total_paid").alias("cumulative_share"),
    )


def with_eligibility_gap(
    data: ClaimsData, claims: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``reason`` code for claims whose payer did not cover the member on the service date.

    ``reason`` is null for covered claims. With ``how="inner"``, only claims with a reason are returned.
    """
    join_keys = ["member_id", "payer_type", "service_from_date"]
    valid_claims = claims.dropna(subset=["member_id", "service_from_date"])
    coverage = compute_span_coverage(
        valid_claims,
        data.spans().dropna(subset="member_id"),
        *join_keys,
        *ELIGIBILITY_DATES,
    )
    reason = (
        F.when(~F.col("has_spans"), "UNKNOWN_MEMBER")
        .when(~F.col("covered"), "NOT_ELIGIBLE")
        .otherwise("OTHER_PAYER")
    )
    gaps = coverage.filter(~F.col("covered_in_scope")).select(
        *join_keys, reason.alias("reason")
    )
    return lookup_join(claims, gaps, join_keys, how, null_safe=True)


def claims_outside_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims whose payer did not cover the member on the service date, with their paid amounts."""
    data = ClaimsData.open(spark, source)
    uncovered = with_eligibility_gap(
        data, data.claims("member_id", "payer_type", "service_from_date"), "inner"
    )
    paid_amount = (
        F.coalesce("line_paid", F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("line_paid")
    )
    return uncovered.join(data.line_totals("line_paid"), "claim_id", "left").select(
        *uncovered.columns, paid_amount
    )


def member_drilldown(
    spark: SparkSession, source: Source, member_id: str | None = None
) -> DataFrame:
    """Return all enrollment, header, diagnosis and line records for one member.

    Defaults to the member with the most claim header rows.
    """
    data = ClaimsData.open(spark, source)
    if member_id is None:
        header_counts = (
            data.typed("claims_header", "member_id")
            .dropna()
            .groupBy("member_id")
            .count()
        )
        top_member = header_counts.orderBy(F.desc("count"), "member_id").first()
        member_id = top_member and top_member.member_id
    member_filter = F.col("member_id") == F.lit(member_id)

    def to_detail(col_name: str) -> Column:
        return blank_to_null(F.col(col_name)).alias("detail")

    headers = data.typed(
        "claims_header",
        "member_id",
        "claim_id",
        to_detail("service_from_date"),
        "run_id",
    ).filter(member_filter)
    claim_ids = headers.select("claim_id").distinct()

    def get_claim_records(
        table: str, sequence_col: str, detail_col: str, *extra_cols: str
    ) -> DataFrame:
        sequence_number = blank_to_null(F.col(sequence_col)).alias("sequence_number")
        records = data.typed(
            table,
            "claim_id",
            sequence_number,
            to_detail(detail_col),
            *extra_cols,
            "run_id",
        )
        return salted_lookup(
            records, claim_ids, "claim_id", data.hot_keys(table), "left_semi"
        )

    records_by_type = {
        "member": data.typed(
            "members", "member_id", to_detail("eligibility_start_date"), "run_id"
        ).filter(member_filter),
        "header": headers,
        "diagnosis": get_claim_records(
            "claims_diagnosis", "diagnosis_seq", "diagnosis_code"
        ),
        "line": get_claim_records(
            "claims_lines", "service_line_number", "procedure_code", "line_charge"
        ),
    }
    return union_with_label(records_by_type, "record_type").select(
        F.lit(member_id).cast("string").alias("member_id"),
        "record_type",
        "claim_id",
        "sequence_number",
        "detail",
        "line_charge",
        "run_id",
    )
