"""Spend reports by payer, place of service, procedure and time period.

Lines are pre-aggregated per claim before joining to claims, so duplicate headers do not inflate amounts and
a claim with many lines contributes a single row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import REPORTING_HORIZON, month_index, year_month
from claimloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    claim_volume_aggs,
    count_total,
    money_total,
    sum_amounts,
    safe_divide,
)
from claimloom.functions.parsing import MONEY_TYPE
from claimloom.functions.rules import (
    allowed_factor,
    is_billed,
    is_denied,
    is_priced,
    place_of_service_bucket,
)
from claimloom.functions.text import first_number
from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import flag_matches, lookup_join, with_group_totals
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import LINE_AMOUNTS, LINE_MEASURES
from claimloom.sources.warehouse import Source


def executive_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute overall KPIs: claim and member counts, charged, allowed and paid amounts, and claims per member."""
    claims = ClaimsData.open(spark, source).claims_with_totals(
        ("member_id",), LINE_AMOUNTS
    )
    totals = claims.agg(*claim_volume_aggs(), *sum_amounts(*LINE_AMOUNTS)).toDF(
        "total_claims", "total_members", "total_charges", "total_allowed", "total_paid"
    )
    return totals.withColumn(
        "claims_per_member", safe_divide("total_claims", "total_members")
    )


def payer_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each payer's share of claims and payments, and its paid-to-charge ratio."""
    claims = ClaimsData.open(spark, source).claims_with_totals(
        ("payer_type", "member_id"), LINE_AMOUNTS
    )
    payer_totals = claims.groupBy("payer_type").agg(
        *claim_volume_aggs(), *sum_amounts(*LINE_AMOUNTS)
    )
    return with_group_totals(
        payer_totals, (), all_claims=F.sum("claims"), all_paid=F.sum("line_paid")
    ).select(
        *payer_totals.columns,
        safe_divide("claims", "all_claims").alias("claim_share"),
        safe_divide("line_paid", "all_paid").alias("paid_share"),
        safe_divide("line_paid", "line_charge").alias("paid_to_charge"),
    )


def place_of_service_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims, members and cost per claim by place of service and claim type.

    Codes missing from the reference table are grouped under a null code.
    """
    data = ClaimsData.open(spark, source)
    place_col = "place_of_service_code"
    claims = data.claims_with_totals(
        (place_col, "claim_type", "member_id"), LINE_AMOUNTS
    )
    grouped = flag_matches(
        claims, data.listing(place_col), place_col, "listed"
    ).groupBy(
        F.when(F.col("listed"), F.col(place_col)).alias(place_col),
        F.upper("claim_type").alias("claim_type"),
    )
    totals = grouped.agg(*claim_volume_aggs(), *sum_amounts(*LINE_AMOUNTS))
    return lookup_join(
        totals, data.listing(place_col, "place_of_service_name"), place_col
    ).select(
        place_col,
        "claim_type",
        "place_of_service_name",
        "claims",
        "members",
        *LINE_AMOUNTS,
        safe_divide("line_paid", "claims").alias("paid_per_claim"),
    )


def place_of_service_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Count claims by place-of-service value, with its reporting bucket and the first number extracted from it."""
    place_col = "place_of_service_code"
    counts = (
        ClaimsData.open(spark, source)
        .claims(place_col)
        .groupBy(place_col)
        .agg(F.count("*").alias("claims"))
    )
    extracted_number = first_number(F.col(place_col)).alias("first_number")
    bucketed = counts.select(
        place_col, place_of_service_bucket().alias("bucket"), extracted_number, "claims"
    )
    return with_group_totals(bucketed, ["bucket"], bucket_claims=F.sum("claims"))


def claims_by_procedure(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lines, claims, members, units and amounts by procedure code, and flag codes in the reference table."""
    data = ClaimsData.open(spark, source)
    line_totals = data.line_totals(*LINE_MEASURES, by=("procedure_code",))
    procedure_totals = (
        line_totals.join(data.claims("member_id"), "claim_id")
        .groupBy("procedure_code")
        .agg(
            count_total("line_count").alias("line_count"),
            *claim_volume_aggs(),
            count_total("units").alias("units"),
            *sum_amounts(*LINE_AMOUNTS),
        )
    )
    flagged = flag_matches(
        procedure_totals, data.listing("procedure_code"), "procedure_code", "listed"
    )
    return flagged.select("procedure_code", "listed", *procedure_totals.columns[1:])


def spend_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Cube spend by service year, payer and claim type, with an exact distinct member count for each subtotal.

    ``level`` is the grouping ID bitmask of rolled-up dimensions: 4 for year, 2 for payer and 1 for claim type.
    The cube expands its input eightfold, so amounts are pre-aggregated at the finest grain, and members are
    deduplicated at that grain and cubed separately.
    """
    data = ClaimsData.open(spark, source)
    dimensions = ("service_year", "payer_type", "claim_type")
    claims = data.claims(
        "service_from_date", "payer_type", "claim_type", "member_id"
    ).withColumns(
        {
            "service_year": F.year("service_from_date"),
            "claim_type": F.upper("claim_type"),
        }
    )
    grouping_level = F.grouping_id().cast("int").alias("level")
    amount_aggs = sum_amounts(*LINE_AMOUNTS)
    spend_cube = (
        claims.join(data.line_totals(*LINE_AMOUNTS), "claim_id", "left")
        .groupBy(*dimensions)
        .agg(F.count("*").alias("claims"), *amount_aggs)
        .cube(*dimensions)
        .agg(grouping_level, F.sum("claims").alias("claims"), *amount_aggs)
    )
    member_cube = (
        claims.select(*dimensions, "member_id")
        .distinct()
        .cube(*dimensions)
        .agg(grouping_level, F.countDistinct("member_id").alias("members"))
    )
    count_aggs = (count_total(name).alias(name) for name in ("claims", "members"))
    return (
        union_by_name([spend_cube, member_cube])
        .groupBy("level", *dimensions)
        .agg(*count_aggs, *amount_aggs)
    )


def payer_spend_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly payments by payer, with prior-month, prior-year and YTD amounts and year-over-year growth."""
    claims = ClaimsData.open(spark, source).claims_with_totals(
        ("payer_type", "service_from_date"), ("line_paid",)
    )
    monthly_totals = (
        claims.dropna(subset="service_from_date")
        .groupBy("payer_type", F.trunc("service_from_date", "month").alias("month"))
        .agg(*sum_amounts("line_paid"))
    )
    month_window = Window.partitionBy("payer_type").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("payer_type", F.year("month")).orderBy("month")

    def get_prior_paid(lag_months: int) -> Column:
        return F.max("line_paid").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    trend = monthly_totals.select(
        "payer_type",
        year_month("month").alias("year_month"),
        "line_paid",
        get_prior_paid(1).alias("prior_month_paid"),
        get_prior_paid(12).alias("prior_year_paid"),
        F.sum("line_paid")
        .over(ytd_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("year_to_date_paid"),
    )
    return trend.withColumn(
        "yearly_growth",
        safe_divide(F.col("line_paid") - F.col("prior_year_paid"), "prior_year_paid"),
    )


def spend_change_drivers(
    spark: SparkSession, source: Source, year: int = REPORTING_HORIZON.year
) -> DataFrame:
    """Decompose each payer's year-over-year change in payments using price-volume-mix analysis.

    For procedures present in both years, volume is the change in units at the prior-year average price, mix is the
    shift between procedures at prior-year prices, and price is the residual. New and dropped procedures are reported
    separately, and the five effects sum to the total change. Only lines with positive charges and units are included.
    """
    data = ClaimsData.open(spark, source)
    service_year = F.year("service_from_date")
    line_cols = ("procedure_code", "units", "line_charge", "line_paid")
    period_filters = {
        "prior": service_year == year - 1,
        "current": service_year == year,
    }
    procedure_totals = (
        data.claim_lines(
            line_cols, ("payer_type", "service_from_date"), where=is_priced()
        )
        .filter(period_filters["prior"] | period_filters["current"])
        .groupBy("payer_type", "procedure_code")
        .agg(
            *(
                count_total(F.when(period_filters[name], F.col("units"))).alias(
                    f"{name}_units"
                )
                for name in period_filters
            ),
            *(
                money_total(F.when(period_filters[name], F.col("line_paid"))).alias(
                    f"{name}_paid"
                )
                for name in period_filters
            ),
        )
    )
    is_new = F.col("prior_units") == 0
    is_dropped = F.col("current_units") == 0

    def sum_continuing(value: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(~is_new & ~is_dropped, value)).cast("double"), F.lit(0.0)
        )

    baseline_paid = sum_continuing(F.col("prior_paid"))
    volume_ratio = safe_divide(
        sum_continuing(F.col("current_units")), sum_continuing(F.col("prior_units"))
    )
    paid_at_prior_avg = baseline_paid * F.coalesce(volume_ratio, F.lit(1.0))
    paid_at_prior_prices = sum_continuing(
        F.col("prior_paid") * safe_divide("current_units", "prior_units")
    )
    return procedure_totals.groupBy("payer_type").agg(
        *sum_amounts("prior_paid", "current_paid"),
        (paid_at_prior_avg - baseline_paid).alias("volume_effect"),
        (paid_at_prior_prices - paid_at_prior_avg).alias("mix_effect"),
        (sum_continuing(F.col("current_paid")) - paid_at_prior_prices).alias(
            "price_effect"
        ),
        money_total(F.when(is_new, F.col("current_paid"))).alias(
            "new_procedure_effect"
        ),
        money_total(F.when(is_dropped, -F.col("prior_paid"))).alias(
            "dropped_procedure_effect"
        ),
    )


def denial_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute denial rates and denied charges by payer and procedure. A denial is a billed line with zero paid."""
    data = ClaimsData.open(spark, source)
    denial_condition = is_denied()
    billed_lines = data.claim_lines(
        ("procedure_code", "line_charge", "line_paid"),
        ("payer_type",),
        where=is_billed(),
    )
    totals = billed_lines.groupBy("payer_type", "procedure_code").agg(
        F.count("*").alias("billed_lines"),
        F.count_if(denial_condition).alias("denied_lines"),
        F.countDistinct(F.when(denial_condition, F.col("claim_id"))).alias(
            "denied_claims"
        ),
        money_total("line_charge").alias("billed_charge"),
        money_total(F.when(denial_condition, F.col("line_charge"))).alias(
            "denied_charge"
        ),
    )
    rates = totals.withColumn(
        "denial_rate", safe_divide("denied_lines", "billed_lines")
    )
    overall_rate = safe_divide(F.sum("denied_lines"), F.sum("billed_lines"))
    return with_group_totals(rates, ["payer_type"], payer_denial_rate=overall_rate)


def payer_allowed_reprice(spark: SparkSession, source: Source) -> DataFrame:
    """Reprice each claim line at its payer's standard rate and compare the result with the actual allowed amount."""
    data = ClaimsData.open(spark, source)
    lines = data.claim_lines(
        ("service_line_number", "line_charge", "line_allowed"), ("payer_type",)
    )
    lines_with_factor = lines.select(
        "claim_id",
        "service_line_number",
        "payer_type",
        allowed_factor().alias("factor"),
        "line_charge",
        "line_allowed",
    )
    repriced = lines_with_factor.withColumn(
        "repriced_allowed", (F.col("line_charge") * F.col("factor")).cast(MONEY_TYPE)
    )
    return repriced.withColumn(
        "allowed_difference", F.col("line_allowed") - F.col("repriced_allowed")
    )
