"""Payment reports: payment lag, unpaid claim reserves, duplicate payments, adjudication and denial recovery."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.dates import REPORTING_HORIZON, month_index, year_month
from claimloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    money_total,
    sum_amounts,
    safe_divide,
)
from claimloom.functions.rules import is_billed, known_payer
from claimloom.operators.joins import lookup_join
from claimloom.operators.latest import get_latest_records
from claimloom.operators.ordered import with_running_totals
from claimloom.session import checkpoint
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Source


def payment_lag_triangle(spark: SparkSession, source: Source) -> DataFrame:
    """Compute incremental payments, cumulative payments and completion by service month and payment lag."""
    data = ClaimsData.open(spark, source)
    lag_months = month_index("paid_date") - month_index("service_from_date")
    paid_by_lag = (
        data.claim_lines(
            ("line_paid", "paid_date"),
            ("service_from_date",),
            where=F.isnotnull("paid_date"),
        )
        .dropna(subset="service_from_date")
        .groupBy(
            F.trunc("service_from_date", "month").alias("month"),
            lag_months.alias("lag_months"),
        )
        .agg(F.count("*").alias("line_count"), *sum_amounts("line_paid"))
    )
    month_window = Window.partitionBy("month")
    cumulative_paid = (
        F.sum("line_paid")
        .over(month_window.orderBy("lag_months"))
        .cast(MONEY_TOTAL_TYPE)
    )
    return paid_by_lag.select(
        year_month("month").alias("service_month"),
        "lag_months",
        "line_count",
        "line_paid",
        cumulative_paid.alias("cumulative_paid"),
        safe_divide(cumulative_paid, F.sum("line_paid").over(month_window)).alias(
            "completion"
        ),
    )


def _build_development_triangle(data: ClaimsData, valuation: date) -> DataFrame:
    """Compute cumulative payments by payer, service month and development ``age``, up to the valuation date.

    ``before`` holds the cumulative amount one development month earlier.
    """
    payment_date = F.coalesce("paid_date", F.col("ingestion_timestamp").cast("date"))
    line_cols = ("line_paid", "paid_date", "ingestion_timestamp")
    payments = data.claim_lines(
        line_cols, ("payer_type", "service_from_date"), where=payment_date <= valuation
    )
    lag_months = F.greatest(
        month_index(payment_date) - month_index("service_from_date"), F.lit(0)
    )
    service_month = F.trunc("service_from_date", "month")
    paid_by_lag = (
        payments.filter(F.col("service_from_date") <= valuation)
        .groupBy(
            known_payer().alias("payer_type"),
            service_month.alias("month"),
            lag_months.alias("lag"),
        )
        .agg(*sum_amounts("line_paid"))
        .withColumn(
            "months_developed", month_index(F.lit(valuation)) - month_index("month")
        )
    )
    return (
        paid_by_lag.withColumn("age", F.explode(F.sequence("lag", "months_developed")))
        .groupBy("payer_type", "month", "months_developed", "age")
        .agg(
            money_total("line_paid").alias("paid_to_date"),
            money_total(F.when(F.col("lag") < F.col("age"), F.col("line_paid"))).alias(
                "before"
            ),
        )
    )


def unpaid_claim_reserves(
    spark: SparkSession, source: Source, valuation: date = REPORTING_HORIZON
) -> DataFrame:
    """Estimate chain-ladder reserves by payer and service month as of a month-end valuation date.

    Each age-to-age factor is estimated from the service months that have reached that age. Less mature months
    are projected using the product of the factors for all later observed ages. A missing or unparseable paid date
    falls back to the ingestion date, and payments dated before the service month get a lag of zero. Unknown payers
    are grouped together.
    """
    triangle = checkpoint(
        _build_development_triangle(ClaimsData.open(spark, source), valuation)
    )
    current_paid = F.sum("paid_to_date")
    prior_paid = F.sum("before")
    age_to_age_factors = triangle.groupBy("payer_type", "age").agg(
        F.when(
            (current_paid > 0) & (prior_paid > 0), safe_divide(current_paid, prior_paid)
        ).alias("factor")
    )
    later_ages_window = (
        Window.partitionBy("payer_type")
        .orderBy("age")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    cumulative_factors = age_to_age_factors.withColumn(
        "growth", F.coalesce(F.product("factor").over(later_ages_window), F.lit(1.0))
    )
    latest_diagonal = triangle.filter(F.col("age") == F.col("months_developed"))
    return lookup_join(
        latest_diagonal, cumulative_factors, ["payer_type", "age"], null_safe=True
    ).select(
        "payer_type",
        year_month("month").alias("service_month"),
        "months_developed",
        "paid_to_date",
        (1 / F.col("growth")).alias("completion"),
        (F.col("paid_to_date") * (F.col("growth") - 1)).alias("reserve"),
    )


def duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find services paid on multiple claims with the same member, provider, service date and procedure.

    Returns one row per duplicate claim and procedure, referencing the lowest claim ID in its group. Grouping by
    service avoids a pairwise self-join, so a widely shared placeholder ID does not cause a row explosion.
    """
    data = ClaimsData.open(spark, source)
    visit_keys = ("member_id", "rendering_npi", "service_from_date")
    service_keys = [*visit_keys, "procedure_code"]
    paid_procedures = (
        data.line_totals("line_paid", by=("procedure_code",))
        .filter(F.col("line_paid") > 0)
        .drop("line_count")
    )
    services = checkpoint(
        paid_procedures.dropna().join(data.claims(*visit_keys).dropna(), "claim_id")
    )
    duplicate_groups = (
        services.groupBy(*service_keys)
        .agg(F.min("claim_id").alias("first_claim_id"), F.count("*").alias("claims"))
        .filter(F.col("claims") > 1)
    )
    duplicates = lookup_join(services, duplicate_groups, service_keys, "inner").filter(
        F.col("claim_id") != F.col("first_claim_id")
    )
    return duplicates.select(
        "claim_id", *service_keys, "first_claim_id", "claims", "line_paid"
    )


def claim_adjudication(
    spark: SparkSession,
    source: Source,
    deductible: Decimal = Decimal(500),
    coinsurance: Decimal = Decimal("0.20"),
    out_of_pocket_limit: Decimal = Decimal(3000),
) -> DataFrame:
    """Split each claim's allowed amount between member and plan by deductible, coinsurance and out-of-pocket limit.

    Claims accumulate per member and payer in service date order, and accumulators reset each year. Cost sharing
    depends only on the running allowed total, so a reversal refunds the member's share. Eligibility is not checked.
    """
    claims = ClaimsData.open(spark, source).claims_with_totals(
        ("member_id", "payer_type", "service_from_date"),
        ("line_allowed", "line_paid"),
        "inner",
    )
    valid_claims = claims.dropna(subset=["member_id", "service_from_date"]).withColumn(
        "year", F.year("service_from_date")
    )
    partition_cols = ["member_id", "payer_type", "year"]
    order_cols = ["service_from_date", "claim_id"]
    allowed = F.col("line_allowed")
    allowed_to_date = F.col("running_allowed").cast(MONEY_TOTAL_TYPE)

    def compute_member_share(total: Column) -> Column:
        share = F.least(total, F.lit(deductible)) + F.round(
            F.greatest(total - deductible, F.lit(0)) * coinsurance, 2
        )
        return F.least(F.greatest(share, F.lit(0)), F.lit(out_of_pocket_limit))

    cost_share = compute_member_share(allowed_to_date) - compute_member_share(
        allowed_to_date - allowed
    )
    amounts = {
        "allowed_amount": allowed,
        "allowed_to_date": allowed_to_date,
        "member_share_to_date": compute_member_share(allowed_to_date),
        "member_cost_share": cost_share,
        "plan_paid": allowed - cost_share,
        "actual_paid": F.col("line_paid"),
    }
    return with_running_totals(
        valid_claims, partition_cols, order_cols, allowed=allowed
    ).select(
        "claim_id",
        "member_id",
        "payer_type",
        F.col("year").alias("benefit_year"),
        *(
            amount.cast(MONEY_TOTAL_TYPE).alias(name)
            for name, amount in amounts.items()
        ),
    )


def denial_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute denial overturn rates, days to overturn and recovered amounts by payer and denial month.

    Service lines are deduplicated to one version per load, keeping the highest-paid row. A line is denied at its
    first zero-paid version and overturned if its latest version has a positive payment. Versions are aggregated
    rather than compared pairwise, so this scales to any number of resubmissions.
    """
    data = ClaimsData.open(spark, source)
    line_keys = ["claim_id", "service_line_number"]
    line_cols = (
        "service_line_number",
        "line_charge",
        "line_paid",
        "ingestion_timestamp",
    )
    billed_lines = data.lines(
        *line_cols, where=is_billed() & F.isnotnull("service_line_number")
    )
    versions = checkpoint(
        get_latest_records(
            billed_lines,
            [*line_keys, "ingestion_timestamp"],
            ["line_paid", "line_charge"],
        )
    )
    line_summaries = versions.groupBy(*line_keys).agg(
        F.expr("min(ingestion_timestamp) FILTER (WHERE line_paid = 0) AS denied_at"),
        F.expr(
            "min_by(line_charge, ingestion_timestamp) FILTER (WHERE line_paid = 0) AS denied_charge"
        ),
        F.expr("max_by(line_paid, ingestion_timestamp) AS last_paid"),
    )
    denials = line_summaries.dropna(subset="denied_at")
    versions_by_denial = lookup_join(versions, denials, line_keys, "inner").groupBy(
        *denials.columns
    )
    outcomes = versions_by_denial.agg(
        F.expr(
            "min(ingestion_timestamp) FILTER (WHERE line_paid > 0 AND ingestion_timestamp > denied_at) AS paid_at"
        )
    )
    is_overturned = F.col("last_paid") > 0
    denial_month = year_month(F.col("denied_at").cast("date")).alias("denial_month")
    return (
        lookup_join(outcomes, data.claims("payer_type"), "claim_id", "inner")
        .groupBy("payer_type", denial_month)
        .agg(
            F.count("*").alias("denied_lines"),
            *sum_amounts("denied_charge"),
            F.count_if(is_overturned).alias("overturned_lines"),
            money_total(F.when(is_overturned, F.col("last_paid"))).alias(
                "recovered_paid"
            ),
            F.avg(is_overturned.cast("int")).alias("overturn_rate"),
            F.avg(F.when(is_overturned, F.datediff("paid_at", "denied_at"))).alias(
                "mean_days_to_overturn"
            ),
        )
    )
