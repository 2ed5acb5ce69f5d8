"""The payer-month mart and the two denormalized tables that reporting tools read."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import date_key, year_month
from claimloom.functions.measures import MONEY_TOTAL_TYPE, count_total, money_total
from claimloom.functions.rules import PAYERS, is_rx_claim, known_payer, payer_key
from claimloom.model.facts import join_dimension
from claimloom.operators.columns import with_upper_case_names
from claimloom.operators.joins import Join
from claimloom.operators.partitioning import HotKeys

MART_KEYS = ("payer_key", "year_month")
MART_COLUMNS = (
    *MART_KEYS,
    "claims_cnt",
    "billed_amount",
    "line_allowed",
    "paid_amount",
    "unpaid_amount",
    "units",
)

MEMBER_COLUMNS = ("member_id", "member_gender", "member_age")
PROVIDER_COLUMNS = ("rendering_npi", "billing_npi", "taxonomies", "provider_specialty")
PLACE_COLUMNS = (
    "place_of_service_code",
    "place_of_service_name",
    "place_of_service_description",
)
VIEW_MEASURES = ("line_allowed", "line_charge", "units", "line_paid")


def build_payer_month_mart(
    claim_totals: DataFrame, payers: Collection[str] = PAYERS.values()
) -> DataFrame:
    """Aggregate per-claim line totals into claim counts, amounts and units by payer and service month.

    At claim grain, the claim count is a plain sum instead of a distinct count over lines. Input rows may
    have a ``claims_cnt`` other than 1, such as -1 with negated totals to retract a claim.
    """
    claim_count = (
        F.col("claims_cnt") if "claims_cnt" in claim_totals.columns else F.lit(1)
    )
    month = F.trunc("service_from_date", "month").alias("month")
    totals = claim_totals.groupBy(
        known_payer(payers=payers).alias("payer_type"), month
    ).agg(
        count_total(claim_count).alias("claims_cnt"),
        money_total("line_charge").alias("billed_amount"),
        money_total("line_allowed").alias("line_allowed"),
        money_total("line_paid").alias("paid_amount"),
        count_total("units").alias("units"),
    )
    unpaid_amount = (F.col("billed_amount") - F.col("paid_amount")).cast(
        MONEY_TOTAL_TYPE
    )
    derived_columns = {
        "payer_key": payer_key(payers=payers),
        "year_month": year_month("month"),
        "unpaid_amount": unpaid_amount,
    }
    return totals.withColumns(derived_columns).select(*MART_COLUMNS)


def enrich_claims(
    claims: DataFrame, members: DataFrame, providers: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add member and provider attributes to claims; unmatched IDs become null."""
    member_attributes = members.select(
        "member_id",
        F.col("gender").alias("member_gender"),
        F.col("age").cast("int").alias("member_age"),
    )
    # Provider attributes are wider, so join them after the shuffle by member.
    df = _replace_with_matched_values(
        join_dimension(claims, member_attributes, *MEMBER_COLUMNS, hot=hot), "member_id"
    )
    return _replace_with_matched_values(
        join_dimension(df, providers, *PROVIDER_COLUMNS, hot=hot), "rendering_npi"
    )


def _replace_with_matched_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.drop(*columns).withColumnsRenamed(
        {f"{column}_listed": column for column in columns}
    )


def _with_place_of_service(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add place-of-service attributes. They can be long, so join them after the shuffles by claim and member."""
    return _replace_with_matched_values(
        join_dimension(df, places, *PLACE_COLUMNS), "place_of_service_code"
    )


def build_claim_header_view(
    enriched_totals: DataFrame, places: DataFrame, payers: Collection[str]
) -> DataFrame:
    """Build one row per claim that has lines. Diagnoses are not joined, to avoid double-counting line amounts."""
    return with_upper_case_names(
        _with_place_of_service(enriched_totals, places).select(
            "claim_id",
            date_key("service_from_date").alias("date_key"),
            F.col("service_from_date").alias("claim_date"),
            "claim_type",
            *MEMBER_COLUMNS,
            known_payer(payers=payers).alias("payer_type"),
            *PROVIDER_COLUMNS,
            *PLACE_COLUMNS,
            *VIEW_MEASURES,
        )
    )


def build_claim_line_view(
    lines: DataFrame,
    enriched_claims: DataFrame,
    procedures: DataFrame,
    revenue_codes: DataFrame,
    places: DataFrame,
    join: Join,
) -> DataFrame:
    """Build one row per line with a matching claim, including the claim's attributes; unmatched codes become null."""
    claims = enriched_claims.select(
        "claim_id",
        "service_from_date",
        "claim_type",
        *MEMBER_COLUMNS,
        *PROVIDER_COLUMNS,
        "place_of_service_code",
    )
    df = join_dimension(
        join_dimension(lines, procedures, "procedure_code"),
        revenue_codes,
        "revenue_code",
    )
    df = join(
        _replace_with_matched_values(df, "procedure_code", "revenue_code"),
        claims,
        "claim_id",
        how="inner",
    )
    return with_upper_case_names(
        _with_place_of_service(df, places).select(
            "claim_id",
            is_rx_claim().alias("is_rx_claim"),
            date_key("service_from_date").alias("claim_date"),
            "claim_type",
            "service_line_number",
            *MEMBER_COLUMNS,
            *PROVIDER_COLUMNS,
            "procedure_code",
            "revenue_code",
            *PLACE_COLUMNS,
            *(F.coalesce(name, F.lit(0)).alias(name) for name in VIEW_MEASURES),
        )
    )
