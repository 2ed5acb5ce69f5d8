"""Fact tables and the diagnosis bridge. A value with no match in its dimension gets a null foreign key.

``hot`` holds the hot keys of a fact's source table, so that its joins can salt them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import REPORTING_HORIZON, count_covered_months, date_key
from claimloom.functions.keys import surrogate_key
from claimloom.functions.rules import is_rx_claim, payer_key
from claimloom.operators.cleaning import impute_zeros, get_measure_columns
from claimloom.operators.joins import (
    Join,
    checkpoint_for_lookup,
    lookup_join,
    salted_lookup,
)
from claimloom.operators.partitioning import HotKeys
from claimloom.sources.schemas import ELIGIBILITY_DATES

# Keep business keys on the claim fact so that downstream tables need not deduplicate the headers again.
CLAIM_BUSINESS_KEYS = (
    "payer_type",
    "member_id",
    "rendering_npi",
    "place_of_service_code",
)
CLAIM_COLUMNS = (
    *CLAIM_BUSINESS_KEYS,
    "service_from_date",
    "service_to_date",
    "claim_type",
)

# Maps payer name to payer ID.
Payers = Mapping[str, int]


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    column: str,
    *attributes: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join a dimension, adding ``attributes`` and ``<column>_listed`` (the join key, or null if unmatched)."""
    lookup_df = dimension.select(
        column, F.col(column).alias(f"{column}_listed"), *attributes
    )
    return salted_lookup(df, lookup_df, column, hot or {})


def _surrogate_key_if_matched(column: str) -> Column:
    """Derive the surrogate key of matched rows after the join, so that shuffles move short codes instead of hashes."""
    return F.when(F.isnotnull(f"{column}_listed"), surrogate_key(column))


def find_unmatched_values(
    df: DataFrame, dimension: DataFrame, column: str
) -> DataFrame:
    """Return the distinct values missing from the dimension. They can often be broadcast when the dimension cannot."""
    distinct_values = df.select(column).dropna().distinct()
    return checkpoint_for_lookup(
        distinct_values.join(dimension.select(column), column, "left_anti")
    )[0]


def _nullify_unmatched(
    df: DataFrame, unmatched_df: DataFrame, column: str, hot: HotKeys
) -> DataFrame:
    """Add ``<column>_listed``, a copy of ``column`` that is null for values in ``unmatched_df``."""
    flagged_df = salted_lookup(
        df, unmatched_df.withColumn("_unlisted", F.lit(True)), column, hot
    )
    return flagged_df.withColumn(
        f"{column}_listed", F.when(F.isnull("_unlisted"), F.col(column))
    ).drop("_unlisted")


def build_claim_fact(
    claims: DataFrame,
    unmatched_members: DataFrame,
    unmatched_providers: DataFrame,
    places: DataFrame,
    payers: Payers,
    hot: HotKeys,
) -> DataFrame:
    """Build one row per claim, with ``header_rows`` and foreign keys to payer, member, provider, place and date."""
    df = join_dimension(claims, places, "place_of_service_code")
    df = _nullify_unmatched(df, unmatched_providers, "rendering_npi", hot)
    df = _nullify_unmatched(df, unmatched_members, "member_id", hot)
    return df.select(
        "claim_id",
        surrogate_key("claim_id").alias("claim_fact_header_key"),
        payer_key(payers=payers).alias("payer_key"),
        _surrogate_key_if_matched("member_id").alias("member_key"),
        _surrogate_key_if_matched("rendering_npi").alias("provider_key"),
        _surrogate_key_if_matched("place_of_service_code").alias(
            "place_of_service_key"
        ),
        date_key("service_from_date").alias("date_key"),
        "service_from_date",
        "service_to_date",
        is_rx_claim().alias("is_rx_claim"),
        "claim_type",
        *CLAIM_BUSINESS_KEYS,
        "header_rows",
    )


def build_line_fact(
    lines: DataFrame,
    claims: DataFrame,
    procedures: DataFrame,
    revenue_codes: DataFrame,
    join: Join,
) -> DataFrame:
    """Build one row per claim line, with its keys and all available measures. Null measures are set to 0 and flagged.

    Orphan lines are kept with a null claim key. ``bronze_run_id`` identifies the run that ingested the line.
    """
    matched_id = F.col("claim_id").alias("claim_id_listed")
    service_date_key = date_key("service_from_date").alias("date_key")
    df = join(
        lines,
        claims.select("claim_id", matched_id, service_date_key),
        "claim_id",
        how="left",
    )
    df = lookup_join(
        df, procedures.select("procedure_code", "procedure_code_key"), "procedure_code"
    )
    df = lookup_join(
        df, revenue_codes.select("revenue_code", "revenue_code_key"), "revenue_code"
    )
    keyed_df = df.select(
        surrogate_key("claim_id", "service_line_number").alias("claim_fact_line_key"),
        _surrogate_key_if_matched("claim_id").alias("claim_fact_header_key"),
        "date_key",
        "claim_id",
        "service_line_number",
        "procedure_code_key",
        "revenue_code_key",
        *get_measure_columns(lines),
        F.col("run_id").alias("bronze_run_id"),
    )
    return impute_zeros(keyed_df)


def build_diagnosis_bridge(
    diagnoses: DataFrame, claims: DataFrame, diagnosis_codes: DataFrame, hot: HotKeys
) -> DataFrame:
    """Build one row per claim diagnosis with a known code. Amounts are omitted so that it is not misread as spend."""
    matched_df = lookup_join(
        diagnoses,
        diagnosis_codes.select("diagnosis_code"),
        "diagnosis_code",
        "left_semi",
    )
    return salted_lookup(
        matched_df,
        claims.select("claim_id", "service_from_date"),
        "claim_id",
        hot,
        "inner",
    ).select(
        surrogate_key("claim_id").alias("claim_fact_header_key"),
        date_key("service_from_date").alias("date_key"),
        surrogate_key("diagnosis_code").alias("diagnosis_code_key"),
        "diagnosis_seq",
    )


def member_months(spans: DataFrame, horizon: date = REPORTING_HORIZON) -> DataFrame:
    """Explode each eligibility span into one row per covered month, with the month's first day in ``date_id``.

    Months after the horizon are never generated, so an open-ended span costs no more than any other.
    """
    counted_df = spans.withColumn(
        "_months", count_covered_months(*ELIGIBILITY_DATES, horizon)
    ).filter(F.col("_months") > 0)
    exploded_df = counted_df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_months") - 1))
    )
    month_start = F.add_months(F.trunc("eligibility_start_date", "month"), "_offset")
    return exploded_df.withColumn("date_id", month_start).drop("_months", "_offset")


def _member_and_payer_keys(payers: Payers) -> list[Column]:
    payer_ids = F.create_map(
        *(F.lit(value) for entry in payers.items() for value in entry)
    ).cast("map<string, bigint>")
    return [
        surrogate_key("member_id").alias("member_key"),
        payer_key(payers=payers).alias("payer_key"),
        payer_ids[F.col("payer_type")].alias("payer_id"),
    ]


def _select_membership_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "member_key",
        "payer_key",
        "payer_id",
        "date_id AS year_month_date",
        "1 AS member_count",
    )


def build_membership_fact(
    spans: DataFrame, payers: Payers, horizon: date = REPORTING_HORIZON
) -> DataFrame:
    """Build one row per covered month of each span with a non-null member ID.

    The member dimension is built from these same spans, so every member is in it and no join is needed.
    """
    keyed_df = spans.dropna(subset="member_id").select(
        *_member_and_payer_keys(payers), *ELIGIBILITY_DATES
    )
    return _select_membership_columns(member_months(keyed_df, horizon))


def build_membership_fact_from_months(
    months: DataFrame, members: DataFrame, payers: Payers
) -> DataFrame:
    """Build one row per source member-month whose member is in the dimension. Duplicates are kept."""
    matched_df = lookup_join(
        months, members.select("member_id"), "member_id", "left_semi"
    )
    return _select_membership_columns(
        matched_df.select(*_member_and_payer_keys(payers), "date_id")
    )
