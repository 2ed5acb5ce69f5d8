"""Table names and schemas shared across jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Ingestion metadata: the run that loaded a row, its ingestion time (UTC) and its source file.
LOAD_COLUMNS = ("run_id", "ingestion_timestamp", "source_file")

# A header's raw, untrimmed claim id.
DELIVERED_CLAIM_ID = "delivered_claim_id"

# Columns that identify a load or a record version, so cleaning must leave them unchanged.
PASSTHROUGH_COLUMNS = (*LOAD_COLUMNS, "bronze_run_id", DELIVERED_CLAIM_ID)

LINE_AMOUNTS = ("line_charge", "line_allowed", "line_paid")
LINE_MEASURES = (*LINE_AMOUNTS, "units")
ELIGIBILITY_DATES = ("eligibility_start_date", "eligibility_end_date")

# The columns of each claim, member and provider source file.
SOURCE_COLUMNS = {
    "members": (
        "member_id",
        "gender",
        "birth_date",
        "state",
        "zip3",
        "payer_type",
        *ELIGIBILITY_DATES,
        "enroll_year",
    ),
    "providers": (
        "rendering_npi",
        "billing_npi",
        "provider_name",
        "provider_specialty",
        "taxonomies",
    ),
    "claims_header": (
        "claim_id",
        "member_id",
        "claim_type",
        "payer_type",
        "service_from_date",
        "service_to_date",
        "place_of_service_code",
        "billing_npi",
        "rendering_npi",
        "provider_specialty",
        "taxonomies_id",
        "year",
    ),
    "claims_diagnosis": ("claim_id", "diagnosis_seq", "diagnosis_code"),
    "claims_lines": (
        "claim_id",
        "service_line_number",
        "procedure_code",
        "units",
        "revenue_code",
        *LINE_AMOUNTS,
        "paid_date",
    ),
}


class ReferenceTable(NamedTuple):
    """A lookup table of a claim column's valid values and their descriptive attributes."""

    table: str
    id_column: str
    attributes: tuple[str, ...]


# Reference tables, keyed by the claim column they validate.
REFERENCE_TABLES = {
    "member_id": ReferenceTable(
        "members", "member_id", ("gender", "birth_date", "state", "zip3", "payer_type")
    ),
    "rendering_npi": ReferenceTable(
        "providers",
        "rendering_npi",
        ("billing_npi", "provider_name", "taxonomies", "provider_specialty"),
    ),
    "diagnosis_code": ReferenceTable(
        "ref_icd10_diagnosis",
        "diagnosis_code",
        ("short_description", "long_description"),
    ),
    "procedure_code": ReferenceTable(
        "ref_hcpcs", "hcpc", ("long_description", "short_description")
    ),
    "revenue_code": ReferenceTable(
        "ref_revenue_codes", "revenue_code", ("description",)
    ),
    "place_of_service_code": ReferenceTable(
        "ref_place_of_service",
        "place_of_service_code",
        ("place_of_service_name", "place_of_service_description"),
    ),
}

ENTITY_TABLES = tuple(SOURCE_COLUMNS)
CLAIM_TABLES = ("claims_header", "claims_diagnosis", "claims_lines")
CODE_TABLES = (
    "ref_icd10_diagnosis",
    "ref_hcpcs",
    "ref_revenue_codes",
    "ref_place_of_service",
)
SOURCE_TABLES = ENTITY_TABLES + CODE_TABLES

# If these are not provided, payers default to constants and member months are derived from eligibility spans.
OPTIONAL_TABLES = ("payers", "membership_month")

RUN_LOG_SCHEMA = """
    run_id string, attempt int, job_name string, layer string, source string, target string, batch string,
    status string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double,
    rows_read bigint, rows_written bigint, rows_rejected bigint, error_message string
"""

ISSUE_SCHEMA = """
    gold_run_id string, issue_timestamp timestamp_ntz, issue_type string, table_name string,
    record_count bigint, details string
"""


def get_landing_schema(table: str) -> StructType:
    """Return a source table's schema with ingestion metadata. All columns but the ingestion timestamp are strings."""
    names = (*SOURCE_COLUMNS[table], *LOAD_COLUMNS)
    return StructType(
        [
            StructField(
                name,
                TimestampNTZType() if name == "ingestion_timestamp" else StringType(),
            )
            for name in names
        ]
    )
