"""Dimension tables: one row per business key, with a hashed surrogate key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.errors import EmptyBatchError
from claimloom.functions.dates import age_in_years, date_key
from claimloom.functions.keys import surrogate_key
from claimloom.operators.columns import existing_columns
from claimloom.operators.latest import get_latest_records
from claimloom.sources.claims import ClaimsData
from claimloom.sources.constants import create_literal_df, payers
from claimloom.sources.schemas import REFERENCE_TABLES

# Business key and surrogate key columns for each dimension built from a source table.
SOURCE_DIMENSIONS = {
    "dim_members": ("member_id", "member_key"),
    "dim_providers": ("rendering_npi", "provider_key"),
    "dim_diagnosis_codes": ("diagnosis_code", "diagnosis_code_key"),
    "dim_procedures_codes": ("procedure_code", "procedure_code_key"),
    "dim_revenue_codes": ("revenue_code", "revenue_code_key"),
    "dim_place_of_service": ("place_of_service_code", "place_of_service_key"),
}

SUNDAY, SATURDAY = 1, 7


def has_business_key(data: ClaimsData, dimension_name: str) -> bool:
    """Check whether the dimension's source table contains its business key column."""
    table_spec = REFERENCE_TABLES[SOURCE_DIMENSIONS[dimension_name][0]]
    return table_spec.id_column in data.table(table_spec.table).columns


def build_source_dimension(
    data: ClaimsData, dimension_name: str, as_of: date
) -> DataFrame:
    """Build a dimension from the latest record per business key. Members also get their age on ``as_of``.

    Attributes missing from the source are null. If the business key column is missing, the dimension is empty.
    """
    business_key, surrogate_key_column = SOURCE_DIMENSIONS[dimension_name]
    table_spec = REFERENCE_TABLES[business_key]
    source_df = data.table(table_spec.table)
    if has_business_key(data, dimension_name):
        latest_df = data.listing(
            business_key, *existing_columns(source_df, table_spec.attributes)
        )
    else:
        latest_df = create_literal_df(
            source_df.sparkSession, [], f"{business_key} string"
        )
    missing_columns = set(table_spec.attributes) - set(latest_df.columns)
    attributes = [
        (
            F.lit(None)
            .cast("date" if attribute == "birth_date" else "string")
            .alias(attribute)
            if attribute in missing_columns
            else attribute
        )
        for attribute in table_spec.attributes
    ]
    dimension = latest_df.select(
        business_key,
        surrogate_key(business_key).alias(surrogate_key_column),
        *attributes,
    )
    return (
        dimension.withColumn("age", age_in_years("birth_date", as_of))
        if dimension_name == "dim_members"
        else dimension
    )


def build_payer_dimension(spark: SparkSession, data: ClaimsData) -> DataFrame:
    """Build one row per payer name with its latest ID from the ``payers`` table, falling back to built-in payers."""
    if data.has("payers"):
        order_columns = existing_columns(data.table("payers"), ["ingestion_timestamp"])
        payers_df = get_latest_records(
            data.typed("payers", "payer_name", "payer_id", *order_columns),
            ["payer_name"],
            order_columns,
        )
    else:
        payers_df = payers(spark)
    return payers_df.dropna(subset="payer_name").select(
        F.col("payer_id").cast("bigint"),
        F.col("payer_name").alias("payer_type"),
        surrogate_key("payer_name").alias("payer_key"),
    )


def build_date_dimension(claims: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest ``service_from_date`` in ``claims``, inclusive."""
    start_date, end_date = claims.agg(
        F.min("service_from_date"), F.max("service_from_date")
    ).first()
    if start_date is None:
        raise EmptyBatchError("No claim has a valid service_from_date")
    day_offsets = claims.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    day = F.col("actual_date")
    return day_offsets.select(
        F.date_add(F.lit(start_date.isoformat()), F.col("id").cast("int")).alias(
            "actual_date"
        )
    ).select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(F.trunc(day, "month"), "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("day_of_week_num"),
        F.dayname(day).alias("day_of_week_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.dayofweek(day).isin(SUNDAY, SATURDAY).cast("int").alias("is_weekend"),
    )
