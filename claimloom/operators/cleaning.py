"""Cleaning rules selected by column name. A rule applies only if its column exists."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.parsing import amount, any_layout_date, whole_number
from claimloom.functions.text import is_blank
from claimloom.operators.columns import existing_columns
from claimloom.sources.schemas import LINE_AMOUNTS, PASSTHROUGH_COLUMNS

# Columns that claim feeds may contain, grouped by value type.
CODE_COLUMNS = (
    "diagnosis_code",
    "procedure_code",
    "revenue_code",
    "place_of_service_code",
    "ndc_code",
)
AMOUNT_COLUMNS = (
    *LINE_AMOUNTS,
    "paid_amount",
    "billed_amount",
    "allowed_amount",
    "member_cost_share",
)
COUNT_COLUMNS = ("units", "quantity", "days_supply")
DATE_COLUMNS = (
    "claim_date",
    "service_date",
    "admission_date",
    "discharge_date",
    "fill_date",
    "paid_date",
)

COLUMN_PARSERS = {
    **dict.fromkeys(AMOUNT_COLUMNS, amount),
    **dict.fromkeys(COUNT_COLUMNS, whole_number),
    **dict.fromkeys(DATE_COLUMNS, any_layout_date),
}

REQUIRED_KEYS = ("claim_id", "member_id")
MISSING_REQUIRED_KEY = "MISSING_REQUIRED_KEY"


class QualityGateResult(NamedTuple):
    """The passed and rejected rows of a quality gate; together they make up its input."""

    passed: DataFrame
    rejected: DataFrame


def get_source_string_columns(df: DataFrame) -> list[str]:
    """Return the string columns that hold source data rather than lineage metadata."""
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in PASSTHROUGH_COLUMNS
    ]


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every source string column. Blanks become empty strings and nulls stay null."""
    return df.withColumns(
        {name: F.trim(name) for name in get_source_string_columns(df)}
    )


def standardize(df: DataFrame) -> DataFrame:
    """Trim strings, upper-case codes, and parse amounts, counts and dates; unparseable values become null."""

    def standardize_column(name: str) -> Column:
        if name in COLUMN_PARSERS:
            return COLUMN_PARSERS[name](F.col(name))
        return F.upper(F.trim(name)) if name in CODE_COLUMNS else F.trim(name)

    return df.withColumns(
        {name: standardize_column(name) for name in get_source_string_columns(df)}
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on newly parsed columns without parsing them twice.

    Predicate pushdown would copy the parsing expressions into the filter. Spark does not push the filter
    through a generator, so each row is passed through one that emits it unchanged.
    """
    return df.select(F.inline(F.array(F.struct("*")))).filter(condition)


def _any_key_matches(
    df: DataFrame, keys: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    return reduce(
        operator.or_,
        (predicate(F.col(key).cast("string")) for key in existing_columns(df, keys)),
        F.lit(False),
    )


def lacks_required_key(df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> Column:
    """Return a condition that is true where any required key column present in ``df`` is null or blank."""
    return _any_key_matches(df, keys, is_blank)


def split_on_required_keys(
    df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS
) -> QualityGateResult:
    """Split ``df`` into rows that pass the required-key check and rejected rows with a ``reject_reason``.

    Blank strings sort before ``!``. That predicate can be pushed down to Parquet statistics, so the scan
    for rejects skips pages that have none.
    """
    is_missing_key = lacks_required_key(df, keys)
    candidates = df.filter(
        _any_key_matches(df, keys, lambda key: key.isNull() | (key < "!"))
    )
    return QualityGateResult(
        df.filter(~is_missing_key),
        candidates.filter(is_missing_key).withColumn(
            "reject_reason", F.lit(MISSING_REQUIRED_KEY)
        ),
    )


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the amount and count columns present in ``df``."""
    return existing_columns(df, AMOUNT_COLUMNS + COUNT_COLUMNS)


def impute_zeros(df: DataFrame) -> DataFrame:
    """Replace null amounts and counts with 0, and flag each replacement in ``<name>_imputed_flag``."""
    measures = get_measure_columns(df)
    flags = {f"{name}_imputed_flag": F.isnull(name).cast("int") for name in measures}
    return df.withColumns(
        {**{name: F.coalesce(name, F.lit(0)) for name in measures}, **flags}
    )
