"""Aggregate and ratio expressions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_total(amount: Column | str) -> Column:
    """Sum an amount as an exact decimal, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_amounts(*columns: str) -> list[Column]:
    """Sum each amount column as an exact decimal, keeping its original name."""
    return [money_total(name).alias(name) for name in columns]


def count_total(count: Column | str) -> Column:
    """Sum an integer column as a bigint, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    num_col, denom_col = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(num_col.cast("double"), denom_col.cast("double"))


def claim_volume_aggs() -> list[Column]:
    """Return aggregates that count ``claims`` and distinct ``members``. Assumes one row per claim."""
    return [F.count("*").alias("claims"), F.countDistinct("member_id").alias("members")]
