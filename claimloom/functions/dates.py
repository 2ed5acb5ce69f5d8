"""Date arithmetic that is independent of the system clock, locale and time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_HORIZON = date(2025, 12, 31)
DAYS_PER_YEAR = 365.25


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def year_month(date_col: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` string."""
    return F.substring(F.trunc(date_col, "month").cast("string"), 1, 7)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def age_in_years(birth_date: Column | str, as_of: Column | date) -> Column:
    """Return the absolute difference between ``birth_date`` and ``as_of`` in fractional years."""
    return F.abs(F.datediff(F.lit(as_of), birth_date)) / DAYS_PER_YEAR


def count_covered_months(
    start: Column | str, end: Column | str, horizon: date = REPORTING_HORIZON
) -> Column:
    """Count ``start`` and its monthly anniversaries that fall on or before both ``end`` and ``horizon``.

    Anniversaries are clamped to the end of the month. The count is 0 if either date is null.
    """
    effective_end = F.when(F.isnotnull(end), F.least(end, F.lit(horizon)))
    month_diff = month_index(effective_end) - month_index(start)
    includes_last_month = (F.add_months(start, month_diff) <= effective_end).cast("int")
    return F.greatest(month_diff + includes_last_month, F.lit(0))


def to_utc_instant(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a timestamp. A plain cast would use the session time zone."""
    since_epoch = timestamp - timestamp_literal(datetime(1970, 1, 1))
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))
