"""Strict parsers for raw string columns. Malformed values become null and never fail a job.

Spark's casts are lenient (they accept ``1e3`` as a number and ``2025-3`` as a date), so each parser
validates the format with a regex first. This also avoids the exceptions that a chain of ``to_date``
attempts throws and catches for every value that only matches a later format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_PATTERN = "(?:0[1-9]|1[0-2])"
_DAY_PATTERN = "[0-3][0-9]"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *{pattern} *\z")


def amount(text: Column) -> Column:
    """Parse a plain decimal number to two decimal places, rounding half away from zero."""
    return F.when(
        _matches_pattern(text, r"[+-]?[0-9]+(?:\.[0-9]*)?"), text.try_cast(MONEY_TYPE)
    )


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Accepts ``01`` but not ``1.0``."""
    return F.when(_matches_pattern(text, "[+-]?[0-9]+"), text.try_cast("int"))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(
        _matches_pattern(text, f"{_YEAR_PATTERN}-{_MONTH_PATTERN}-{_DAY_PATTERN}"),
        text.try_cast("date"),
    )


def parse_dates_by_format(text: Column) -> dict[str, Column]:
    """Map each supported format, in order of precedence, to the date it parses from ``text``.

    ``M/d/yyyy`` accepts one- or two-digit months and days, so it also covers ``MM/dd/yyyy``.
    """

    def parse_date(pattern: str, iso_template: str) -> Column:
        return F.when(
            _matches_pattern(text, pattern),
            F.regexp_replace(text, pattern, iso_template).try_cast("date"),
        )

    return {
        "yyyy-MM-dd": iso_date(text),
        "M/d/yyyy": parse_date(
            f"({_MONTH_PATTERN}|[1-9])/([0-9][0-9]?)/({_YEAR_PATTERN})", "$3-$1-$2"
        ),
        "dd-MM-yyyy": parse_date(
            f"({_DAY_PATTERN})-({_MONTH_PATTERN})-({_YEAR_PATTERN})", "$3-$2-$1"
        ),
        "dd/MM/yyyy": parse_date(
            f"({_DAY_PATTERN})/({_MONTH_PATTERN})/({_YEAR_PATTERN})", "$3-$2-$1"
        ),
    }


def any_layout_date(text: Column) -> Column:
    """Parse using the first format that gives a valid date. Month-first has precedence: ``03/04/2025`` is 4 March."""
    return F.coalesce(*parse_dates_by_format(text).values())
