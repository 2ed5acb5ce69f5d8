"""String cleaning helpers. Trimming removes only spaces, not other whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or all spaces. The result is never null."""
    return F.ifnull(F.trim(text), F.lit("")) == ""


def first_number(text: Column) -> Column:
    """Extract the first digit sequence as a string, preserving leading zeros. Return null if there is none."""
    return F.regexp_substr(text, F.lit("[0-9]+"))
