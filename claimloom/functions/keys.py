"""Deterministic surrogate keys that are stable across runs and clusters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def surrogate_key(*columns: str) -> Column:
    """Return the hex SHA-256 of the business key columns joined by ``||``, treating nulls as empty strings."""
    parts = [F.ifnull(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)
