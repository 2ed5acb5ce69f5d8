"""Static tables defined in code rather than loaded from source files."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.rules import PAYERS


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Build a small DataFrame from a single literal. Unlike ``createDataFrame``, this needs no Python workers."""
    literal = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def payers(spark: SparkSession) -> DataFrame:
    """Return the health plan's payer lookup table."""
    rows = (
        {"payer_id": payer_id, "payer_name": name} for payer_id, name in PAYERS.items()
    )
    return create_literal_df(spark, rows, "payer_id bigint, payer_name string")
