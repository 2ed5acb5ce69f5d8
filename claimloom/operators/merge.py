"""Upsert new record versions into a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.columns import union_by_name
from claimloom.operators.latest import get_latest_records
from claimloom.operators.sieve import Sieve
from claimloom.sources.tables import IdempotencyKey, Table

COHORT = "cohort"


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    idempotency_key: IdempotencyKey | None = None,
    **extra_aggs: Column,
) -> int:
    """Insert new keys and keep the latest version of existing ones by ``order_by``; return the written row count.

    The table is partitioned by cohort, the merge that first inserted each key. Updates mostly affect recent keys,
    so a merge scans the key columns to find the affected partitions and rewrites only those. Their other rows are
    copied without a shuffle. Merges are idempotent and order-independent, provided that ``extra_aggs`` are too
    (e.g. ``min``).
    """
    version = table.version()
    candidates_df = updates_df.withColumn(COHORT, F.lit(version.number + 1))
    affected_cohorts = []
    unchanged_dfs = []
    if version.schema is not None:
        target_df = table.read()
        bloom_filter = Sieve(updates_df.select(*keys))
        matched_df = bloom_filter.caught(target_df.select(*keys, COHORT)).join(
            updates_df.select(*keys).distinct(), list(keys)
        )
        affected_cohorts = [
            row[COHORT] for row in matched_df.select(COHORT).distinct().collect()
        ]
        possible_matches_df, *unchanged_dfs = bloom_filter.split(
            target_df.filter(F.col(COHORT).isin(affected_cohorts))
        )
        candidates_df = candidates_df.unionByName(possible_matches_df)
    merged_df = get_latest_records(
        candidates_df, keys, order_by, **extra_aggs, **{COHORT: F.min(COHORT)}
    )
    return table.write(
        union_by_name([merged_df, *unchanged_dfs]),
        "append",
        [COHORT],
        idempotency_key,
        replacing=affected_cohorts,
    )
