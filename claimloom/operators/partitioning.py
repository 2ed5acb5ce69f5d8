"""Partitioning helpers that maintain parallelism on inputs with too few splits or skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import get_shuffle_partitions

# Minimum share of rows for a value to count as a hot key. Milder skew is left to adaptive query execution.
HOT_KEY_MIN_SHARE = 0.01

# Maps a column name to its hot key values.
HotKeys = Mapping[str, Sequence[str | None]]


def has_few_splits(scan_df: DataFrame) -> bool:
    """Return whether the scan has at most two partitions, in which case no key can greatly exceed one task's share."""
    return scan_df.rdd.getNumPartitions() <= 2


def spread(scan_df: DataFrame, key: str) -> DataFrame:
    """Rebalance a scan that has few splits before expensive per-row processing.

    A large table already has enough splits and is returned unchanged, without a shuffle. Rows with the same
    ``key`` are colocated, which keeps the output compressible, unless there are too many for one task.
    """
    return scan_df.hint("rebalance", key) if has_few_splits(scan_df) else scan_df


def hot_keys(
    scan_df: DataFrame, min_rows: int = 1000, share: float = HOT_KEY_MIN_SHARE
) -> HotKeys:
    """Return each column's hot key values, including null, up to ``1 / share`` per column.

    A single pass builds a small frequent-items sketch per task, and only the sketches are shuffled. The output
    only guides partitioning, so approximation error can affect performance but never correctness.
    """
    top_k = round(1 / share)
    sketch_exprs = (
        f"approx_top_k({name}, {top_k}, {10 * top_k}) AS {name}"
        for name in scan_df.columns
    )
    num_tasks = 4 * scan_df.sparkSession.sparkContext.defaultParallelism
    stats = (
        scan_df.coalesce(num_tasks)
        .selectExpr("count(*) AS _rows", *sketch_exprs)
        .first()
    )
    threshold = max(stats["_rows"] * share, min_rows)
    return {
        name: [value for value, count in stats[name] if count >= threshold]
        for name in scan_df.columns
    }


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key, enough to cover nearly every shuffle partition."""
    return 4 * get_shuffle_partitions(spark)
