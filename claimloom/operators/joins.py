"""Joins that handle heavily skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.columns import union_by_name
from claimloom.operators.partitioning import (
    HOT_KEY_MIN_SHARE,
    HotKeys,
    has_few_splits,
    hot_keys,
    get_salt_count,
)
from claimloom.session import (
    SMALL_TASK_ROWS,
    get_conf_bytes,
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
)

# A many-to-one join function, called as ``join(rows, table, key, how=...)``.
Join = Callable[..., DataFrame]

# Hot keys are inlined as plan literals and their lookup rows are broadcast, so their number must be bounded.
MAX_HOT_KEYS = 10_000

_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"

# Conservative per-row and per-column size estimates for a broadcast hash table, in bytes, excluding string data.
_ROW_BYTES, _COLUMN_BYTES = 48, 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, allowing hot keys to be split across tasks.

    Spark broadcasts ``table`` only if its size is below the session's threshold.
    Above that, adaptive query execution splits skewed partitions of ``rows``, but only if both sides
    come directly from the join's own shuffle. A deduplicated table is already partitioned by its key,
    which would prevent this. Also joining on a hash of the key forces that shuffle on both sides, and
    provides a selective sort prefix when IDs share their leading characters.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_partner_{key}" for key in keys}
    equal = F.equal_null if null_safe else operator.eq
    key_conditions = [
        equal(F.col(key), F.col(right_key)) for key, right_key in right_keys.items()
    ]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*right_keys.values())
    return rows.join(
        table.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
    ).drop(*right_keys.values())


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, hot: HotKeys, how: str = "left"
) -> DataFrame:
    """Run a lookup join that salts the known ``hot`` keys to distribute them across all tasks up front.

    Hot rows are salted by partition ID, which separates even exact duplicates, and the matching lookup
    row is replicated for every salt. Other rows join as usual.
    """
    hot_values = hot.get(key)
    if not hot_values:
        return lookup_join(rows, table, key, how)
    is_hot = F.isnull(key) | F.col(key).isin(*hot_values)
    salt_count = F.when(is_hot, get_salt_count(rows.sparkSession)).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % salt_count)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


class CoPartitionedJoin:
    """Shuffles ``rows`` and a ``table`` with one row per key once, for reuse across joins and aggregations on that key.

    Both sides are co-partitioned, and the partition count scales with ``size``, the larger side's row count. They are
    cached in memory only: partitions that do not fit are reread from shuffle files, avoiding a second copy on disk.
    Rows with a hot key that would overload a partition skip the shuffle, and their lookup rows are broadcast instead.
    """

    def __init__(self, rows: DataFrame, table: DataFrame, key: str, size: int):
        spark = rows.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism, -(-size // SMALL_TASK_ROWS)
        )
        min_share = min(HOT_KEY_MIN_SHARE, 1 / min(num_partitions, MAX_HOT_KEYS))
        hot_values = (
            []
            if has_few_splits(rows)
            else hot_keys(rows.select(key), share=min_share)[key]
        )
        is_hot = F.isnull(key) | F.col(key).isin(
            [value for value in hot_values if value is not None]
        )
        self._dealt = [
            side.repartition(num_partitions, key)
            .sortWithinPartitions(key)
            .persist(StorageLevel.MEMORY_ONLY)
            for side in (rows.filter(~is_hot) if hot_values else rows, table)
        ]
        self._hot = (
            [(rows.filter(is_hot), F.broadcast(self._dealt[1].filter(is_hot)))]
            if hot_values
            else []
        )
        try:
            run_concurrently(spark, [side.count for side in self._dealt])
        except BaseException:
            self.release()
            raise

    def apply(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(rows, table)``, which must process each key independently and may use plain joins."""
        return union_by_name([transform(*sides) for sides in (self._dealt, *self._hot)])

    def release(self) -> None:
        for side in self._dealt:
            side.unpersist()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    return get_conf_bytes(spark, _BROADCAST_THRESHOLD_CONF)


def checkpoint_for_lookup(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a lookup table of primitive columns and return it with table-level aggregates.

    Spark overestimates the size of a checkpoint, so the size is measured while the rows are written.
    A table within the session's threshold gets a broadcast hint; a larger one is joined with a shuffle.
    The returned metrics also include ``broadcast``, which is true if the hint was applied.
    """
    length_exprs = (
        f"ifnull(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = " + ".join(
        [str(_ROW_BYTES + _COLUMN_BYTES * len(table.columns)), *length_exprs]
    )
    can_broadcast = F.expr(
        f"ifnull(sum({row_bytes}), 0) <= {_get_broadcast_threshold(table.sparkSession)}"
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        table, broadcast=can_broadcast, **aggregates
    )
    return (
        F.broadcast(checkpointed_df) if metrics["broadcast"] else checkpointed_df
    ), metrics


def flag_matches(
    rows: DataFrame, distinct_keys: DataFrame, on: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if the row's key is in ``distinct_keys``. It is false for null keys."""
    joined_df = lookup_join(
        rows, distinct_keys.select(on, F.lit(True).alias(flag_column)), on
    )
    return joined_df.withColumn(flag_column, F.isnotnull(flag_column))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; with no keys, aggregate over the whole table.

    A window would move each group into a single task. This aggregates and joins back instead, from a
    checkpoint so that ``rows`` is computed once.
    """
    if not keys:
        rows, metrics = checkpoint_with_metrics(rows, **aggregates)
        return rows.withColumns({name: F.lit(metrics[name]) for name in aggregates})
    rows = checkpoint(rows)
    group_totals, _ = checkpoint_for_lookup(
        rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return lookup_join(rows, group_totals, keys, "inner", null_safe=True)
