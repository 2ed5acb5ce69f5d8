"""Skew-resistant ranks, running totals and lags over groups of any size.

A window partitioned by group sorts each whole group in one task. These operators instead split the data into
range partitions of similar size, apply the window per partition, and carry one summary row from each partition
to the next. Repartitioning is by id, since hashing would give some tasks several ranges and others none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import checkpoint_for_lookup, lookup_join
from claimloom.session import checkpoint, checkpoint_with_metrics

_RANGE_PARTITION_COLUMN = "_slice"


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add range partition ids and count the partitions. Bounds are sampled, so a checkpoint keeps them stable."""
    with_ids_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE_PARTITION_COLUMN, F.spark_partition_id()
    )
    partitioned_df, metrics = checkpoint_with_metrics(
        with_ids_df, last=F.max(_RANGE_PARTITION_COLUMN)
    )
    return partitioned_df, 1 + (metrics["last"] or 0)


def get_top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based ``rank`` column. Each task keeps only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def _with_partition_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """For each measure add ``running_<name>``, its sum over the group's preceding partitions, and ``total_<name>``."""
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_RANGE_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums_df = partitioned_df.groupBy(*keys, _RANGE_PARTITION_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets_df, _ = checkpoint_for_lookup(
        partition_sums_df.select(
            *keys,
            _RANGE_PARTITION_COLUMN,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    return lookup_join(
        partitioned_df,
        offsets_df,
        [*keys, _RANGE_PARTITION_COLUMN],
        "inner",
        null_safe=True,
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """For each measure add ``running_<name>``, its sum through the current row, and ``total_<name>``, the group total.

    ``order_by`` must be unique within a group. The running total of a constant 1 gives the row number.
    """
    running_window = (
        Window.partitionBy(*keys, _RANGE_PARTITION_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.coalesce(F.sum(measure).over(running_window), F.lit(0))
        for name, measure in measures.items()
    }
    partitioned_df, num_partitions = _assign_range_partitions(df, keys, order_by)
    return (
        _with_partition_offsets(partitioned_df, keys, **measures)
        .repartitionById(num_partitions, _RANGE_PARTITION_COLUMN)
        .withColumns(running_totals)
        .drop(_RANGE_PARTITION_COLUMN)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, the row's rank in its group by descending ``value_column``, with gaps after ties.

    Only distinct values are ranked, so any number of tied rows adds just one row to the sort.
    """
    df = checkpoint(df)
    value_counts_df = df.groupBy(*keys, value_column).agg(F.count("*").alias("ties"))
    ranks_df = with_running_totals(
        value_counts_df, keys, [F.desc(value_column)], count=F.col("ties")
    ).select(
        *keys,
        value_column,
        (F.col("running_count") - F.col("ties") + 1).alias(output_column),
    )
    return lookup_join(df, ranks_df, [*keys, value_column], "inner", null_safe=True)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the previous ``value_column`` by ascending ``order_by``, null on a group's first row."""
    partitioned_df, num_partitions = _assign_range_partitions(df, keys, order_by)
    last_rows_df = partitioned_df.groupBy(_RANGE_PARTITION_COLUMN).agg(
        F.max(F.struct(*keys, *order_by, value_column)).alias("_last")
    )
    boundary_df = last_rows_df.select(
        "_last.*",
        F.lead(_RANGE_PARTITION_COLUMN)
        .over(Window.orderBy(_RANGE_PARTITION_COLUMN))
        .alias(_RANGE_PARTITION_COLUMN),
        F.lit(True).alias("_handed_on"),
    )
    window = Window.partitionBy(*keys, _RANGE_PARTITION_COLUMN).orderBy(*order_by)
    combined_df = partitioned_df.unionByName(
        boundary_df, allowMissingColumns=True
    ).repartitionById(num_partitions, _RANGE_PARTITION_COLUMN)
    lagged_df = combined_df.withColumn(output_column, F.lag(value_column).over(window))
    return lagged_df.filter(F.isnull("_handed_on")).drop(
        _RANGE_PARTITION_COLUMN, "_handed_on"
    )
