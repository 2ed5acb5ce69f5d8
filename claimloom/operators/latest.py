"""Deduplicate to the latest record per key, and select a table's ingestion batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.errors import EmptyBatchError
from claimloom.functions.dates import timestamp_literal
from claimloom.operators.columns import require_columns

LATEST = "latest"
ALL = "all"


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest.

    Tie-breaking is deterministic and never mixes values from different rows. Partial aggregation runs before
    the shuffle, so each input partition emits one row per key regardless of skew. ``extra_aggs`` are computed
    over all rows of the key and replace columns of the same name.
    """
    other_columns = [
        name for name in rows.columns if name not in {*keys, *order_by, *extra_aggs}
    ]
    if not order_by and not other_columns and not extra_aggs:
        return rows.distinct()
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest"), *aggregates
    )
    return latest_df.select(*keys, "_latest.*", *extra_aggs)


def select_batch(
    rows: DataFrame,
    batch: str,
    table_name: str,
    id_column: str = "run_id",
    time_column: str = "ingestion_timestamp",
) -> tuple[DataFrame, str]:
    """Return a batch's rows and its id. Raise ``EmptyBatchError`` if it has no rows.

    ``batch`` is an id, ``all``, or ``latest`` for the id of the most recent row (ties go to the greatest id).
    """
    require_columns(rows, (id_column, time_column), table_name)
    if batch == LATEST:
        sorted_df = rows.select(time_column, id_column).orderBy(
            F.desc(time_column), F.desc(id_column)
        )
        latest_row = sorted_df.select(id_column).first()
        if latest_row is None:
            raise EmptyBatchError(f"{table_name} is empty")
        return rows.filter(F.col(id_column) == latest_row[0]), latest_row[0]
    batch_df = rows if batch == ALL else rows.filter(F.col(id_column) == batch)
    if batch_df.isEmpty():
        raise EmptyBatchError(f"{table_name} has no rows in batch {batch!r}")
    return batch_df, batch


def count_rows_by_load(rows: DataFrame) -> dict[str, int]:
    """Return the row count per ``run_id``. A changed count indicates that the load was redelivered."""
    return dict(rows.groupBy("run_id").count().collect())


def split_by_ingestion_time(rows: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split the rows into ``num_splits`` consecutive ingestion time intervals of equal length, oldest first."""
    ingestion_ts = F.col("ingestion_timestamp")
    min_ts, max_ts = rows.agg(F.min(ingestion_ts), F.max(ingestion_ts)).first()
    if min_ts is None:
        return [rows] + [rows.limit(0)] * (num_splits - 1)
    cutoff_filters = [
        ingestion_ts <= timestamp_literal(min_ts + (max_ts - min_ts) * i / num_splits)
        for i in range(1, num_splits)
    ]
    return [
        rows.filter(current & ~previous)
        for previous, current in zip(
            [F.lit(False), *cutoff_filters], [*cutoff_filters, F.lit(True)]
        )
    ]
