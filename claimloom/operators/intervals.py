"""Date range and as-of operations that use a sweep line instead of a non-equi join.

A non-equi join compares every pair of rows within a key. Here rows are first aggregated to one per key and
day, so each window partition is bounded by the number of dates, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import lookup_join


def compute_span_coverage(
    points: DataFrame,
    spans: DataFrame,
    key: str,
    scope: str,
    date_column: str,
    start: str,
    end: str,
) -> DataFrame:
    """Compute span coverage flags for each distinct ``key``, ``scope`` and ``date_column`` in ``points``.

    ``has_spans`` is true if the key has any span, ``covered`` if one includes the date, and
    ``covered_in_scope`` if one with the same non-null scope does. Both bounds are inclusive; a span
    that has a null bound, or ends before it starts, covers nothing.
    """
    delta = F.when(F.col(start) <= F.col(end), 1).otherwise(0)
    boundaries = F.array(
        F.struct(F.col(start).alias(date_column), delta.alias("change")),
        F.struct(F.date_add(end, 1).alias(date_column), (-delta).alias("change")),
    )
    events = union_by_name(
        [
            spans.select(key, scope, F.inline(boundaries)),
            points.select(key, scope, date_column),
        ]
    )
    daily_events = events.groupBy(key, scope, date_column).agg(
        F.sum("change").alias("change"), F.bool_or(F.isnull("change")).alias("asked")
    )

    def count_open_spans(*keys: str) -> Column:
        return F.coalesce(
            F.sum("change").over(Window.partitionBy(*keys).orderBy(date_column)),
            F.lit(0),
        )

    coverage_df = daily_events.select(
        key,
        scope,
        date_column,
        "asked",
        (F.count("change").over(Window.partitionBy(key)) > 0).alias("has_spans"),
        (count_open_spans(key) > 0).alias("covered"),
        ((count_open_spans(key, scope) > 0) & F.isnotnull(scope)).alias(
            "covered_in_scope"
        ),
    )
    return coverage_df.filter("asked").drop("asked")


def with_next_start(
    rows: DataFrame, key: str, start: str, end: str, id_column: str
) -> DataFrame:
    """Add ``next_start`` and ``next_id`` from the key's first row that starts after this row ends, or null if none does.

    Ties on the start date are broken by the smallest ID.
    """
    events = F.array(
        F.struct(F.col(start).alias("day"), F.col(id_column).alias("next_id")),
        F.struct(F.col(end).alias("day"), F.lit(None).alias("next_id")),
    )
    daily_events = (
        rows.select(key, F.inline(events))
        .groupBy(key, "day")
        .agg(F.min("next_id").alias("next_id"))
    )
    lookahead_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_event = F.when(
        F.isnotnull("next_id"), F.struct(F.col("day").alias("next_start"), "next_id")
    )
    next_starts = daily_events.select(
        key,
        F.col("day").alias(end),
        F.min(start_event).over(lookahead_window).alias("_next"),
    )
    return lookup_join(rows, next_starts.select(key, end, "_next.*"), [key, end])


def merge_intervals(
    rows: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap_days: int = 0,
    **measures: Column,
) -> DataFrame:
    """Merge each key's date intervals into periods when they overlap or have a gap of at most ``max_gap_days``.

    Returns the keys, a 1-based ``period``, its ``start`` and ``end``, ``gap_days`` since the previous period, and the
    sum of each measure. Both bounds are inclusive; rows that have a null bound, or end before they start, are dropped.
    """
    intervals = (
        rows.filter(F.col(start) <= F.col(end))
        .groupBy(*keys, start)
        .agg(
            F.max(end).alias(end),
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
        )
    )
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.datediff(start, previous_max_end) - 1
    gaps_df = intervals.withColumn(
        "gap_days", F.when(gap_days > max_gap_days, gap_days)
    )
    numbered_df = gaps_df.withColumn(
        "period", (F.count("gap_days").over(window) + 1).cast("int")
    )
    return numbered_df.groupBy(*keys, "period").agg(
        F.min(start).alias(start),
        F.max(end).alias(end),
        F.max("gap_days").alias("gap_days"),
        *(F.sum(name).alias(name) for name in measures),
    )
