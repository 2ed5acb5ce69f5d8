"""Streaming tests. Each query stops after every input batch and crashes once between a batch's write and commit."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.plans.incremental import CURRENT_MART
from claimloom.plans.runs import Run
from claimloom.sources.claims import ClaimsData
from claimloom.streaming import ingest, matching, monitors
from claimloom.streaming.batches import get_checkpoint_folder, read_inbox
from tests.comparison import rows_of
from tests.samples import (
    make_table_df,
    make_table_dfs,
    header,
    line,
    load,
    write_tables,
)


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that feeds batches to ``start_query(*streams)`` and returns the final state store row count."""

    def replay_batches(start_query, **batches_by_table):
        def run_query():
            query = start_query(
                *(
                    read_inbox(spark, str(tmp_path / table), table)
                    for table in batches_by_table
                )
            )
            query.awaitTermination()
            return query

        for batch_index, batch in enumerate(zip(*batches_by_table.values())):
            for table, rows in zip(batches_by_table, batch):
                write_tables(Path(tmp_path, table, str(batch_index)), {table: rows})
            if batch_index == 1:
                with patch.object(
                    Run, "record", side_effect=OSError("crash")
                ), pytest.raises(StreamingQueryException):
                    run_query()
            progress = run_query().lastProgress
        return sum(operator.numRowsTotal for operator in progress.stateOperators)

    return replay_batches


def test_bronze_ingests_each_row_exactly_once(spark, warehouse, replay):
    batches = [[line("A"), line("A")], [line(None, number=3)], [line(" B ", number=2)]]
    replay(
        lambda lines: ingest.start_bronze_ingest(lines, warehouse), claims_lines=batches
    )
    assert rows_of(warehouse.bronze["claims_lines"]) == rows_of(
        make_table_df(spark, "claims_lines", sum(batches, []))
    )
    assert rows_of(warehouse.run_log.read(), "batch", "rows_written") == [
        ("0", 2),
        ("1", 1),
        ("2", 1),
    ]


def test_silver_validation_routes_each_line_to_one_output(warehouse, replay):
    batches = [
        [line("A", "1"), line(" ", "2")],
        [line("A", "4", paid_date="3/4/2025"), line(None, "8")],
    ]
    replay(
        lambda lines: ingest.start_silver_validation(lines, warehouse),
        claims_lines=batches,
    )
    outcomes = rows_of(
        ingest.summarize_validation_results(warehouse.silver),
        "outcome",
        "line_count",
        "dated_lines",
        "line_paid",
    )
    assert outcomes == [("CLEAN", 2, 1, 5), ("REJECTED", 2, 0, 10)]


def test_dedup_drops_retries_across_batches_and_evicts_old_state(warehouse, replay):
    retried = [line("A"), line(None)]
    batches = [retried * 50, [*retried, line("A "), line("B")], [line("A", number=2)]]
    state_row_count = replay(
        lambda lines: ingest.start_line_dedup(lines, warehouse), claims_lines=batches
    )
    stored_rows = rows_of(warehouse.silver[ingest.DISTINCT_LINES], "claim_id", "run_id")
    assert stored_rows == [
        (None, "load-1"),
        ("A", "load-1"),
        ("A", "load-2"),
        ("A ", "load-1"),
        ("B", "load-1"),
    ]
    assert state_row_count == 1


@pytest.mark.parametrize(
    "hot", [matching.HotClaims(), matching.HotClaims(["A", "B"], ["B"], ways=3)]
)
def test_lines_join_headers_within_time_range_in_either_direction(
    warehouse, replay, hot
):
    def at(days, microseconds=0):
        return {
            "ingestion_timestamp": datetime(2025, 2, 1)
            + timedelta(days, 0, microseconds)
        }

    lines = [
        [
            line("A", "1", **at(0)),
            line("A", "1", **at(0)),
            line("late", "2", **at(0)),
            line(None, **at(0)),
        ],
        [line(" B", "3", **at(62))],
        [line("last", **at(400))],
    ]
    headers = [
        [header("B ", **at(0)), header("B", **at(1)), header(" ", **at(1))],
        [
            header("A", **at(62)),
            header("late", **at(62, 1)),
            header("ahead", **at(300)),
        ],
        [header("other", **at(400))],
    ]

    def start_query(line_stream, header_stream):
        return matching.start_header_line_match(
            line_stream, header_stream, warehouse, hot=hot
        )

    # The state store retains only the last line and one copy of the last header per salt.
    assert (
        replay(start_query, claims_lines=lines, claims_header=headers)
        == 1 + hot.usual_ways
    )
    assert (
        rows_of(warehouse.silver[matching.MATCHED_LINES], "claim_id", "line_paid")
        == [("A", 1)] * 2 + [("B", 3)] * 2
    )


def get_logged_totals(warehouse):
    return tuple(
        warehouse.run_log.read().groupBy().sum("rows_written", "rows_rejected").first()
    )


def test_dedup_quarantines_and_counts_lines_behind_watermark(warehouse, replay):
    latest_ts = load(5)["ingestion_timestamp"]
    boundary_lines = [
        line(str(lag), ingestion_timestamp=latest_ts - timedelta(1, 0, lag))
        for lag in (-1, 0, 1)
    ]
    batches = [
        [line("A")],
        [line("B", number=5)],
        [line("C", number=2), *boundary_lines],
    ]
    replay(
        lambda lines: ingest.start_line_dedup(lines, warehouse), claims_lines=batches
    )
    assert rows_of(warehouse.silver[ingest.DISTINCT_LINES], "claim_id") == [
        ("-1",),
        ("A",),
        ("B",),
    ]
    assert rows_of(warehouse.silver[f"{ingest.DISTINCT_LINES}_late"], "claim_id") == [
        ("0",),
        ("1",),
        ("C",),
    ]
    assert get_logged_totals(warehouse) == (3, 3)
    assert rows_of(
        warehouse.run_log.read().filter("rows_rejected > 0"), "rows_read"
    ) == [(4,)]


def test_stream_join_quarantines_and_counts_rows_behind_both_watermarks(
    warehouse, replay
):
    lines = [
        [line("A", number=9)],
        [line("B", number=9)],
        [line("old", number=2), line("C", number=9)],
    ]
    headers = [[header("A", 9)], [header("C", 9)], [header("old", 2)]]
    replay(
        lambda *dfs: matching.start_header_line_match(*dfs, warehouse),
        claims_lines=lines,
        claims_header=headers,
    )
    late_rows = rows_of(
        warehouse.silver[f"{matching.MATCHED_LINES}_late"], "table_name", "claim_id"
    )
    assert late_rows == [
        ("claims_header", "old"),
        ("claims_lines", "old"),
    ] and get_logged_totals(warehouse) == (2, 2)


def test_new_hot_key_is_spread_across_state_partitions(
    spark, configure, warehouse, replay
):
    configure({"spark.sql.shuffle.partitions": "8"})
    lines = [
        [line("A")],
        [line("A", service_line_number=str(line_num)) for line_num in range(2, 2001)],
    ]
    headers = [[header("A")], [header("B")]]
    replay(
        lambda *dfs: matching.start_header_line_match(*dfs, warehouse),
        claims_lines=lines,
        claims_header=headers,
    )
    state_df = spark.read.load(
        get_checkpoint_folder(warehouse, matching.MATCHED_LINES).path,
        "statestore",
        joinSide="left",
    )
    partition_sizes = [
        count for _, count in state_df.groupBy("partition_id").count().collect()
    ]
    assert (
        sum(partition_sizes) == warehouse.silver[matching.MATCHED_LINES].count() == 2000
        and max(partition_sizes) < 1100
    )


@pytest.mark.parametrize(
    "hot", [matching.HotClaims(), matching.HotClaims(["A", "B"], ["B"], ways=3)]
)
def test_bulk_match_joins_evicts_and_quarantines_without_state_store(
    warehouse, replay, hot
):
    def at(days, microseconds=0):
        return {
            "ingestion_timestamp": datetime(2025, 2, 1)
            + timedelta(days, 0, microseconds)
        }

    lines = [
        [
            line("A", "1", **at(0)),
            line("A", "1", **at(0)),
            line("far", "2", **at(0)),
            line(None, **at(0)),
        ],
        [line(" B", "3", **at(62)), line("C", "4", **at(300))],
        [line("old", **at(-2))],
        [line("old", **at(200)), line("D", "5", **at(362))],
    ]
    headers = [
        [header("B ", **at(0)), header("B", **at(1)), header(" ", **at(1))],
        [
            header("A", **at(62)),
            header("far", **at(62, 1)),
            header("C", **at(300)),
            header("D", **at(300)),
        ],
        [],
        [header("old", **at(200))],
    ]

    def start_query(*dfs):
        return matching.start_header_line_match(*dfs, warehouse, hot=hot, bulk=True)

    assert replay(start_query, claims_lines=lines, claims_header=headers) == 0
    matched_rows = rows_of(
        warehouse.silver[matching.MATCHED_LINES], "claim_id", "line_paid"
    )
    assert matched_rows == [("A", 1)] * 2 + [("B", 3)] * 2 + [("C", 4), ("D", 5)]
    assert (
        rows_of(warehouse.silver[matching.PENDING_ROWS], "claim_id")
        == [("C",)] * 2 + [("D",)] * 2
    )
    late_rows = rows_of(
        warehouse.silver[f"{matching.MATCHED_LINES}_late"], "table_name", "claim_id"
    )
    assert late_rows == [("claims_header", "old")] + [
        ("claims_lines", "old")
    ] * 2 and get_logged_totals(warehouse) == (6, 3)


def test_bulk_match_recovers_from_crash_between_write_and_join(warehouse, replay):
    def start_query(*dfs):
        return matching.start_header_line_match(*dfs, warehouse, bulk=True)

    batches = {"claims_lines": [[line("A")]], "claims_header": [[header("A")]]}
    with patch.object(
        matching, "_new_pairs", side_effect=OSError("crash")
    ), pytest.raises(StreamingQueryException):
        replay(start_query, **batches)
    inbox = Path(warehouse.root).parent
    start_query(
        *(read_inbox(warehouse.spark, str(inbox / table), table) for table in batches)
    ).awaitTermination()
    assert rows_of(warehouse.silver[matching.MATCHED_LINES], "claim_id") == [("A",)]


def test_hot_claims_are_detected_per_join_side(spark):
    lines = [line("A"), line(" A"), line("B"), line(None), line("")] * 600
    history = {"claims_lines": lines, "claims_header": [header("B")] * 1000}
    hot_claims = matching.find_hot_claims(ClaimsData(make_table_dfs(spark, history)))
    assert (hot_claims.lines, hot_claims.headers) == (["A"], ["B"])


def test_mart_counts_claim_once_across_batches(spark, warehouse, replay):
    headers_df = make_table_df(
        spark, "claims_header", [header("A"), header("A", 2), header("B")]
    )
    batches = [[line("A", "1", 9), line("orphan")], [line("A", "2"), line("B", "4")]]
    replay(
        lambda lines: monitors.start_payer_month_mart(lines, headers_df, warehouse),
        claims_lines=batches,
    )
    assert rows_of(
        warehouse.gold[CURRENT_MART], "year_month", "claims_cnt", "paid_amount"
    ) == [("2025-01", 2, 7)]


def test_late_headers_are_counted_regardless_of_delay(warehouse, replay):
    batches = [
        [header("A", 12)],
        [header("A", 1), header("B", service_from_date="unknown")],
    ]
    replay(
        lambda headers: monitors.start_late_claims(headers, warehouse),
        claims_header=batches,
    )
    assert rows_of(warehouse.gold[monitors.LATE_CLAIMS]) == [
        (datetime(2025, 1, 6).date(), "Medicaid", 2, 1, 339)
    ]


def test_spend_alert_fires_once_when_total_after_load_reaches_threshold(
    spark, warehouse, replay
):
    headers_df = make_table_df(
        spark, "claims_header", [header("A"), header("B", member_id="M2")]
    )
    batches = [
        [line("A", "60"), line("B", "150"), line("B", "-100")],
        [line("A", "40", 2), line("A", "-50", 3)],
        [line("A", "500", 4)],
    ]

    def start_query(lines):
        return monitors.start_member_spend_alerts(
            lines, headers_df, warehouse, threshold=Decimal(100)
        )

    replay(start_query, claims_lines=batches)
    assert rows_of(warehouse.gold[monitors.SPEND_ALERTS]) == [
        ("M1", 2025, load(2)["ingestion_timestamp"], 100)
    ]
