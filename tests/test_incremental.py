"""Check that incrementally updated tables match a full rebuild, even with out-of-order or replayed loads."""

from __future__ import annotations

import pytest

from claimloom.plans.incremental import (
    CURRENT_HEADERS,
    CURRENT_LINES,
    CURRENT_MART,
    IncrementalMart,
    apply_load,
    merge_headers,
    merge_lines,
)
from claimloom.plans.runs import Run
from claimloom.sources.tables import IdempotencyKey
from tests.comparison import SPARK_ERRORS, rows_of
from tests.samples import (
    make_failing_df,
    make_table_df,
    make_table_dfs,
    header,
    line,
    load,
)

HEADER_LOADS = {
    1: [header("A"), header("B"), header(" ")],
    2: [
        header("A", 2, member_id=None),
        header(" C", 2, member_id="loser"),
        header("C ", 2, member_id="winner"),
    ],
    3: [header("D", 3), header("D", 3)],
}
LINE_LOADS = {
    1: [
        line("A", "10"),
        line("A", "10"),
        line("A", "1", service_line_number="01"),
        line(None),
    ],
    2: [line("A", None, 2), line("B", "9", 2), line("B", "10", 2)],
    3: [line("B", "5", 3, service_line_number=" ")],
}


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1, 2)])
def test_merge_keeps_latest_header_regardless_of_load_order(spark, warehouse, order):
    table = warehouse.silver.table(CURRENT_HEADERS)
    for load_number in order:
        merge_headers(
            table, make_table_df(spark, "claims_header", HEADER_LOADS[load_number])
        )
    first_ts, second_ts, third_ts = (
        load(load_number)["ingestion_timestamp"] for load_number in (1, 2, 3)
    )
    assert rows_of(
        table.read(), "claim_id", "member_id", "first_ingested", "last_ingested"
    ) == [
        ("A", None, first_ts, second_ts),
        ("B", "M1", first_ts, first_ts),
        ("C", "winner", second_ts, second_ts),
        ("D", "M1", third_ts, third_ts),
    ]


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1, 1)])
def test_merge_deduplicates_restated_lines_regardless_of_load_order(
    spark, warehouse, order
):
    table = warehouse.silver.table(CURRENT_LINES)
    for load_number in order:
        merge_lines(
            table, make_table_df(spark, "claims_lines", LINE_LOADS[load_number])
        )
    current_rows = rows_of(table.read(), "claim_id", "service_line_number", "line_paid")
    assert current_rows == [("A", "01", 1), ("A", "1", None), ("B", "1", 10)]


def test_merge_is_atomic_and_does_not_rewrite_unaffected_files(spark, warehouse):
    table = warehouse.silver.table(CURRENT_HEADERS)
    merge_headers(table, make_table_df(spark, "claims_header", HEADER_LOADS[1]))
    files_before = set(table.read().inputFiles())
    rows_before = rows_of(table.read())
    with pytest.raises(SPARK_ERRORS):
        merge_headers(
            table,
            make_failing_df(make_table_df(spark, "claims_header", HEADER_LOADS[2])),
        )
    assert rows_of(table.read()) == rows_before
    assert (
        merge_headers(table, make_table_df(spark, "claims_header", HEADER_LOADS[3]))
        == 1
    )
    assert files_before < set(table.read().inputFiles())


def test_mart_applies_corrections_and_late_arriving_rows(spark, warehouse):
    mart = IncrementalMart(warehouse.gold)

    def apply_batch(batch_id, headers, lines):
        mart.apply(
            IdempotencyKey(batch_id),
            make_table_df(spark, "claims_header", headers),
            make_table_df(spark, "claims_lines", lines),
        )
        return rows_of(
            mart.read(), "year_month", "claims_cnt", "paid_amount", "changed"
        )

    def in_month(month):
        return {"service_from_date": f"2025-{month}-01"}

    headers = [
        header("moves", **in_month("01")),
        header("stays", **in_month("02")),
        header("grows", **in_month("03")),
    ]
    lines = [
        line("moves", "1"),
        line("stays", "2"),
        line("grows", "3"),
        line("early", "4"),
    ]
    assert apply_batch("first", headers, lines) == [
        ("2025-01", 1, 1, True),
        ("2025-02", 1, 2, True),
        ("2025-03", 1, 3, True),
    ]

    headers = [
        header("moves", 2, **in_month("04")),
        header("stays", 2, **in_month("02")),
        header("early", 2, **in_month("04")),
    ]
    expected = [
        ("2025-02", 1, 2, False),
        ("2025-03", 1, 13, True),
        ("2025-04", 2, 5, True),
    ]
    assert apply_batch("second", headers, [line("grows", "10", 2)]) == expected
    assert apply_batch("second", headers, [line("grows", "10", 2)]) == expected


def test_refresh_backfills_payer_key_for_newly_configured_payer(spark, warehouse):
    headers_df = make_table_df(
        spark, "claims_header", [header("A", payer_type="Self Funded")]
    )
    IncrementalMart(warehouse.gold).apply(
        IdempotencyKey("first"),
        headers_df,
        make_table_df(spark, "claims_lines", [line("A")]),
    )
    assert rows_of(warehouse.gold[CURRENT_MART], "payer_key") == [(None,)]
    IncrementalMart(warehouse.gold, payers=["Self Funded"]).refresh()
    assert rows_of(
        warehouse.gold[CURRENT_MART].selectExpr("payer_key = sha2('Self Funded', 256)")
    ) == [(True,)]


def test_apply_load_is_idempotent(spark, warehouse):
    bronze_tables = {
        "claims_header": sum(HEADER_LOADS.values(), []),
        "claims_lines": sum(LINE_LOADS.values(), []),
    }
    for name, df in make_table_dfs(spark, bronze_tables).items():
        warehouse.bronze.table(name).write(df)
    for batch in ("load-1", "latest", "load-1"):
        apply_load(Run(warehouse), batch)
    assert rows_of(warehouse.gold[CURRENT_MART], "claims_cnt", "paid_amount") == [
        (2, 26)
    ]
    assert rows_of(warehouse.silver[CURRENT_HEADERS], "claim_id") == [
        ("A",),
        ("B",),
        ("D",),
    ]
