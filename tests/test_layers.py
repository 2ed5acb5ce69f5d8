"""Tests for the bronze, silver and gold jobs: lineage, write modes, validation, run logging and failure recovery."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from claimloom.errors import EmptyBatchError, MissingColumnsError, MissingTableError
from claimloom.model.star import GOLD_TABLES
from claimloom.plans.bronze import (
    BRONZE_TABLES,
    unpivot_code_tables,
    ingest_to_bronze,
    build_ingestion_summary,
    latest_batch_by_table,
    run_bronze,
)
from claimloom.plans.gold import LINEAGE_COLUMNS, build_gold, run_gold
from claimloom.plans.runs import MAX_ERROR_LENGTH, Run, Step
from claimloom.plans.silver import (
    backfill,
    run_silver,
    silver_header_gate,
    silver_members,
)
from claimloom.plans.workflow import get_attempt_history, refresh_claim_facts, run_all
from claimloom.quality.checks import dq_duplicate_grain
from claimloom.session import run_concurrently
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import CODE_TABLES
from claimloom.sources.warehouse import Warehouse
from tests import samples
from tests.comparison import SPARK_ERRORS, rows_of
from tests.samples import (
    make_failing_df,
    make_table_df,
    make_table_dfs,
    header,
    line,
    make_single_claim_tables,
)

TWO_LOADS = [
    line("A"),
    line(None),
    line(" B ", number=2, procedure_code=" p1"),
    line("", number=2),
    line("", number=2),
]


@pytest.fixture
def two_loads(spark):
    return make_table_dfs(spark, {"claims_lines": TWO_LOADS})


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return samples.write_csv_files(
        tmp_path_factory.mktemp("delivery"), make_single_claim_tables(), lineage=False
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory, delivery):
    """Run the full pipeline on the sample CSV files and return the completed run."""
    run = Run(Warehouse(spark, str(tmp_path_factory.mktemp("finished"))), "first")
    run_all(run, delivery)
    return run


def gold_rows(warehouse):
    return {
        name: rows_of(warehouse.gold[name].drop(*LINEAGE_COLUMNS, "bronze_run_id"))
        for name in GOLD_TABLES
    }


def test_bronze_appends_by_default_and_is_idempotent_per_run(warehouse, delivery):
    def ingest_lines(run_id, **options):
        summary_df = run_bronze(
            Run(warehouse, run_id),
            delivery,
            tables=["claims_lines"],
            count_rows=True,
            **options,
        )
        return summary_df.first().row_count

    assert [
        ingest_lines("a"),
        ingest_lines("b"),
        ingest_lines("a"),
        ingest_lines("c", mode="overwrite"),
    ] == [2, 4, 4, 2]
    bronze_rows = rows_of(
        warehouse.bronze["claims_lines"], "claim_id", "run_id", "source_file"
    )
    assert bronze_rows == [
        (" ", "c", "claims_lines.csv"),
        ("C1", "c", "claims_lines.csv"),
    ]
    assert rows_of(warehouse.run_log.read(), "run_id", "rows_read", "rows_written") == [
        (run_id, 2, 2) for run_id in "abc"
    ]


def test_bronze_normalizes_column_names_and_preserves_values(warehouse, tmp_path):
    for name in CODE_TABLES:
        (tmp_path / f"{name}.csv").write_text(
            "Place of Service Code(s), LONG  Text \n 02,é \n,\n", encoding="utf-8"
        )
    run = Run(warehouse, "sheets")
    run_bronze(run, str(tmp_path), tables=CODE_TABLES)
    unpivoted_df = unpivot_code_tables(warehouse.bronze).filter(
        "code_set = 'ref_place_of_service' AND code IS NOT NULL"
    )
    assert rows_of(unpivoted_df) == [
        ("ref_place_of_service", "place_of_service_code", " 02", "long_text", "é ")
    ]
    summary_rows = rows_of(build_ingestion_summary(run, CODE_TABLES))
    assert summary_rows == [
        (name, "sheets", "SUCCESS", 2, 2, 2, 5) for name in sorted(CODE_TABLES)
    ]


def test_bronze_can_be_partitioned(spark, warehouse):
    table = warehouse.bronze.table("lines")
    df = samples.make_df_from_tuples(spark, [("A",)], "claim_id string")
    for run_id in ("007", "a/b=c"):
        ingest_to_bronze(
            df,
            table,
            run_id,
            datetime(2026, 2, 1),
            "lines.csv",
            partition_by=["run_id"],
        )
    assert rows_of(table.read(), "run_id") == [("007",), ("a/b=c",)]


def test_replace_mode_overwrites_only_redelivered_batches(warehouse, tmp_path):
    def ingest_lines(run_id, source_dir):
        run = Run(warehouse, run_id)
        run_bronze(run, source_dir, "replace", ["claims_lines"])
        return run.log().first().rows_written, "".join(
            row[0] for row in rows_of(warehouse.bronze["claims_lines"])
        )

    def write_lines_csv(subdir, *lines, lineage=False):
        return samples.write_csv_files(
            tmp_path / subdir, {"claims_lines": lines}, lineage
        )

    assert ingest_lines(
        "1", write_lines_csv("history", line("A"), line("B", number=2), lineage=True)
    ) == (2, "AB")
    assert ingest_lines("2", write_lines_csv("inbox", line("C"))) == (1, "ABC")
    assert ingest_lines("3", str(tmp_path / "inbox")) == (1, "ABC")
    assert ingest_lines("4", write_lines_csv("inbox", line("D"), line("E"))) == (
        2,
        "ABCDE",
    )
    assert ingest_lines(
        "5", write_lines_csv("correction", line("F", number=2), lineage=True)
    ) == (1, "ACDEF")


def test_full_run_keeps_earlier_batches_and_uses_payer_and_membership_files(
    warehouse, delivery, tmp_path
):
    run_bronze(Run(warehouse, "january"), delivery)
    claim_tables = {
        "claims_header": [header("C2", payer_type="Self Funded")],
        "claims_lines": [line("C2")],
    }
    source_dir = samples.write_csv_files(
        tmp_path, make_single_claim_tables() | claim_tables, lineage=False
    )
    (tmp_path / "payers.csv").write_text("Payer ID,Payer Name\n6, Self Funded\n")
    csv_lines = [
        "member_id,payer_type,Date_ID",
        " M1,Self Funded,2025-07-01",
        "M1,Other,2025-08-01",
        "M9,,2025-07-01",
    ]
    (tmp_path / "membership_month.csv").write_text("\n".join(csv_lines))
    run_all(Run(warehouse, "february"), source_dir)

    def collect_with_payer_type(table_name, column):
        joined_df = warehouse.gold[table_name].join(
            warehouse.gold["dim_payers"].drop("payer_id"), "payer_key", "left"
        )
        return rows_of(joined_df, "payer_type", column)

    assert collect_with_payer_type("mart_payer_month", "paid_amount") == [
        ("Medicaid", 527),
        ("Self Funded", 10),
    ]
    assert collect_with_payer_type("fact_membership", F.month("year_month_date")) == [
        (None, 8),
        ("Self Funded", 7),
    ]
    assert rows_of(warehouse.gold["fact_membership"], "payer_id") == [(None,), (6,)]


def test_latest_batch_by_table_requires_all_tables_and_lineage_columns(spark):
    tables = make_table_dfs(spark, make_single_claim_tables())
    with pytest.raises(MissingColumnsError):
        latest_batch_by_table(
            spark, tables | {"members": tables["members"].drop("run_id")}
        )
    with pytest.raises(MissingTableError):
        latest_batch_by_table(
            spark, {name: df for name, df in tables.items() if name != "providers"}
        )


def test_valid_and_rejected_headers_are_written_to_separate_tables(spark, warehouse):
    headers = [header("A"), header("B", member_id=" "), header("")]
    silver_header_gate(
        spark, make_table_dfs(spark, {"claims_header": headers}), warehouse.root
    )
    assert rows_of(warehouse.silver["claims_header_clean"], "claim_id") == [("A",)]
    assert rows_of(warehouse.silver["claims_header_rejects"], "claim_id") == [
        ("",),
        ("B",),
    ]


def test_silver_members_include_lineage_columns(spark, warehouse):
    silver_members(
        spark, make_table_dfs(spark, make_single_claim_tables()), warehouse.root
    )
    member = warehouse.silver["members"].first()
    step = warehouse.run_log.read().first()
    assert (member.silver_run_id, member.bronze_run_id) == (step.run_id, "load-1")
    assert (
        0 <= (step.start_time - member.silver_processed_timestamp).total_seconds() < 60
    )


def test_duplicate_grain_check_records_one_issue_per_affected_table(spark, warehouse):
    tables = {
        "claims_header": [header("A")],
        "claims_lines": [line("A"), line("B")] * 2,
    }
    dq_duplicate_grain(spark, make_table_dfs(spark, tables), warehouse.root)
    issues = rows_of(
        warehouse.issues.read(), "issue_type", "table_name", "record_count"
    )
    assert issues == [("DUPLICATE_GRAIN", "claims_lines", 2)]


def test_missing_source_file_is_logged_and_aborts_pipeline(warehouse, tmp_path):
    tables = {
        name: rows
        for name, rows in make_single_claim_tables().items()
        if name != "providers"
    }
    with pytest.raises(MissingTableError):
        run_all(
            Run(warehouse), samples.write_csv_files(tmp_path / "incomplete", tables)
        )
    assert rows_of(warehouse.run_log.read(), "layer", "target", "status") == [
        ("bronze", "providers", "FAILED")
    ]
    assert [list(layer) for layer in warehouse.layers.values()] == [[], [], []]


def test_silver_overwrites_clean_lines_and_appends_rejects(warehouse, two_loads):
    run_silver(Run(warehouse, "s1"), two_loads, copies=())
    clean_rows = rows_of(
        warehouse.silver["claims_clean"],
        "claim_id",
        "procedure_code",
        "silver_run_id",
        "bronze_run_id",
    )
    assert clean_rows == [("B", "P1", "s1", "load-2")]

    run_silver(Run(warehouse, "s2"), two_loads, batch="load-1", copies=())
    assert rows_of(warehouse.silver["claims_clean"], "claim_id") == [("A",)]
    rejected_rows = rows_of(
        warehouse.silver["claims_rejects"], "silver_run_id", "reject_reason"
    )
    assert rejected_rows == [
        (run_id, "MISSING_REQUIRED_KEY") for run_id in ("s1", "s1", "s2")
    ]
    log_rows = rows_of(
        warehouse.run_log.read(), "batch", "rows_read", "rows_written", "rows_rejected"
    )
    assert log_rows == [("load-1", 2, 1, 1), ("load-2", 3, 1, 2)]


def test_silver_append_is_idempotent_per_batch(warehouse, two_loads):
    for batch in ("load-1", "load-2", "load-1"):
        run_silver(Run(warehouse), two_loads, batch, "append", copies=())
    assert rows_of(warehouse.silver["claims_clean"], "claim_id") == [("A",), ("B",)]


def test_silver_append_copies_tables_incrementally(spark, warehouse):
    def copy_and_count_written(lines):
        run = Run(warehouse)
        run_silver(
            run,
            make_table_dfs(spark, {"claims_lines": lines}),
            mode="append",
            copies=["claims_lines"],
        )
        assert warehouse.silver["claims_lines"].count() == len(lines)
        return run.log().filter("target = 'claims_lines'").first().rows_written

    lines_with_late_row = [*TWO_LOADS, line("Z")]
    assert list(
        map(
            copy_and_count_written,
            [TWO_LOADS[:2], TWO_LOADS, TWO_LOADS, lines_with_late_row],
        )
    ) == [2, 3, 0, 6]


def test_backfill_replaces_only_requested_batches(spark, warehouse, two_loads):
    first_run = Run(warehouse, "all")
    backfill(first_run, two_loads["claims_lines"])
    assert rows_of(first_run.log(), "batch", "rows_written", "rows_rejected") == [
        ("load-1", 1, 1),
        ("load-2", 1, 2),
    ]
    backfill(
        Run(warehouse, "again"),
        make_table_df(spark, "claims_lines", [line("X"), line("Y", number=2)]),
        ["load-1"],
    )
    assert rows_of(warehouse.silver["claims_clean"], "claim_id", "silver_run_id") == [
        ("B", "all"),
        ("X", "again"),
    ]
    with pytest.raises(EmptyBatchError):
        backfill(Run(warehouse), two_loads["claims_lines"], ["load-9"])


def test_silver_raises_and_logs_failure_on_invalid_input(warehouse, two_loads):
    lines_df = two_loads["claims_lines"]
    cases = {
        MissingTableError: {},
        MissingColumnsError: {"claims_lines": lines_df.drop("ingestion_timestamp")},
        EmptyBatchError: {"claims_lines": lines_df.limit(0)},
    }
    for error, bronze in cases.items():
        with pytest.raises(error):
            run_silver(Run(warehouse), bronze)
    assert (
        rows_of(warehouse.run_log.read(), "status") == [("FAILED",)] * 3
        and list(warehouse.silver) == []
    )


def test_full_run_writes_and_logs_every_table(finished):
    written_tables = {
        (name, table)
        for name, layer in finished.warehouse.layers.items()
        for table in layer
    }
    assert {("bronze", name) for name in BRONZE_TABLES} | {
        ("gold", name) for name in GOLD_TABLES
    } < written_tables
    logged_tables = set(
        rows_of(
            finished.log().filter("status = 'SUCCESS' AND end_time >= start_time"),
            "layer",
            "target",
        )
    )
    assert written_tables - logged_tables == {("silver", "claims_rejects")}


def test_gold_steps_log_sources_and_rows_read(finished):
    log_by_target = {
        step.target: (step.source, step.rows_read)
        for step in finished.log().filter("layer = 'gold'").collect()
    }
    assert all(rows_read for _, rows_read in log_by_target.values())
    assert log_by_target["dim_payers"] == ("payers", 5)
    assert log_by_target["bridge_claim_diagnosis"] == (
        "claims_diagnosis, fact_claim_header, dim_diagnosis_codes",
        5,
    )
    assert log_by_target["fact_claim_line"] == (
        "claims_clean, fact_claim_header, dim_procedures_codes, dim_revenue_codes",
        1,
    )


def test_missing_claim_type_column_produces_null_flags(spark, warehouse):
    tables = make_table_dfs(spark, make_single_claim_tables())
    data = ClaimsData(
        tables | {"claims_header": tables["claims_header"].drop("claim_type")}
    )
    build_gold(Run(warehouse), data, ["fact_claim_header", "fact_claim_line_view"])
    assert [
        rows_of(df, "claim_type", "is_rx_claim") for df in warehouse.gold.values()
    ] == [[(None, None)]] * 2


def test_multiple_diagnoses_do_not_fan_out_claim_amounts(finished):
    gold = finished.warehouse.gold
    claim_rows = rows_of(
        gold["fact_claim_header_view"],
        "MEMBER_AGE",
        "RENDERING_NPI",
        "LINE_CHARGE",
        "LINE_PAID",
    )
    assert claim_rows == [(39, "0012", Decimal(850), Decimal(527))]
    assert rows_of(
        gold["mart_payer_month"], "year_month", "claims_cnt", "unpaid_amount"
    ) == [("2025-03", 1, 323)]
    assert gold["bridge_claim_diagnosis"].count() == 5
    assert rows_of(gold["fact_membership"], "year_month_date") == [
        (date(2025, 1, 1),),
        (date(2025, 2, 1),),
    ]
    assert gold["dim_providers"].first().provider_name == 'Doe, "Jo"\nClinic'


def test_resuming_completed_run_is_noop_and_new_run_reproduces_gold(finished, delivery):
    warehouse = finished.warehouse
    expected_gold = gold_rows(finished.warehouse)
    run_all(Run(warehouse, finished.run_id), delivery)
    assert set(rows_of(finished.log(), "attempt")) == {(1,)}
    second_run = Run(warehouse, "second")
    run_all(second_run, delivery)
    assert gold_rows(warehouse) == expected_gold
    lineage = rows_of(
        warehouse.gold["fact_claim_line"], "bronze_run_id", *LINEAGE_COLUMNS
    )
    assert lineage == [("second", "second", second_run.started)]


def test_gold_raises_on_invalid_input_before_writing(finished, warehouse):
    silver = dict(finished.warehouse.silver)
    invalid_dates_df = silver["claims_header"].withColumn(
        "service_from_date", F.lit("unknown")
    )
    cases = [
        (
            MissingTableError,
            {name: df for name, df in silver.items() if name != "ref_hcpcs"},
            "all",
        ),
        (EmptyBatchError, silver, "no such run"),
        (EmptyBatchError, silver | {"claims_header": invalid_dates_df}, "latest"),
    ]
    for error, tables, batch in cases:
        with pytest.raises(error):
            run_gold(Run(warehouse), tables, batch)
    assert (
        rows_of(warehouse.run_log.read(), "status") == [("FAILED",)] * 3
        and list(warehouse.gold) == []
    )


def test_gold_append_reads_only_current_run_rows(spark, warehouse):
    data = ClaimsData(make_table_dfs(spark, make_single_claim_tables()))
    table_names = ["dim_members", "fact_claim_header_view", "mart_payer_month"]
    for run_id in "ab":
        build_gold(Run(warehouse, run_id), data, table_names, "append")
    assert rows_of(
        warehouse.gold["mart_payer_month"], "gold_run_id", "paid_amount"
    ) == [("a", 527), ("b", 527)]


def test_duplicate_keys_are_recorded_without_failing_the_run(spark, warehouse):
    headers = [header("C1"), header("C1", 2), header("C2"), header("C2 "), header("C3")]
    data = ClaimsData(
        make_table_dfs(spark, make_single_claim_tables() | {"claims_header": headers})
    )
    for _ in range(2):
        build_gold(Run(warehouse, "g1"), data, ["fact_claim_header", "fact_claim_line"])
    issues = rows_of(
        warehouse.issues.read(),
        "gold_run_id",
        "issue_type",
        "table_name",
        "record_count",
    )
    assert issues == [("g1", "DUPLICATE_GRAIN", "fact_claim_header", 2)]
    assert warehouse.gold["fact_claim_header"].count() == 3


def test_dimension_without_natural_key_column_is_skipped(spark, warehouse):
    tables = make_table_dfs(spark, make_single_claim_tables())
    tables |= {
        "ref_hcpcs": tables["ref_hcpcs"].drop("hcpc"),
        "members": tables["members"].drop("birth_date"),
    }
    build_gold(
        Run(warehouse),
        ClaimsData(tables),
        ["dim_procedures_codes", "dim_members", "fact_claim_line"],
    )
    assert list(warehouse.gold) == ["dim_members", "fact_claim_line"]
    assert rows_of(warehouse.gold["fact_claim_line"], "procedure_code_key") == [(None,)]
    assert rows_of(warehouse.gold["dim_members"], "gender", "age") == [("F", None)]


def test_run_resumes_from_failed_step(spark, warehouse):
    tables = make_table_dfs(spark, make_single_claim_tables())
    with pytest.raises(SPARK_ERRORS):
        refresh_claim_facts(
            Run(warehouse, "r"),
            tables | {"claims_header": make_failing_df(tables["claims_header"])},
        )
    assert list(warehouse.gold) == []
    for _ in range(2):
        refresh_claim_facts(Run(warehouse, "r"), tables)
    assert rows_of(get_attempt_history(Run(warehouse, "r"))) == [
        (1, "claims_clean", "SUCCESS", 1, 1),
        (1, "claims_rejects", "SUCCESS", 1, 1),
        (1, "fact_claim_header", "FAILED", 0, 1),
        (2, "fact_claim_header", "SUCCESS", 1, 1),
        (2, "fact_claim_line", "SUCCESS", 1, 1),
    ]
    assert warehouse.silver["claims_rejects"].count() == 1


def test_retry_after_failed_clean_write_does_not_duplicate_rejects(
    warehouse, two_loads
):
    with patch(
        "claimloom.plans.silver.store_clean", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        run_silver(Run(warehouse, "r"), two_loads, copies=())
    assert list(warehouse.silver) == ["claims_rejects"]
    run_silver(Run(warehouse, "r"), two_loads, copies=())
    assert warehouse.silver["claims_rejects"].count() == 2
    assert rows_of(warehouse.run_log.read(), "status", "rows_rejected") == [
        ("FAILED", None),
        ("SUCCESS", 2),
    ]


def test_long_error_messages_are_truncated(warehouse):
    run = Run(warehouse)
    with pytest.raises(RuntimeError), run.logging_failure(
        Step("gold", "silver", "anything")
    ):
        raise RuntimeError("a long\nstory " * 1000)
    message = run.log().first().error_message
    assert len(message) == MAX_ERROR_LENGTH and message.startswith(
        "RuntimeError: a long\nstory"
    )


def test_pending_jobs_are_skipped_after_failure(spark):
    jobs = [Mock(), Mock(side_effect=OSError("broken")), Mock()]
    with pytest.raises(OSError):
        run_concurrently(spark, jobs, at_once=1)
    assert [job.called for job in jobs] == [True, True, False]
