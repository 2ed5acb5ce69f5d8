"""Tests that deliberately corrupt warehouse tables and check that validation detects it."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimloom.plans.runs import Run
from claimloom.quality.dashboards import gold_dashboard_validation
from claimloom.quality.report import (
    get_failed_checks,
    publish_report,
    build_validation_checks,
    validation_report_export,
)
from claimloom.quality.validation import (
    LINEAGE,
    build_row_count_tables,
    compare_row_counts,
    reconcile_money,
)
from claimloom.reports import rankings
from tests.comparison import rows_of, count_shuffled_rows
from tests.samples import make_table_dfs, line, make_single_claim_tables


@pytest.fixture
def bronze(spark, warehouse):
    """Return bronze tables that have been processed through the silver and gold layers."""
    lines = [
        line("C1", "1"),
        line("C1", "1"),
        line(None, "10"),
        line("orphan", "100", run_id="<b>&"),
    ]
    tables = make_table_dfs(spark, make_single_claim_tables() | {"claims_lines": lines})
    build_row_count_tables(Run(warehouse), tables, "mart_payer_month")
    return tables


def test_amounts_reconcile_when_reruns_append_duplicate_rejects(warehouse, bronze):
    build_row_count_tables(Run(warehouse), bronze)
    assert warehouse.silver["claims_rejects"].count() == 2
    assert rows_of(
        reconcile_money(warehouse, bronze)
        .filter("measure = 'line_paid'")
        .drop("measure")
    ) == [
        ("<b>&", 100, 0, 100, 100, 100, 0, True),
        ("load-1", 12, 10, 2, 2, 0, 2, True),
    ]


@pytest.mark.parametrize("load_id", ["load-1", "replacement"])
def test_rejects_from_replaced_load_are_ignored(spark, warehouse, bronze, load_id):
    corrected_tables = bronze | make_table_dfs(
        spark, {"claims_lines": [line("C1", run_id=load_id)]}
    )
    build_row_count_tables(Run(warehouse), corrected_tables, "mart_payer_month")
    assert warehouse.silver["claims_rejects"].count() == 1
    assert (
        rows_of(get_failed_checks(build_validation_checks(warehouse, corrected_tables)))
        == []
    )


def test_report_flags_missing_rows_and_altered_amounts(warehouse, bronze, tmp_path):
    fact = warehouse.gold.table("fact_claim_line")
    mart = warehouse.gold.table("mart_payer_month")
    fact.write(fact.read().filter("claim_id <> 'orphan'"))
    mart.write(mart.read().withColumn("paid_amount", F.expr("paid_amount + 0.01")))
    path, checks_df = publish_report(Run(warehouse), str(tmp_path / "reports"), bronze)
    assert rows_of(get_failed_checks(checks_df), "section", "subject", "measure") == [
        ("mart", "mart_payer_month", "line_paid"),
        *(
            ("money", "<b>&", measure)
            for measure in ("line_allowed", "line_charge", "line_paid")
        ),
        ("rows", "claims_lines", "rows"),
    ]
    html = Path(path).read_text()
    assert "5 checks failed" in html and "&lt;b&gt;&amp;" in html and "<b>" not in html


@pytest.mark.parametrize(
    ("layer", "place", "measure"), [("silver", 0, "silver_rows"), ("gold", 1, "rows")]
)
def test_row_count_check_detects_one_missing_row_in_each_table(
    warehouse, bronze, layer, place, measure
):
    for table_names in LINEAGE.values():
        table = warehouse.layers[layer].table(table_names[place])
        table.write(table.read().offset(1))
    failed_df = get_failed_checks(build_validation_checks(warehouse, bronze)).filter(
        F.col("measure") == measure
    )
    assert rows_of(failed_df.selectExpr("subject", "expected - actual")) == [
        (name, 1) for name in sorted(LINEAGE)
    ]


def test_gold_rankings_match_source_until_gold_is_corrupted(
    spark, awkward_dir, warehouse
):
    def get_diagnosis_ranking(source):
        rankings_df = gold_dashboard_validation(spark, source, warehouse.root)
        return rows_of(
            rankings_df.filter("ranking = 'diagnosis_charge'").drop("ranking")
        )

    source_ranking = rows_of(
        rankings.top_diagnoses_by_charge(spark, awkward_dir).drop("long_description")
    )
    assert get_diagnosis_ranking(awkward_dir) == source_ranking
    lines = warehouse.gold.table("fact_claim_line")
    lines.write(lines.read().filter("claim_id <> 'C0' OR line_charge <> 100"))
    assert (
        get_diagnosis_ranking(warehouse.gold.path) != source_ranking
        and lines.version().number == 2
    )


def test_missing_table_is_reported_without_raising(warehouse, bronze, tmp_path):
    warehouse.gold.table("fact_claim_line").drop()
    mismatches_df = compare_row_counts(warehouse, bronze).filter("status <> 'MATCH'")
    assert rows_of(mismatches_df) == [("claims_lines", 4, 1, 3, None, None, "MISSING")]
    _, checks_df = publish_report(Run(warehouse), str(tmp_path / "reports"), bronze)
    failed_checks = rows_of(get_failed_checks(checks_df), "subject", "status")
    assert failed_checks == [
        ("claims_lines", "MISSING"),
        ("fact_claim_line", "MISSING"),
    ]


def test_correct_build_of_edge_case_data_passes_validation(
    spark, awkward_dir, tmp_path
):
    checks_df = validation_report_export(spark, awkward_dir, str(tmp_path))
    [html] = (path.read_text() for path in tmp_path.glob("reports/*.html"))
    assert (
        get_failed_checks(checks_df).isEmpty() and "Every cent is accounted for" in html
    )
    assert html.count("<tr class=") == checks_df.count()


def test_reconciliation_shuffles_each_claim_id_once_across_loads(
    spark, warehouse, bronze, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    row_ids = F.explode(F.sequence(F.lit(0), F.lit(19_999)))
    key_columns = {
        "claim_id": F.expr("string(id div 4)"),
        "bronze_run_id": F.expr("string(id % 4)"),
    }
    lines, claims = (
        warehouse.gold.table(name) for name in ("fact_claim_line", "fact_claim_header")
    )
    lines.write(
        lines.read()
        .filter("claim_id = 'C1'")
        .limit(1)
        .withColumn("id", row_ids)
        .withColumns(key_columns)
    )
    claims.write(spark.range(5000).selectExpr("string(id) AS claim_id"))
    totals = []

    def reconcile():
        paid_df = reconcile_money(warehouse, bronze).filter(
            "measure = 'line_paid' AND gold_total > 0"
        )
        totals.extend(
            rows_of(paid_df, "run_id", "gold_total", "orphan_total", "mart_total")
        )

    assert count_shuffled_rows(spark, reconcile) < 11_000 and totals == [
        (load, 5000, 0, 5000) for load in "0123"
    ]


def test_reconciliation_uses_stored_headers_even_when_line_keys_disagree(
    spark, warehouse, bronze
):
    warehouse.gold.table("fact_claim_header").write(
        spark.sql("VALUES 'orphan', 'orphan', NULL AS claims(claim_id)")
    )
    paid_df = reconcile_money(warehouse, bronze).filter("measure = 'line_paid'")
    assert rows_of(
        paid_df, "run_id", "gold_total", "orphan_total", "mart_total", "balanced"
    ) == [
        ("<b>&", 100, 100, 200, False),
        ("load-1", 2, 0, 0, False),
    ]
