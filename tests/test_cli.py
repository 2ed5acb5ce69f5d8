"""End-to-end CLI tests covering the monthly warehouse workflow."""

from __future__ import annotations

import shlex

import pytest

from claimloom import catalog, cli
from claimloom.plans.gold import gold_mart_payer_month
from claimloom.plans.incremental import CURRENT_MART
from tests import samples
from tests.comparison import rows_of
from tests.samples import header, line


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command_line):
        exit_code = cli.main(shlex.split(command_line))
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_reports_command_lists_all_reports(command):
    exit_code, output = command("reports")
    assert exit_code == 0 and [
        output_line.split()[0] for output_line in output.splitlines()
    ] == list(catalog.reports())


def test_missing_input_table_exits_with_error(command, warehouse):
    exit_code, output = command(f"silver --warehouse {warehouse.root}")
    assert exit_code == 1 and "Table not found: claims_lines" in output


def test_pipeline_runs_end_to_end(spark, command, warehouse, tmp_path):
    source_dir = samples.write_csv_files(
        tmp_path / "delivery", samples.make_single_claim_tables()
    )
    samples.write_tables(
        tmp_path / "inbox" / "claims_header", {"claims_header": [samples.header("C9")]}
    )
    steps = {
        f"bronze --source {source_dir} --count-rows": "ref_hcpcs",
        "silver --run-id january": "load-1",
        "backfill --load load-1": "claims_clean",
        "gold --batch latest": "mart_payer_month",
        "merge": "claims_header_current",
        f"validate --to {tmp_path}/reports": ".html",
        "publish --database monthly": "527.00",
        f"export --to {tmp_path}/export": "527.00",
        f"stream late-claims --inbox {tmp_path}/inbox": "",
        "tidy --compact silver.claims_rejects": "claims_rejects/_writes/write_id=",
        "sql 'SELECT sum(line_paid) FROM fact_claim_line JOIN silver_claims_header USING (claim_id)'": "527.00",
        "log --view health": "late_claims_by_week",
    }
    for step, expected in steps.items():
        exit_code, output = command(f"--show 100 {step} --warehouse {warehouse.root}")
        assert exit_code == 0 and expected in output, step

    report_command = f"report top_diagnoses_by_charge --tables {warehouse.silver.path}"
    assert command(f"{report_command} --set limit=2 --output {tmp_path}/top")[0] == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/top"), "line_charge") == [(850,)] * 2
    exit_code, output = command(f"{report_command} --set colour=red")
    assert exit_code == 1 and "limit" in output

    bridge = warehouse.gold.table("bridge_claim_diagnosis")
    bridge.write(bridge.read().offset(1))
    exit_code, output = command(
        f"validate --to {tmp_path}/reports --warehouse {warehouse.root}"
    )
    assert exit_code == 1 and "1 checks failed" in output


@pytest.mark.parametrize("job", ["merge", "stream mart --inbox {}"])
def test_current_mart_reflects_header_updates(spark, command, warehouse, tmp_path, job):
    loads = [
        {"claims_header": [header("A")], "claims_lines": [line("A", "1")]},
        {"claims_header": [header("B", 2)], "claims_lines": [line("B", "100", 2)]},
        {"claims_header": [header("A", 3, payer_type="Medicare")]},
    ]
    for load_index, tables in enumerate(loads):
        source_dir = samples.write_csv_files(
            tmp_path / f"delivery-{load_index}", tables
        )
        for name, rows in tables.items():
            samples.write_tables(
                tmp_path / "inbox" / name / str(load_index), {name: rows}
            )
        for step in (
            f"bronze --source {source_dir} --tables {' '.join(tables)}",
            job.format(tmp_path / "inbox"),
        ):
            assert command(f"{step} --warehouse {warehouse.root}")[0] == 0
        rebuilt_df = gold_mart_payer_month(spark, warehouse.bronze)
        assert rows_of(warehouse.gold[CURRENT_MART], *rebuilt_df.columns) == rows_of(
            rebuilt_df
        )
    assert rows_of(warehouse.gold[CURRENT_MART], "paid_amount") == [(1,), (100,)]
