"""Single-page HTML report of the cross-layer validation checks, used to sign off a refresh."""

from __future__ import annotations

import html
import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.measures import MONEY_TOTAL_TYPE, money_total
from claimloom.operators.columns import union_by_name, union_with_label
from claimloom.plans.runs import Run
from claimloom.quality.validation import (
    build_row_count_tables,
    compare_row_counts,
    compute_expected_gold_counts,
    reconcile_money,
)
from claimloom.session import checkpoint
from claimloom.sources.constants import create_literal_df
from claimloom.sources.files import Folder
from claimloom.sources.warehouse import Source, Warehouse, open_tables

logger = logging.getLogger(__name__)

SECTIONS = {
    "rows": "Row counts: silver against the delivered rows less rejects, and gold against what silver must give.",
    "mart": "Mart: the lines that join a claim, against the stored payer-month mart.",
    "money": "Money per load: delivered amounts, against rejects, orphans and the lines that reach the mart.",
}

_HTML_HEADER = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"><title>Claims validation report</title>
<style>
body { font-family: sans-serif; margin: 2rem }
table { border-collapse: collapse }
th, td { border-bottom: 1px solid #ccc; padding: .3rem .8rem; text-align: left }
.number { text-align: right; font-variant-numeric: tabular-nums }
.DIFFERS, .MISSING { font-weight: bold }
</style></head><body><h1>Claims validation report</h1>
"""


def _build_row_count_checks(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    counts = compare_row_counts(warehouse, bronze).join(
        compute_expected_gold_counts(warehouse, bronze), "table_name"
    )
    checks = counts.selectExpr(
        "table_name AS subject",
        """stack(2, 'silver_rows', bronze_rows - rejected_rows, silver_rows, 'rows', row_count, gold_rows)
            AS (measure, expected, actual)""",
    )
    expected, actual = (
        F.col(name).cast(MONEY_TOTAL_TYPE) for name in ("expected", "actual")
    )
    status = (
        F.when(expected == actual, "MATCH")
        .when(expected != actual, "DIFFERS")
        .otherwise("MISSING")
    )
    return checks.withColumns(
        {"expected": expected, "actual": actual, "status": status}
    )


def _build_load_checks(reconciliation: DataFrame) -> DataFrame:
    return reconciliation.select(
        F.col("run_id").alias("subject"),
        "measure",
        F.col("bronze_total").alias("expected"),
        (F.col("rejected_total") + F.col("orphan_total") + F.col("mart_total"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("actual"),
        F.when(F.col("balanced"), "MATCH").otherwise("DIFFERS").alias("status"),
    )


def _build_mart_checks(reconciliation: DataFrame, mart: DataFrame) -> DataFrame:
    stored = mart.selectExpr(
        "billed_amount AS line_charge", "line_allowed", "paid_amount AS line_paid"
    )
    return (
        union_by_name(
            [
                reconciliation.select("measure", "mart_total"),
                stored.unpivot([], None, "measure", "stored_total"),
            ]
        )
        .groupBy(F.lit("mart_payer_month").alias("subject"), "measure")
        .agg(
            money_total("mart_total").alias("expected"),
            money_total("stored_total").alias("actual"),
        )
        .withColumn(
            "status",
            F.when(F.col("expected") == F.col("actual"), "MATCH").otherwise("DIFFERS"),
        )
    )


def build_validation_checks(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return one row per check with its section, subject, measure, expected and actual values, and status.

    If a table required for financial reconciliation is missing, it is reported in place of those checks.
    """
    bronze = warehouse.bronze if bronze is None else bronze
    required_tables = [
        (bronze, ["claims_lines"]),
        (warehouse.silver, ["claims_clean", "claims_rejects"]),
        (warehouse.gold, ["fact_claim_header", "fact_claim_line", "mart_payer_month"]),
    ]
    sections = {"rows": _build_row_count_checks(warehouse, bronze)}
    if missing := [
        name for layer, names in required_tables for name in names if name not in layer
    ]:
        rows = (
            {"subject": name, "measure": "table", "status": "MISSING"}
            for name in missing
        )
        sections["money"] = create_literal_df(
            warehouse.spark, rows, "subject string, measure string, status string"
        )
    else:
        totals = checkpoint(reconcile_money(warehouse, bronze))
        sections |= {
            "mart": _build_mart_checks(totals, warehouse.gold["mart_payer_month"]),
            "money": _build_load_checks(totals),
        }
    return union_with_label(sections, "section")


def get_failed_checks(checks: DataFrame) -> DataFrame:
    """Return the failed checks, which should block a release."""
    return checks.filter(F.col("status") != "MATCH")


def _render_html(checks: DataFrame) -> Iterator[str]:
    """Stream the HTML in chunks, never holding it all in memory. Its size scales with load count, not data volume."""
    yield _HTML_HEADER
    num_failed = get_failed_checks(checks).count()
    yield (
        f'<p class="DIFFERS">{num_failed} checks failed.</p>\n'
        if num_failed
        else "<p>Every cent is accounted for.</p>\n"
    )
    for section, title in SECTIONS.items():
        yield f"<h2>{html.escape(title)}</h2>\n<table><tr><th>Subject</th><th>Measure</th>"
        yield '<th class="number">Expected</th><th class="number">Actual</th><th>Status</th></tr>\n'
        number_format = ",.0f" if section == "rows" else ",.2f"
        for check in (
            checks.filter(F.col("section") == section)
            .orderBy("subject", "measure")
            .toLocalIterator()
        ):
            values = (
                "" if value is None else format(value, number_format)
                for value in (check.expected, check.actual)
            )
            number_cells = "".join(
                f'<td class="number">{value}</td>' for value in values
            )
            yield (
                f'<tr class="{check.status}"><td>{html.escape(str(check.subject))}</td><td>{check.measure}</td>'
                f"{number_cells}<td>{check.status}</td></tr>\n"
            )
        yield "</table>\n"
    yield "</body></html>\n"


def publish_report(
    run: Run, report_dir: str, bronze: Mapping[str, DataFrame] | None = None
) -> tuple[str, DataFrame]:
    """Validate the run's warehouse and write the HTML report to ``report_dir``; return its path and the checks."""
    checks = checkpoint(build_validation_checks(run.warehouse, bronze))
    folder = Folder(run.spark, report_dir)
    filename = f"validation-{run.started:%Y%m%d-%H%M%S-%f}.html"
    folder.publish_text(filename, _render_html(checks))
    logger.info("Validation report written to %s/%s", folder.path, filename)
    return f"{folder.path}/{filename}", checks


def validation_report_export(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Build silver and gold, write the HTML report to ``<warehouse>/reports``, and return its checks."""
    run = Run.at(spark, warehouse_dir)
    bronze = open_tables(spark, source)
    build_row_count_tables(run, bronze, "mart_payer_month")
    return publish_report(run, f"{run.warehouse.root}/reports", bronze)[1]
