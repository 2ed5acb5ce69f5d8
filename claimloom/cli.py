"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import catalog
from claimloom.errors import InputError, MissingTableError
from claimloom.functions.dates import REPORTING_HORIZON
from claimloom.operators.latest import ALL, LATEST
from claimloom.plans.bronze import INGESTION_MODES, build_ingestion_summary, run_bronze
from claimloom.plans.export import export_control_totals, export_gold
from claimloom.plans.gold import run_gold
from claimloom.plans.incremental import apply_load
from claimloom.plans.publish import publish_gold, published_totals
from claimloom.plans.runs import Run
from claimloom.plans.silver import backfill, run_silver
from claimloom.plans.workflow import run_all, run_membership_feed
from claimloom.quality.report import get_failed_checks, publish_report
from claimloom.reports.operations import get_latest_steps, summarize_step_health
from claimloom.session import build_session
from claimloom.sources.claims import ClaimsData
from claimloom.sources.tables import WRITE_MODES
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming import ingest, matching, monitors
from claimloom.streaming.batches import AVAILABLE_NOW, read_inbox

STREAMS = ("bronze", "silver", "dedup", "match", "mart", "late-claims", "alerts")

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


class ValidationFailed(Exception):
    """Raised when row counts or amounts do not reconcile, or a warehouse table is missing."""


def _create_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    run = Run(Warehouse(spark, options.warehouse), options.run_id)
    print(f"Run {run.run_id}, attempt {run.attempt}")
    return run


def _get_step_log(run: Run) -> DataFrame:
    columns = (
        "attempt",
        "target",
        "batch",
        "status",
        "rows_read",
        "rows_written",
        "rows_rejected",
    )
    return run.log().orderBy("end_time").select(*columns)


def _cmd_all_layers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run bronze, silver and gold over a folder of CSV files."""
    run = _create_run(spark, options)
    return run_all(
        run,
        options.source,
        options.mode,
        options.wipe,
        options.horizon,
        options.splittable,
    )


def _cmd_bronze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of CSV files into the bronze layer."""
    run = _create_run(spark, options)
    tables = run_bronze(
        run,
        options.source,
        options.mode,
        options.tables,
        options.partition_by,
        options.count_rows,
        options.splittable,
    )
    return (
        build_ingestion_summary(run, [row.table_name for row in tables.collect()])
        if options.receipt
        else tables
    )


def _cmd_membership(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load members, member months and payers through all layers, leaving the claims unchanged."""
    run = _create_run(spark, options)
    run_membership_feed(run, options.source, options.mode, options.horizon)
    return _get_step_log(run)


def _cmd_silver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean one batch of claim lines and refresh the trimmed silver tables."""
    run = _create_run(spark, options)
    run_silver(run, batch=options.batch, mode=options.mode, as_of=options.horizon)
    return _get_step_log(run)


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reprocess batches of claim lines, overwriting only the rows from those batches."""
    run = _create_run(spark, options)
    backfill(run, run.warehouse.bronze["claims_lines"], options.load)
    return _get_step_log(run)


def _cmd_gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the star schema, the mart and the reporting tables."""
    return run_gold(
        _create_run(spark, options),
        batch=options.batch,
        mode=options.mode,
        horizon=options.horizon,
    )


def _cmd_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge one batch into the current headers, current lines and incremental mart."""
    run = _create_run(spark, options)
    apply_load(run, options.batch)
    return _get_step_log(run)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the current gold tables to a Spark catalog database and show the published totals."""
    publish_gold(Warehouse(spark, options.warehouse), options.database)
    return published_totals(spark, options.database)


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the gold tables as CSV and show control totals."""
    run = _create_run(spark, options)
    export_gold(
        run, options.to, last_year=options.horizon.year, compress=not options.plain
    )
    return export_control_totals(run.warehouse.gold, options.to).orderBy(
        "table_name", "year"
    )


def _cmd_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the HTML validation report; fail if row counts or amounts do not reconcile or a table is missing."""
    path, checks_df = publish_report(
        Run(Warehouse(spark, options.warehouse)), options.to
    )
    print(f"Report: {path}")
    if failed_count := get_failed_checks(checks_df).count():
        raise ValidationFailed(f"{failed_count} checks failed")


def _cmd_log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the latest steps, the health of each step, or the data-quality issues."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.view == "issues":
        return warehouse.issues.read().orderBy(F.desc("issue_timestamp"))
    if options.view == "health":
        return summarize_step_health(warehouse.run_log.read()).orderBy(
            F.desc("needs_rerun"), "layer", "target"
        )
    return get_latest_steps(warehouse.run_log.read()).orderBy(F.desc("end_time"))


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the named tables, then list orphaned folders. Nothing is deleted."""
    tables = Warehouse(spark, options.warehouse).tables()
    for name in options.compact:
        if name not in tables:
            raise MissingTableError(f"Table not found: {name}")
        tables[name].compact()
    for table in tables.values():
        for folder in table.unused_folders():
            print(folder)


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a report on a layer or a folder of Parquet extracts."""
    report = catalog.reports()[options.name]
    result_df = report(
        spark, options.tables, **catalog.parse_settings(report, options.set)
    )
    if options.output is None:
        return result_df
    result_df.write.parquet(options.output)
    return None


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL. Query gold tables by name, and other layers as bronze_<table> and silver_<table>."""
    for layer_name, layer in Warehouse(spark, options.warehouse).layers.items():
        layer.register_views("" if layer_name == "gold" else f"{layer_name}_")
    return spark.sql(options.statement)


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over Parquet files arriving in <inbox>/claims_lines and <inbox>/claims_header."""
    warehouse = Warehouse(spark, options.warehouse)
    trigger = {"processingTime": options.every} if options.every else AVAILABLE_NOW

    def read_stream(table: str) -> DataFrame:
        return read_inbox(spark, f"{options.inbox}/{table}", table)

    def get_hot_claims() -> matching.HotClaims:
        has_history = (
            "claims_lines" in warehouse.bronze and "claims_header" in warehouse.bronze
        )
        return (
            matching.find_hot_claims(ClaimsData(warehouse.bronze))
            if has_history
            else matching.HotClaims()
        )

    job_launchers = {
        "bronze": lambda: ingest.start_bronze_ingest(
            read_stream("claims_lines"), warehouse, trigger=trigger
        ),
        "silver": lambda: ingest.start_silver_validation(
            read_stream("claims_lines"), warehouse, trigger=trigger
        ),
        "dedup": lambda: ingest.start_line_dedup(
            read_stream("claims_lines"), warehouse, trigger=trigger
        ),
        "match": lambda: matching.start_header_line_match(
            read_stream("claims_lines"),
            read_stream("claims_header"),
            warehouse,
            hot=get_hot_claims(),
            trigger=trigger,
        ),
        "mart": lambda: monitors.start_payer_month_mart(
            read_stream("claims_lines"),
            warehouse.bronze["claims_header"],
            warehouse,
            trigger=trigger,
        ),
        "late-claims": lambda: monitors.start_late_claims(
            read_stream("claims_header"), warehouse, trigger=trigger
        ),
        "alerts": lambda: monitors.start_member_spend_alerts(
            read_stream("claims_lines"),
            warehouse.bronze["claims_header"],
            warehouse,
            trigger=trigger,
        ),
    }
    job_launchers[options.job]().awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Medical-claims warehouse jobs on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Command, *shared: str, mode: str | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        if "source" in shared:
            command.add_argument(
                "--source",
                required=True,
                help="folder with one <table>.csv file or folder per table",
            )
        if "splittable" in shared:
            command.add_argument(
                "--splittable",
                nargs="+",
                default=(),
                metavar="TABLE",
                help="tables without line breaks in values",
            )
        if "warehouse" in shared or "run" in shared:
            command.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
        if "run" in shared:
            command.add_argument(
                "--run-id",
                help="name of the run; give the id of a failed run to resume it",
            )
        if "horizon" in shared:
            command.add_argument(
                "--horizon",
                type=date.fromisoformat,
                default=REPORTING_HORIZON,
                help="last day reported on",
            )
        if mode:
            modes = INGESTION_MODES if "source" in shared else WRITE_MODES
            command.add_argument(
                "--mode", choices=modes, default=mode, help=f"default: {mode}"
            )
        return command

    command = add_command(
        "run", _cmd_all_layers, "source", "splittable", "run", "horizon", mode="replace"
    )
    command.add_argument("--wipe", action="store_true", help="drop all tables first")
    add_command(
        "membership", _cmd_membership, "source", "run", "horizon", mode="replace"
    )
    command = add_command(
        "bronze", _cmd_bronze, "source", "splittable", "run", mode="append"
    )
    command.add_argument("--tables", nargs="+", metavar="TABLE", help="default: all")
    command.add_argument(
        "--partition-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="for example run_id",
    )
    command.add_argument(
        "--count-rows",
        action="store_true",
        help="count the rows of each table afterwards",
    )
    command.add_argument(
        "--receipt",
        action="store_true",
        help="show rows, values and characters per table instead",
    )
    command = add_command("silver", _cmd_silver, "run", "horizon", mode="overwrite")
    command.add_argument(
        "--batch", default=LATEST, help="a bronze run id, 'latest' (default) or 'all'"
    )
    command = add_command("backfill", _cmd_backfill, "run")
    command.add_argument("--load", nargs="+", help="bronze run ids; default: all")
    command = add_command("gold", _cmd_gold, "run", "horizon", mode="overwrite")
    command.add_argument(
        "--batch", default=ALL, help="a silver run id, 'latest' or 'all' (default)"
    )
    command = add_command("merge", _cmd_merge, "run")
    command.add_argument(
        "--batch", default=LATEST, help="a bronze run id or 'latest' (default)"
    )
    command = add_command("publish", _publish, "warehouse")
    command.add_argument(
        "--database", required=True, help="created if it does not exist"
    )
    command = add_command("export", _cmd_export, "run", "horizon")
    command.add_argument("--to", required=True, help="folder for the exports")
    command.add_argument(
        "--plain", action="store_true", help="write .csv parts instead of .csv.gz"
    )
    command = add_command("validate", _cmd_validate, "warehouse")
    command.add_argument("--to", required=True, help="folder for the report")
    command = add_command("log", _cmd_log, "warehouse")
    command.add_argument(
        "--view", choices=("latest", "health", "issues"), default="latest"
    )
    command = add_command("tidy", _cmd_compact, "warehouse")
    command.add_argument(
        "--compact",
        nargs="+",
        default=(),
        metavar="LAYER.TABLE",
        help="stop their streams first",
    )
    command = add_command("stream", _cmd_stream, "warehouse")
    command.add_argument("job", choices=STREAMS)
    command.add_argument("--inbox", required=True, help="folder in which files arrive")
    command.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: stop when caught up"
    )
    command = add_command("sql", _cmd_sql, "warehouse")
    command.add_argument("statement")
    command = add_command("report", _cmd_report)
    command.add_argument(
        "name",
        choices=catalog.reports(),
        metavar="NAME",
        help="see the 'reports' command",
    )
    command.add_argument(
        "--tables",
        required=True,
        help="a bronze or silver layer, or a folder of <table>.parquet",
    )
    command.add_argument(
        "--set",
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="settings, e.g. limit=20",
    )
    command.add_argument(
        "--output", help="new folder for the result as Parquet; default: print it"
    )
    subparsers.add_parser("reports", help="List the reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command == "reports":
        for name, report in catalog.reports().items():
            print(f"{name:38}{catalog.summary(report)}")
        return 0
    try:
        result_df = options.action(
            build_session(f"claimloom {options.command}"), options
        )
    except (InputError, ValidationFailed) as error:
        print(f"claimloom {options.command}: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(options.show, truncate=60)
    return 0
