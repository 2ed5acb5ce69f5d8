"""Workflows that span multiple layers. Rerun a workflow with the same run id to resume it."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import REPORTING_HORIZON
from claimloom.model.star import StarSchema
from claimloom.operators.latest import ALL
from claimloom.operators.partitioning import spread
from claimloom.plans.bronze import run_bronze
from claimloom.plans.gold import build_gold, run_gold, make_table_step
from claimloom.plans.runs import RowCounts, Run, Step
from claimloom.plans.silver import (
    build_copy_step,
    validate_required_keys,
    build_rejects_step,
    run_silver,
    store_clean,
)
from claimloom.quality.inventory import row_counts
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import OPTIONAL_TABLES
from claimloom.sources.warehouse import require_table


def run_all(
    run: Run,
    source_dir: str,
    mode: str = "replace",
    wipe: bool = False,
    horizon: date = REPORTING_HORIZON,
    splittable: Collection[str] = (),
) -> DataFrame:
    """Build the star schema from source CSV files and return the gold inventory. A failure stops downstream layers.

    ``replace`` keeps earlier loads and replaces only those in the source files, so a rerun produces the same
    gold rows. ``append`` always adds a new load, and ``overwrite`` replaces the entire history. Silver and gold
    are rebuilt from all loads in every mode.
    """
    run.warehouse.create(wipe)
    run_bronze(run, source_dir, mode, splittable=splittable)
    run_silver(run, batch=ALL, as_of=horizon)
    return run_gold(run, horizon=horizon)


def run_membership_feed(
    run: Run, source_dir: str, mode: str = "replace", horizon: date = REPORTING_HORIZON
) -> None:
    """Ingest members, member months and payers, then build the member and payer dimensions and the membership fact."""
    table_names = ("members", *OPTIONAL_TABLES)
    warehouse = run.warehouse
    run_bronze(run, source_dir, mode, table_names)
    run.perform_together(
        build_copy_step(run, warehouse.bronze, name, ALL, horizon)
        for name in table_names
    )
    build_gold(
        run,
        ClaimsData(warehouse.silver),
        ("dim_payers", "dim_members", "fact_membership"),
        horizon=horizon,
    )


def refresh_claim_facts(
    run: Run, bronze: Mapping[str, DataFrame] | None = None
) -> None:
    """Sequentially refresh only the clean lines, the quarantine table and the two claim fact tables from all loads."""
    bronze = run.warehouse.bronze if bronze is None else bronze
    lines = require_table(bronze, "claims_lines")

    def write_clean_lines() -> RowCounts:
        return RowCounts(
            None,
            store_clean(
                run, validate_required_keys(spread(lines, "run_id"), run).passed
            ),
        )

    run.perform(Step("silver", "claims_lines", "claims_clean", write_clean_lines, ALL))
    run.perform(build_rejects_step(run, lines))

    star = StarSchema(
        run.spark, ClaimsData.with_lines(bronze, run.warehouse.silver["claims_clean"])
    )
    run.perform(make_table_step(run, star, "fact_claim_header"))
    star.stored["fact_claim_header"] = run.warehouse.gold["fact_claim_header"]
    run.perform(make_table_step(run, star, "fact_claim_line"))


def get_attempt_history(run: Run) -> DataFrame:
    """Return every attempt's table steps, with the target's current row count as ``rows_stored`` (0 if missing)."""
    existing_tables = {
        name: table.read()
        for name, table in run.warehouse.tables().items()
        if table.exists()
    }
    steps = run.log().filter(F.col("layer").isin(*run.warehouse.layers))
    steps_with_table_name = steps.withColumn(
        "table_name", F.concat_ws(".", "layer", "target")
    )
    if existing_tables:
        history = steps_with_table_name.join(
            row_counts(existing_tables), "table_name", "left"
        )
    else:
        history = steps_with_table_name.withColumn("row_count", F.lit(0).cast("bigint"))
    return history.select(
        "attempt",
        "target",
        "status",
        "rows_written",
        F.zeroifnull("row_count").alias("rows_stored"),
    )
