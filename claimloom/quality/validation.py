"""Warehouse validation: reconcile row counts and amounts across bronze, silver and gold.

Every metric is computed from the persisted table it describes, so a faulty build shows up as a mismatch.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.measures import MONEY_TOTAL_TYPE, money_total, sum_amounts
from claimloom.operators.columns import union_by_name, union_with_label
from claimloom.operators.joins import checkpoint_for_lookup, lookup_join
from claimloom.operators.latest import ALL, get_latest_records
from claimloom.plans.gold import build_gold
from claimloom.plans.runs import Run
from claimloom.plans.silver import build_copy_step, build_lines_step
from claimloom.sources.claims import ClaimsData
from claimloom.sources.constants import create_literal_df
from claimloom.sources.schemas import LINE_AMOUNTS
from claimloom.sources.warehouse import (
    Layer,
    Source,
    Warehouse,
    open_tables,
    require_table,
)

# Maps each bronze table to its downstream silver and gold tables.
LINEAGE = {
    "members": ("members", "dim_members"),
    "providers": ("providers", "dim_providers"),
    "claims_header": ("claims_header", "fact_claim_header"),
    "claims_lines": ("claims_clean", "fact_claim_line"),
    "claims_diagnosis": ("claims_diagnosis", "bridge_claim_diagnosis"),
}

COUNT_STAGES = ("bronze_rows", "rejected_rows", "silver_rows", "gold_rows")
MONEY_STAGES = (
    "bronze_total",
    "rejected_total",
    "silver_total",
    "gold_total",
    "orphan_total",
    "mart_total",
)


def get_current_rejects(silver: Layer, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return the quarantined lines from the latest silver run of each load that is still in bronze.

    The quarantine table also retains rejects from earlier runs, both of the same loads and of superseded ones.
    """
    load_col = "bronze_run_id"
    run_col = "silver_run_id"
    time_col = "silver_processed_timestamp"
    outputs = {
        name: silver[name]
        for name in ("claims_rejects", "claims_clean")
        if name in silver
    }
    latest = get_latest_records(
        union_by_name(
            df.select(load_col, run_col, time_col) for df in outputs.values()
        ).distinct(),
        [load_col],
        [time_col],
    )
    if "claims_lines" in bronze:
        latest = latest.join(
            bronze["claims_lines"].select(F.col("run_id").alias(load_col)).distinct(),
            load_col,
        )
    current_runs, _ = checkpoint_for_lookup(latest.select(load_col, run_col))
    return lookup_join(
        outputs["claims_rejects"], current_runs, [load_col, run_col], "left_semi"
    )


def _get_stage_tables(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], table_name: str
) -> dict[str, DataFrame]:
    """Return the existing tables in a source table's lineage, keyed by row count stage."""
    silver_name, gold_name = LINEAGE[table_name]
    locations = {
        "bronze_rows": (bronze, table_name),
        "silver_rows": (warehouse.silver, silver_name),
        "gold_rows": (warehouse.gold, gold_name),
    }
    stages = {
        stage: layer[table]
        for stage, (layer, table) in locations.items()
        if table in layer
    }
    if table_name == "claims_lines" and "claims_rejects" in warehouse.silver:
        stages["rejected_rows"] = get_current_rejects(warehouse.silver, bronze)
    return stages


def compare_row_counts(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Compare row counts per table across layers. ``difference`` is bronze rows minus rejected and gold rows.

    A missing table gives a null count and the status MISSING instead of an error.
    """
    bronze = warehouse.bronze if bronze is None else bronze
    labeled_dfs, seed_rows = [], []
    for name in LINEAGE:
        stages = _get_stage_tables(warehouse, bronze, name)
        labeled_dfs += [
            df.selectExpr(f"'{name}' AS table_name", f"'{stage}' AS stage")
            for stage, df in stages.items()
        ]
        zero_stages = [] if name == "claims_lines" else ["rejected_rows"]
        seed_rows += [
            {"table_name": name, "stage": stage, "count": 0}
            for stage in (None, *stages, *zero_stages)
        ]

    # Seeding with zeros distinguishes empty from missing tables, and keeps a row for a table missing from every layer.
    counts = create_literal_df(
        warehouse.spark, seed_rows, "table_name string, stage string, count bigint"
    )
    if labeled_dfs:
        counts = counts.union(
            union_by_name(labeled_dfs).groupBy("table_name", "stage").count()
        )
    per_table = counts.groupBy("table_name").agg(
        *(
            F.sum(F.when(F.col("stage") == stage, F.col("count"))).alias(stage)
            for stage in COUNT_STAGES
        )
    )
    gold_diff = F.col("bronze_rows") - F.col("rejected_rows") - F.col("gold_rows")
    silver_diff = F.col("bronze_rows") - F.col("rejected_rows") - F.col("silver_rows")
    status = (
        F.when(F.isnull(gold_diff + silver_diff), "MISSING")
        .when((gold_diff == 0) & (silver_diff == 0), "MATCH")
        .otherwise("DIFFERS")
    )
    return per_table.withColumns({"difference": gold_diff, "status": status})


def compute_expected_gold_counts(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the expected gold ``row_count`` per ``table_name`` from silver.

    Counts distinct keys, clean lines, or claim diagnoses found in the reference table. Null if a table is missing.
    """
    silver = warehouse.silver
    data = ClaimsData(ChainMap(silver, bronze))
    loaders = {
        "members": lambda: data.listing("member_id"),
        "providers": lambda: data.listing("rendering_npi"),
        "claims_header": data.claims,
        "claims_lines": lambda: silver["claims_clean"],
    }
    count_dfs = {
        name: loader().selectExpr("1L AS rows")
        for name, loader in loaders.items()
        if LINEAGE[name][0] in silver
    }
    if (
        "claims_diagnosis" in silver
        and "claims_header" in silver
        and data.has("ref_icd10_diagnosis")
    ):
        diagnosis_counts = data.listed_diagnosis_counts().join(
            data.claims(), "claim_id"
        )
        count_dfs["claims_diagnosis"] = diagnosis_counts.selectExpr(
            "diagnosis_rows AS rows"
        )
    seed_rows = (
        {"table_name": name, "rows": 0 if name in count_dfs else None}
        for name in LINEAGE
    )
    labeled_dfs = [
        df.withColumn("table_name", F.lit(name)) for name, df in count_dfs.items()
    ]
    counts = union_by_name(
        [
            create_literal_df(
                warehouse.spark, seed_rows, "table_name string, rows bigint"
            ),
            *labeled_dfs,
        ]
    )
    return counts.groupBy("table_name").agg(F.sum("rows").alias("row_count"))


def _with_claim_match_count(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``is_orphan`` and ``claim_rows``, the number of matching claim fact rows, to the line fact.

    In a correct build the count is 0 for an orphan and 1 for any other line. Only the ids are shuffled to find
    claims that violate this, and only those claims are joined back, which avoids shuffling the amounts.
    """
    lines = lines.withColumn("is_orphan", F.isnull("claim_fact_header_key"))
    is_orphan = F.col("is_orphan")
    expected = F.when(is_orphan | F.isnull("claim_id"), 0).otherwise(1)
    claim_ids = union_by_name(
        [
            lines.select("claim_id", expected.alias("expected")),
            claims.select("claim_id"),
        ]
    )
    match_counts = claim_ids.groupBy("claim_id").agg(
        F.count_if(F.isnull("expected")).alias("claim_rows"),
        F.min("expected").alias("least"),
        F.max("expected").alias("most"),
    )
    mismatches = match_counts.filter(
        "claim_rows <> least OR claim_rows <> most"
    ).select("claim_id", "claim_rows")
    joined = lookup_join(lines, checkpoint_for_lookup(mismatches)[0], "claim_id")
    return joined.withColumn("claim_rows", F.coalesce("claim_rows", expected))


def reconcile_money(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Per load and amount, the total in each layer, and whether every cent is accounted for.

    Money leaves the flow in two places: lines without a claim id are rejected, and lines whose claim has
    no header stay in the line fact as orphans. ``mart_total`` is what joins the claim fact.
    """
    bronze = warehouse.bronze if bronze is None else bronze
    bronze_lines = ClaimsData(bronze).typed(
        "claims_lines", F.col("run_id").alias("bronze_run_id"), *LINE_AMOUNTS
    )
    load_id = F.col("bronze_run_id").alias("run_id")
    sum_exprs = sum_amounts(*LINE_AMOUNTS)
    stage_dfs = (
        bronze_lines,
        get_current_rejects(warehouse.silver, bronze),
        warehouse.silver["claims_clean"],
    )
    per_load = {
        stage: df.groupBy(load_id).agg(*sum_exprs)
        for stage, df in zip(MONEY_STAGES, stage_dfs)
    }

    # Compute the gold, orphan and mart totals from a single scan of the line fact's amounts.
    lines = _with_claim_match_count(
        warehouse.gold["fact_claim_line"], warehouse.gold["fact_claim_header"]
    )
    weights = F.expr(
        "stack(3, 'gold_total', 1L, 'orphan_total', bigint(is_orphan), 'mart_total', claim_rows) AS (stage, times)"
    )
    subtotals = (
        lines.groupBy(load_id, "is_orphan", "claim_rows")
        .agg(*sum_exprs)
        .select(weights, "run_id", *LINE_AMOUNTS)
    )
    weighted_amounts = (
        (F.col(name) * F.col("times")).cast(MONEY_TOTAL_TYPE).alias(name)
        for name in LINE_AMOUNTS
    )
    gold_amounts = subtotals.select("stage", "run_id", *weighted_amounts)
    totals = (
        union_with_label(per_load, "stage")
        .unionByName(gold_amounts)
        .unpivot(["stage", "run_id"], list(LINE_AMOUNTS), "measure", "amount")
        .groupBy("run_id", "measure")
        .agg(
            *(
                money_total(F.when(F.col("stage") == stage, F.col("amount"))).alias(
                    stage
                )
                for stage in MONEY_STAGES
            )
        )
    )
    bronze_total, rejected, silver, gold, orphans, mart = map(F.col, MONEY_STAGES)
    return totals.withColumn(
        "balanced",
        (bronze_total == rejected + silver)
        & (silver == gold)
        & (gold == orphans + mart),
    )


def build_layers(
    run: Run,
    bronze: Mapping[str, DataFrame],
    copy_tables: Sequence[str],
    gold_tables: Sequence[str],
) -> None:
    """Write the clean lines, the given silver copies and the given gold tables from all loads."""
    lines = require_table(bronze, "claims_lines")
    run.perform_together(
        [
            build_lines_step(run, lines, ALL),
            *(build_copy_step(run, bronze, name, ALL) for name in copy_tables),
        ]
    )
    silver = run.warehouse.silver
    input_tables = ChainMap({name: silver[name] for name in copy_tables}, bronze)
    build_gold(
        run,
        ClaimsData.with_lines(input_tables, silver["claims_clean"]),
        gold_tables,
        check_grain=False,
    )


def build_row_count_tables(
    run: Run, bronze: Mapping[str, DataFrame], *extra_gold_tables: str
) -> None:
    """Write every silver and gold table needed for row count validation."""
    copy_tables = [name for name in LINEAGE if name != "claims_lines"]
    build_layers(
        run,
        bronze,
        copy_tables,
        [*(gold for _, gold in LINEAGE.values()), *extra_gold_tables],
    )


def row_count_validation(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Build silver and gold, and report where rows were rejected, deduplicated or dropped."""
    run = Run.at(spark, warehouse_dir)
    bronze = open_tables(spark, source)
    build_row_count_tables(run, bronze)
    return compare_row_counts(run.warehouse, bronze)


def financial_reconciliation(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Load claim lines into silver and gold, and reconcile charged, allowed and paid totals per load."""
    run = Run.at(spark, warehouse_dir)
    bronze = open_tables(spark, source)
    build_layers(run, bronze, (), ("fact_claim_header", "fact_claim_line"))
    return reconcile_money(run.warehouse, bronze)
