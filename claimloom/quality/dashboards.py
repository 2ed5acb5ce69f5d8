"""Dashboard rankings computed from the persisted star schema, so that they expose a faulty build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.model.dimensions import SOURCE_DIMENSIONS
from claimloom.operators.columns import union_by_name, union_with_label
from claimloom.operators.joins import flag_matches, lookup_join
from claimloom.operators.ordered import get_top_rows
from claimloom.operators.partitioning import has_few_splits, hot_keys
from claimloom.plans.gold import build_gold
from claimloom.plans.runs import Run
from claimloom.reports.rankings import METRIC_COLUMNS, exact_average, aggregate_spend
from claimloom.session import checkpoint, small_tasks
from claimloom.sources.claims import ClaimsData
from claimloom.sources.warehouse import Source, open_tables

RANKED_TABLES = (
    *("dim_providers", "dim_diagnosis_codes", "dim_procedures_codes"),
    *("fact_claim_header", "fact_claim_line", "bridge_claim_diagnosis"),
)

# Per subject: the fact or bridge table that links its items to claims, and its dimension table.
_SUBJECTS = {
    "provider": ("fact_claim_header", "dim_providers"),
    "procedure": ("fact_claim_line", "dim_procedures_codes"),
    "diagnosis": ("bridge_claim_diagnosis", "dim_diagnosis_codes"),
}

_CLAIM = "claim_fact_header_key"
_ENTRY = ("claim", "subject", "item")


def _entries(
    gold: Mapping[str, DataFrame], subject: str, **metrics: Column
) -> DataFrame:
    """Project a subject's rows to ``claim``, ``subject``, ``item`` and additive metrics, pre-aggregating hot keys.

    Hashed keys do not compress, so they are shuffled as binary instead of hex strings, or replaced by their short codes.
    """
    table, dimension = _SUBJECTS[subject]
    df, (code_col, key_col) = (
        gold[table].dropna(subset=_CLAIM),
        SOURCE_DIMENSIONS[dimension],
    )
    claim_keys = df.select(_CLAIM)
    hot_claim_keys = [] if has_few_splits(claim_keys) else hot_keys(claim_keys)[_CLAIM]
    if subject == "provider":
        item = F.unhex(key_col)
    else:
        df, item = lookup_join(
            df, gold[dimension].select(key_col, code_col), key_col
        ), F.col(code_col).cast("binary")

    def select_entries(subset_df: DataFrame) -> DataFrame:
        return subset_df.select(
            F.unhex(_CLAIM), F.lit(subject), item, *metrics.values()
        ).toDF(*_ENTRY, *metrics)

    if not hot_claim_keys:
        return select_entries(df)
    is_hot = F.col(_CLAIM).isin(hot_claim_keys)
    hot_totals = (
        select_entries(df.filter(is_hot))
        .groupBy(*_ENTRY)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return union_by_name([select_entries(df.filter(~is_hot)), hot_totals])


def _aggregate_claim_items(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate row counts and charges for each provider, procedure and diagnosis of each claim.

    The three tables are unioned and shuffled once. After aggregation, a claim has at most one row per dimension code.
    """
    one = F.lit(1)
    is_primary = (F.col("diagnosis_seq") == 1).cast("int")
    entries = (
        _entries(gold, "provider", headers=one),
        _entries(
            gold, "procedure", line_count=one, line_charge=F.zeroifnull("line_charge")
        ),
        _entries(gold, "diagnosis", diagnosis_rows=one, primaries=is_primary),
    )
    count_cols = ("headers", "line_count", "diagnosis_rows")
    sum_exprs = (
        F.sum(name).alias(name) for name in (*count_cols, "line_charge", "primaries")
    )
    items = union_by_name(entries).repartition("claim").groupBy(*_ENTRY).agg(*sum_exprs)

    # Fill an item's null metrics with the claim-level totals.
    window = Window.partitionBy("claim")
    filled = items.withColumns(
        {
            name: F.coalesce(name, F.sum(name).over(window))
            for name in (*count_cols, "line_charge")
        }
    )
    # Repeat a claim once per row it has in the claim fact, to match the fan-out of a join.
    return filled.dropna(subset=count_cols).withColumn(
        "headers", F.explode(F.sequence(one, "headers"))
    )


def _aggregate_item_spend(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate spend per ``subject`` and ``item``, counting diagnosis-line pairs without materializing them."""
    subject = F.col("subject")
    subject_labels = F.when(
        F.col("primaries") > 0, F.array(subject, F.lit("primary"))
    ).otherwise(F.array(subject))
    diagnosis_rows = F.when(subject == "primary", F.col("primaries")).otherwise(
        F.col("diagnosis_rows")
    )
    per_claim = _aggregate_claim_items(gold).withColumn(
        "subject", F.explode(subject_labels)
    )
    spend = aggregate_spend(
        per_claim.withColumn("diagnosis_rows", diagnosis_rows), "subject", "item"
    )

    is_provider = subject == "provider"
    item = F.when(is_provider, F.lower(F.hex("item"))).otherwise(
        F.col("item").cast("string")
    )
    providers = gold["dim_providers"].select(F.col("provider_key").alias("item"))
    flagged = flag_matches(
        spend.withColumn("item", item).dropna(subset="item"),
        providers,
        "item",
        "is_listed",
    )
    return flagged.filter(~is_provider | F.col("is_listed")).drop("is_listed")


def build_dashboard_rankings(
    gold: Mapping[str, DataFrame], limit: int = 5, claims_limit: int = 25
) -> DataFrame:
    """Build the seven rankings from the gold tables only, labeling each by subject and measure."""
    facts = [gold[table] for table, _ in _SUBJECTS.values()]
    with small_tasks(facts[0].sparkSession, sum(df.count() for df in facts)):
        spend = checkpoint(_aggregate_item_spend(gold))
    measures = {
        "charge": (
            F.col("line_charge"),
            limit,
            ("provider", "procedure", "diagnosis", "primary"),
        ),
        "average": (exact_average(), limit, ("procedure", "diagnosis")),
        "claims": (F.col("claims"), claims_limit, ("primary",)),
    }
    rankings = {
        f"{subject}_{name}": get_top_rows(
            spend.filter(F.col("subject") == subject),
            [measure.desc(), F.col("item")],
            top_n,
        )
        for name, (measure, top_n, subjects) in measures.items()
        for subject in subjects
    }
    return union_with_label(rankings, "ranking").select(
        "ranking", "rank", "item", *METRIC_COLUMNS
    )


def gold_dashboard_validation(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all dashboard rankings for a gold layer. For a raw or silver source, write the gold tables first."""
    tables = open_tables(spark, source)
    if "fact_claim_line" in tables:
        return build_dashboard_rankings(tables)
    run = Run.at(spark, warehouse_dir)
    build_gold(run, ClaimsData(tables), RANKED_TABLES, check_grain=False)
    return build_dashboard_rankings(run.warehouse.gold)
