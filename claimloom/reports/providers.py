"""Provider reports: utilization, peer price benchmarks, network analysis and directory history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimloom.functions.keys import surrogate_key
from claimloom.functions.measures import (
    claim_volume_aggs,
    count_total,
    sum_amounts,
    safe_divide,
)
from claimloom.functions.rules import is_priced
from claimloom.operators.columns import union_by_name
from claimloom.operators.graphs import connected_components, weighted_pagerank
from claimloom.operators.joins import flag_matches, with_group_totals
from claimloom.operators.latest import get_latest_records
from claimloom.operators.ordered import rank_descending, with_lag
from claimloom.session import checkpoint
from claimloom.sources.claims import ClaimsData
from claimloom.sources.schemas import LINE_AMOUNTS, REFERENCE_TABLES
from claimloom.sources.warehouse import Source


def provider_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims, members, lines and amounts by rendering provider, and flag providers in the directory."""
    data = ClaimsData.open(spark, source)
    provider_totals = (
        data.claims_with_totals(("rendering_npi", "member_id"), LINE_AMOUNTS)
        .groupBy("rendering_npi")
        .agg(
            *claim_volume_aggs(),
            count_total("line_count").alias("line_count"),
            *sum_amounts(*LINE_AMOUNTS),
        )
    )
    return flag_matches(
        provider_totals, data.listing("rendering_npi"), "rendering_npi", "listed"
    ).select(
        "rendering_npi",
        "listed",
        *provider_totals.columns[1:],
        safe_divide("claims", "members").alias("claims_per_member"),
    )


def provider_peer_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each provider's charges with the specialty average for the same procedures and units.

    A ``charge_ratio`` above 1 means the provider charges more than its peers. ``charge_rank`` ranks providers by
    total charge within a specialty.
    """
    provider_keys = ("provider_specialty", "rendering_npi")
    procedure_totals = (
        ClaimsData.open(spark, source)
        .claim_lines(
            ("procedure_code", "line_charge", "units"), provider_keys, where=is_priced()
        )
        .dropna(subset=[*provider_keys, "procedure_code"])
        .groupBy(*provider_keys, "procedure_code")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("units").alias("units"),
            *sum_amounts("line_charge"),
        )
    )
    peer_keys = ["provider_specialty", "procedure_code"]
    provider_totals = (
        with_group_totals(
            procedure_totals,
            peer_keys,
            unit_price=safe_divide(F.sum("line_charge"), F.sum("units")),
        )
        .groupBy(*provider_keys)
        .agg(
            F.sum("line_count").alias("line_count"),
            *sum_amounts("line_charge"),
            F.sum(F.col("units") * F.col("unit_price")).alias("expected_charge"),
        )
        .withColumn("charge_ratio", safe_divide("line_charge", "expected_charge"))
    )
    return rank_descending(
        provider_totals, ["provider_specialty"], "line_charge", "charge_rank"
    )


def provider_billing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group providers and billing organizations into connected components of rendering-to-billing NPI links."""
    data = ClaimsData.open(spark, source)
    edges = union_by_name(
        data.typed(table, "rendering_npi", "billing_npi")
        for table in ("providers", "claims_header")
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "npi"
    )
    groups = with_group_totals(
        components, ["component"], group_id=F.min("npi"), group_size=F.count("*")
    )
    return groups.drop("component")


def provider_flow_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute provider centrality using weighted PageRank over member transitions between providers."""
    claims = (
        ClaimsData.open(spark, source)
        .claims("member_id", "rendering_npi", "service_from_date")
        .dropna()
    )
    visits = with_lag(
        claims,
        ["member_id"],
        ["service_from_date", "claim_id"],
        "rendering_npi",
        "previous_npi",
    )
    source = F.nullif("previous_npi", "rendering_npi").alias("source")
    visit_counts = checkpoint(
        visits.groupBy(source, F.col("rendering_npi").alias("target")).agg(
            F.count("*").alias("weight")
        )
    )
    edges = visit_counts.dropna(subset="source")
    node_weights = [
        visit_counts.selectExpr(
            "target AS node", "IF(source IS NULL, 0, weight) AS moves_in"
        ),
        edges.selectExpr("source AS node", "weight AS moves_out"),
    ]
    nodes = (
        union_by_name(node_weights)
        .groupBy("node")
        .agg(*(count_total(name).alias(name) for name in ("moves_in", "moves_out")))
    )
    return weighted_pagerank(nodes, edges, iterations).withColumnRenamed(
        "node", "rendering_npi"
    )


def provider_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of the provider directory for point-in-time claim reporting.

    Unchanged records do not create a new version. ``valid_to`` is exclusive, and null for the current version.
    Records are deduplicated to one row per provider and load before the window functions run.
    """
    attributes = REFERENCE_TABLES["rendering_npi"].attributes
    valid_from = F.col("ingestion_timestamp").alias("valid_from")
    providers = ClaimsData.open(spark, source).typed(
        "providers", "rendering_npi", valid_from, *attributes
    )
    deduplicated = get_latest_records(
        providers.dropna(subset="rendering_npi"), ["rendering_npi", "valid_from"]
    )
    version_window = Window.partitionBy("rendering_npi").orderBy("valid_from")
    attribute_struct = F.struct(*attributes)
    changes = deduplicated.withColumn(
        "changed",
        ~attribute_struct.eqNullSafe(F.lag(attribute_struct).over(version_window)),
    ).filter("changed")
    return changes.select(
        "rendering_npi",
        surrogate_key("rendering_npi").alias("provider_key"),
        F.row_number().over(version_window).alias("version"),
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        *attributes,
    )
