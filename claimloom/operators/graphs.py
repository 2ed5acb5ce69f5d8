"""Graph algorithms implemented as joins and aggregations. Each iteration ends in a reliable checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import checkpoint_for_lookup, lookup_join
from claimloom.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

# Roughly the number of edges needed to justify a task's scheduling overhead in every iteration.
_EDGES_PER_TASK = 100_000


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        canonical_edges.distinct(), links=F.count("*")
    )
    return checkpointed_df, metrics["links"]


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` in ``edges`` to a ``component``: its neighbour with the lowest hash.

    With an odd ``seed`` the node itself is also a candidate; otherwise an isolated edge's endpoints would only swap labels.
    """
    node_rank, neighbour_rank = (
        f"named_struct('rank', xxhash64({endpoint}, {seed}), 'node', {endpoint})"
        for endpoint in ("node", "other")
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    candidate = f"least({node_rank}, {neighbour_rank})" if seed % 2 else neighbour_rank
    return checkpoint_for_lookup(
        directed_edges.groupBy("node").agg(
            F.expr(f"min({candidate}).node AS component")
        )
    )[0]


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined_df = lookup_join(df, leaders.toDF(column, "_leader"), column)
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in columns ``a`` and ``b`` with its ``component``, identified by an arbitrary member.

    A row with one null endpoint adds a node but no edge. Uses randomised contraction (Boegeholz, Brand
    and Todor, 2020): every node merges into its neighbour with the smallest hash, reseeded on each
    iteration. The graph shrinks by a constant factor per iteration, so a path takes a logarithmic number
    of iterations and a star takes two. A high-degree node's neighbours are only aggregated, never collected.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    remaining_edges, edge_count = _deduplicate_edges(edges)
    contractions = []
    while edge_count:
        leaders = _elect_leaders(remaining_edges, seed=len(contractions))
        contractions.append(leaders)
        remaining_edges, edge_count = _deduplicate_edges(
            _relabel(_relabel(remaining_edges, "a", leaders), "b", leaders)
        )

    nodes = edges.selectExpr("explode(array(a, b)) AS node").dropna().distinct()
    components = nodes.withColumn("component", F.col("node"))
    for leaders in contractions:
        components = _relabel(components, "component", leaders)
    return components


def partition_normalized_edges(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Normalize edge weights per source into ``share``, and partition the edges evenly by ``source`` and ``salt``.

    A high-degree node gets enough salts to keep each bucket well below ``edges_per_task``. Every node also gets a
    zero-weight self-loop, which keeps it in every iteration and records how many ``salts`` its score is replicated to.
    """
    source_totals = edges.groupBy("source").agg(
        F.sum("weight").alias("sent"),
        F.ceil(10 * F.count("*") / edges_per_task).alias("salts"),
    )
    salted_edges = lookup_join(edges, source_totals, "source", "inner").selectExpr(
        "source",
        "pmod(xxhash64(target), salts) AS salt",
        "target",
        "weight / sent AS share",
        "1L AS salts",
    )
    self_loops = nodes.join(source_totals, F.col("node") == F.col("source"), "left")
    normalized_edges, metrics = checkpoint_with_metrics(
        salted_edges.union(
            self_loops.selectExpr("node", "0L", "node", "0D", "ifnull(salts, 1)")
        ),
        edges=F.count("*"),
    )
    num_partitions = min(
        1 + metrics["edges"] // edges_per_task,
        get_shuffle_partitions(nodes.sparkSession),
    )
    return normalized_edges.repartition(num_partitions, "source", "salt")


def weighted_pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to the distinct ``nodes`` (column ``node``), iterating a fixed number of times from 1/N.

    ``edges`` has one ``weight`` per ``source`` and ``target``. Dangling nodes distribute their score over all nodes.
    Since scores sum to 1, the dangling mass is whatever the edges did not propagate, so it needs no extra pass.
    Edges are partitioned and cached once. Contributions to a high-degree node are partially aggregated map-side.
    """
    nodes = checkpoint(nodes)
    normalized_edges = partition_normalized_edges(nodes, edges).persist()

    def sum_contributions(scored_edges: DataFrame) -> tuple[DataFrame, dict]:
        contributions = scored_edges.groupBy(F.expr("target AS node")).agg(
            F.expr("sum(score * share) AS received"), F.expr("max(salts) AS salts")
        )
        return checkpoint_for_lookup(
            contributions,
            nodes=F.count("*"),
            carried=F.expr("ifnull(sum(received), 0)"),
        )

    def compute_scores(contributions: DataFrame, metrics: dict) -> DataFrame:
        base_score = (1 - damping * metrics["carried"]) / max(metrics["nodes"], 1)
        return contributions.selectExpr(
            "node", "salts", f"{base_score}D + {damping}D * received AS score"
        )

    try:
        contributions, metrics = sum_contributions(
            normalized_edges.withColumn("score", F.lit(0.0))
        )
        for _ in range(iterations):
            salt_expr = "explode(sequence(0, salts - 1)) AS salt"
            source_scores = compute_scores(contributions, metrics).selectExpr(
                "node AS source", salt_expr, "score"
            )
            contributions, metrics = sum_contributions(
                normalized_edges.join(source_scores, ["source", "salt"])
            )
    finally:
        normalized_edges.unpersist()
    return nodes.join(compute_scores(contributions, metrics).drop("salts"), "node")
