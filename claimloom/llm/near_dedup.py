"""Near-duplicate detection using MinHash LSH, star-shaped candidate edges and exact Jaccard verification.

1. Hash each text to a few dozen LSH buckets. Documents with identical shingle sets collapse into one node.
2. For a bucket of n nodes, generate n - 1 candidate edges from its centre to the other nodes (the spokes),
   instead of all pairs.
3. Verify each edge on the full shingle sets. Verified edges connect nodes into clusters (the ``family`` column).
4. Two spokes may be similar to each other but not to their centre. An exact upper bound prunes most spokes;
   the rest are compared with the other clusters in their star, in blocks of bounded size.

As a result, any two documents that share a bucket and meet the threshold end up in the same component, and no
pair below the threshold is linked directly.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm import minhash
from claimloom.llm.batches import to_list_array, map_groups, map_texts
from claimloom.llm.text import select_id_and_text
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import lookup_join
from claimloom.operators.sieve import Sieve
from claimloom.session import checkpoint

# A spoke takes one extra block slot per this many shingles of difference from its centre, bounding block memory.
_SHINGLES_PER_SLOT = 1024

# Number of shingle columns per matrix multiplication when comparing two blocks.
_COLUMN_BATCH_SIZE = 4096


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Check whether two sets' Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compute_node_ids(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each shingle set, used as its graph node id."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]


def _sketch_batch(
    batch: pa.RecordBatch, width: int, bins: int, height: int
) -> pa.RecordBatch:
    shingles, offsets = minhash.compute_shingle_sets(batch["text"], width)
    buckets = minhash.compute_lsh_buckets(
        minhash.compute_signatures(shingles, offsets, bins), height
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "node": _compute_node_ids(shingles, offsets),
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(offsets)) * buckets.shape[1]
            ),
        }
    )


def _shingle_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingles, offsets = minhash.compute_shingle_sets(batch["text"], width)
    return pa.record_batch(
        {
            "node": _compute_node_ids(shingles, offsets),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }
    )


def build_star_edges(members: DataFrame) -> DataFrame:
    """Return the distinct edges from the ``centre`` of each ``bucket`` to every other ``node`` in it.

    The centre is the member with the highest degree, measured as the total size of its shared buckets. Among
    edited copies of a text this is the one closest to the original, so a cluster's buckets choose the same centre
    and most edges pass verification.
    """
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    degrees = lookup_join(members, shared_buckets, "bucket", "inner").groupBy("node")
    degrees = checkpoint(
        degrees.agg(
            F.sum("count").alias("company"), F.collect_set("bucket").alias("buckets")
        )
    )
    members = degrees.select("node", "company", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.expr("max(struct(company, node)).node AS centre")
    )
    return (
        lookup_join(members, centres, "bucket", "inner")
        .filter("node <> centre")
        .select("centre", "node")
        .distinct()
    )


def _verify_star_edges(
    edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each candidate edge by exact Jaccard similarity.

    Adds the spoke's set ``size``, the shingles only in the spoke (``beyond``), those only in the centre
    (``missing``), and whether the pair meets the threshold (``linked``).
    """
    centres = shingle_sets.toDF("centre", "centre_shingles").join(
        edges.select("centre").distinct(), "centre"
    )
    edge_diffs = lookup_join(
        edges.join(shingle_sets, "node"), centres, "centre", "inner"
    ).selectExpr(
        "centre",
        "node",
        "bigint(size(shingles)) AS size",
        "array_except(shingles, centre_shingles) AS beyond",
        "array_except(centre_shingles, shingles) AS missing",
    )
    overlap = F.expr("size - size(beyond)")
    return edge_diffs.withColumn(
        "linked",
        _meets_jaccard_threshold(
            threshold, overlap, F.col("size") + overlap + F.size("missing")
        ),
    )


def _find_candidate_spokes(
    spokes: DataFrame, clusters: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return spokes that could match a spoke in another cluster, with their symmetric ``difference`` from the centre.

    A spoke's overlap with another cluster is at most its overlap with the centre, plus those of its extra shingles
    that also occur in another cluster. This bound prunes pages that share only boilerplate, so a bucket full of
    them takes linear time. A spoke is ``promising`` if it passes even against a partner with as many unshared
    shingles as its own; every matching pair contains at least one such spoke.
    """
    spokes = spokes.join(clusters, "node", "left").withColumn(
        "family", F.coalesce("component", "node")
    )
    stars = spokes.groupBy("centre").agg(
        F.expr("min(size) AS smallest"), F.expr("min(family) < max(family) AS mixed")
    )
    spokes = checkpoint(lookup_join(spokes, stars.filter("mixed"), "centre", "inner"))

    extra_shingles = spokes.selectExpr(
        "centre", "node", "xxhash64(family) AS holder", "explode(beyond) AS shingle"
    )
    shingle_flags = extra_shingles.groupBy("centre", "shingle").agg(
        F.expr("min(holder) < max(holder) AS several")
    )
    shared_shingles = lookup_join(
        extra_shingles,
        shingle_flags.filter("several"),
        ["centre", "shingle"],
        "left_semi",
    )
    max_overlap = F.expr("size - size(beyond) + ifnull(count, 0)")
    is_promising = _meets_jaccard_threshold(
        threshold, max_overlap, 2 * F.col("size")
    ).alias("promising")
    return (
        spokes.join(
            shared_shingles.groupBy("centre", "node").count(),
            ["centre", "node"],
            "left",
        )
        .filter(
            _meets_jaccard_threshold(
                threshold,
                max_overlap,
                F.col("size") + F.greatest("smallest", max_overlap),
            )
        )
        .select(
            "centre",
            "node",
            "family",
            "size",
            is_promising,
            F.concat("beyond", "missing").alias("difference"),
        )
    )


def _count_shared_shingles(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right sets by multiplying indicator matrices."""
    sides = [side.combine_chunks() for side in (left, right)]
    left_shingles, right_shingles = (side.flatten() for side in sides)
    shared = pc.unique(left_shingles.filter(pc.is_in(left_shingles, right_shingles)))
    columns = [
        pc.index_in(side.flatten(), shared).fill_null(-1).to_numpy() for side in sides
    ]
    rows = [pc.list_parent_indices(side).to_numpy() for side in sides]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(shared) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, row, column in zip(matrices, rows, columns):
            in_batch = (column >= start) & (column < start + width)
            matrix[row[in_batch], column[in_batch] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _link_blocks(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a block of probes (``as_stray``) with a block of spokes and link the clusters that match.

    Returns at most one link per cluster rather than every matching pair. The symmetric difference of two sets
    equals that of their differences from the centre, so the full sets are not needed.
    """
    sides = cell.filter(cell["as_stray"]), cell.filter(pc.invert(cell["as_stray"]))
    differences = [side["difference"] for side in sides]
    diff_size_sums = np.add.outer(
        *(pc.list_value_length(side).to_numpy() for side in differences)
    )
    size_sums = np.add.outer(*(side["size"].to_numpy() for side in sides))
    is_match = _meets_jaccard_threshold(
        threshold,
        (size_sums - diff_size_sums) // 2 + _count_shared_shingles(*differences),
        size_sums,
    )

    clusters = pc.unique(cell["family"])
    probe_clusters, spoke_clusters = (
        pc.index_in(side["family"], clusters).to_numpy() for side in sides
    )
    roots = np.arange(len(clusters))
    for probe in np.flatnonzero(is_match.any(axis=1)):
        roots[np.isin(roots, roots[spoke_clusters[is_match[probe]]])] = roots[
            probe_clusters[probe]
        ]
    return pa.table({"a": clusters, "b": clusters.take(roots)}).filter(
        roots != np.arange(len(clusters))
    )


def _find_cross_cluster_links(
    candidates: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Find links (``a``, ``b``) between clusters by comparing each star's probe spokes with all its spokes.

    Every cross-cluster match includes a spoke outside the star's largest cluster, and also includes a
    ``promising`` spoke. The smaller of these two groups is used as the probe side.
    """
    slots = F.expr(f"1 + size(difference) div {_SHINGLES_PER_SLOT}")
    cluster_slots = candidates.groupBy("centre", "family").agg(
        F.sum(slots).alias("places"),
        F.sum(slots * F.col("promising").cast("int")).alias("promising_places"),
    )
    layout = cluster_slots.groupBy("centre").agg(
        F.expr("max(struct(places, family)).family AS largest"),
        F.expr("sum(promising_places) < sum(places) - max(places) AS by_promise"),
        F.expr(f"ceil(sum(places) / {block_size}) AS blocks"),
        F.expr(
            f"ceil(least(sum(promising_places), sum(places) - max(places)) / {block_size}) AS stray_blocks"
        ),
    )
    block_pairs_sql = """concat(
        transform(sequence(0, stray_blocks - 1), other -> named_struct(
            'as_stray', false, 'stray_block', other, 'block', pmod(xxhash64(node), blocks))),
        transform(if(if(by_promise, promising, family <> largest), sequence(0, blocks - 1), array()), other ->
            named_struct('as_stray', true, 'stray_block', pmod(xxhash64(node), stray_blocks), 'block', other)))"""
    with_layout = lookup_join(
        candidates, layout.filter("stray_blocks > 0"), "centre", "inner"
    )
    block_rows = with_layout.selectExpr(
        "centre", "family", "size", "difference", f"inline({block_pairs_sql})"
    )
    link_fn = partial(_link_blocks, threshold=threshold)
    return map_groups(
        block_rows, ["centre", "stray_block", "block"], link_fn, "a binary, b binary"
    )


def _find_components(
    spokes: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one link."""
    clusters = checkpoint(
        connected_components(
            spokes.filter("linked").selectExpr("centre AS a", "node AS b")
        )
    )
    candidates = checkpoint(_find_candidate_spokes(spokes, clusters, threshold))
    cross_links = checkpoint(
        _find_cross_cluster_links(candidates, threshold, block_size)
    )
    return (
        clusters
        if cross_links.isEmpty()
        else connected_components(cross_links.union(clusters))
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bins: int = 256,
    max_miss_rate: float = 5e-4,
    block_size: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked when the Jaccard similarity of their word shingle sets is at least ``threshold``.
    Each component is identified by its smallest id, and that document is kept. The signature's ``bins`` are banded
    so that a pair exactly at the threshold shares no bucket with a probability of about ``max_miss_rate`` or less.
    ``block_size`` is the number of documents per block in the final comparison and does not affect the result.

    Letters A to Z are lower-cased, and a text with fewer than ``shingle_words`` words forms a single shingle. A text
    without words is never linked and always kept. Each row is matched on its own text regardless of its id;
    ``component_id`` is null only if every id in the component is null.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    sketch_fn = partial(
        _sketch_batch,
        width=shingle_words,
        bins=bins,
        height=minhash.choose_band_size(threshold, bins, max_miss_rate),
    )
    texts = select_id_and_text(docs)
    sketches = checkpoint(
        map_texts(
            texts,
            sketch_fn,
            "doc_id long, n_shingles long, node binary, buckets array<long>",
        )
    )
    nodes = sketches.filter("n_shingles > 0").groupBy("node")
    representatives = nodes.agg(F.min("doc_id").alias("doc_id"))
    edges = checkpoint(
        build_star_edges(nodes.agg(F.explode(F.any_value("buckets")).alias("bucket")))
    )

    endpoints = edges.selectExpr("explode(array(centre, node)) AS node").distinct()
    candidates = Sieve(representatives.join(endpoints, "node").select("doc_id")).caught(
        texts
    )
    shingle_sets = map_texts(
        candidates,
        partial(_shingle_batch, width=shingle_words),
        "node binary, shingles array<long>",
    )
    spokes = checkpoint(
        _verify_star_edges(
            edges, shingle_sets.dropDuplicates(["node"]), exact_threshold
        )
    )

    assignments = representatives.join(
        _find_components(spokes, exact_threshold, block_size), "node", "left"
    )
    assignments = checkpoint(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = assignments.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    clustered = lookup_join(
        sketches,
        lookup_join(assignments.drop("doc_id"), min_ids, "component", "inner"),
        "node",
    )
    component = F.coalesce("smallest", "doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.equal_null("doc_id", component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows are dropped by id: rows with a null id are retained, and rows that share an id are retained if any of them
    is kept. Only texts that are candidates for removal are shuffled.
    """
    keep_flags = (
        find_near_duplicates(docs, threshold, shingle_words)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    dropped_ids = checkpoint(keep_flags.filter("NOT kept").select("doc_id"))
    candidates, non_candidates = Sieve(dropped_ids).split(docs)
    false_positives = candidates.select("doc_id", F.struct("*").alias("row")).join(
        dropped_ids, "doc_id", "left_anti"
    )
    return non_candidates.union(false_positives.select("row.*"))
