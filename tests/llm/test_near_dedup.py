from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimloom.definitions import read_function_sql
from claimloom.llm import minhash, near_dedup
from claimloom.llm.jobs import near_duplicate_components
from claimloom.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    build_star_edges,
)
from claimloom.session import checkpoint
from tests.comparison import assert_same_rows, connect, count_shuffled_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_row_counter,
    documents,
    split_lowercase_words,
    prose,
    min_doc_id,
    make_text,
)


def get_shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows, threshold_pct):
    sets = [get_shingles(row[1]) for row in rows]
    component = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            sets[a]
            and b not in component[a]
            and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
        ):
            merged = component[a] | component[b]
            for member in merged:
                component[member] = merged
    min_ids = [
        min_doc_id(rows[member][0] for member in members) for members in component
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    )


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def make_near_duplicate_chains(families, members):
    """Generate chains of edited copies, so many pairs are near the threshold and later copies drift from the original."""
    rng, texts = random.Random(1), []
    for family in range(families):
        variants = [prose(family, rng.choice([40, 120, 300]))]
        while len(variants) < members:
            variants.append(
                apply_random_edits(
                    rng.choice(variants),
                    rng.randint(0, 1 + len(variants[0]) // 45),
                    rng,
                )
            )
        texts += variants
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_edge_case_components_match_brute_force(odd_docs):
    assert to_row_counter(find_near_duplicates(odd_docs)) == brute_force(
        EDGE_CASE_ROWS, 80
    )


@pytest.mark.parametrize(("percent", "block_size"), [(80, 4), (85, 512)])
def test_edit_chain_components_match_brute_force(spark, percent, block_size):
    rows = make_near_duplicate_chains(families=8, members=50)
    result_df = find_near_duplicates(
        documents(spark, rows), percent / 100, block_size=block_size
    )
    assert to_row_counter(result_df) == brute_force(rows, percent)


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = prose("at", 104)
    below_threshold = prose("below", 104)
    rows = list(
        enumerate(
            map(
                " ".join,
                (
                    at_threshold,
                    at_threshold[:89],
                    below_threshold,
                    below_threshold[:88],
                ),
            )
        )
    )
    result_df = find_near_duplicates(documents(spark, rows), 0.85)
    assert to_row_counter(result_df, "doc_id", "component_id") == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def make_star_graph(spark, *spoke_sets):
    """Build a star graph whose centre has shingles 0 to 99 and return its spokes after edge verification."""
    shingles = [list(shingle_set) for shingle_set in (range(100), *spoke_sets)]
    shingles_df = spark.createDataFrame(
        pa.table(
            {"node": [b"%d" % n for n in range(len(shingles))], "shingles": shingles}
        )
    )
    edges_df = shingles_df.selectExpr("binary('0') AS centre", "node").filter(
        "node <> centre"
    )
    return near_dedup._verify_star_edges(edges_df, shingles_df, Fraction(4, 5))


def test_links_similar_spokes_when_neither_matches_centre(spark):
    spokes_df = make_star_graph(spark, range(30, 130), range(35, 135), range(-40, 60))
    members = near_dedup._find_components(
        spokes_df, Fraction(4, 5), block_size=1
    ).collect()
    assert (
        sorted(row.node for row in members) == [b"1", b"2"]
        and members[0].component == members[1].component
    )


def test_pages_sharing_only_boilerplate_are_not_candidates(spark):
    spokes_df = make_star_graph(
        spark,
        *([*range(85), *range(100 * page, 100 * page + 15)] for page in range(1, 200)),
    )
    empty_clusters_df = spokes_df.selectExpr("node", "node AS component").limit(0)
    assert near_dedup._find_candidate_spokes(
        spokes_df, empty_clusters_df, Fraction(4, 5)
    ).isEmpty()


def test_links_pages_through_template_without_all_pairs_comparison(spark):
    spokes_df = make_star_graph(
        spark,
        range(85),
        *([*range(85), *range(100 * page, 100 * page + 15)] for page in range(1, 400)),
    )
    empty_clusters_df = spokes_df.selectExpr("node", "node AS component").limit(0)
    links = []
    candidates_df = checkpoint(
        near_dedup._find_candidate_spokes(spokes_df, empty_clusters_df, Fraction(4, 5))
    )
    links_df = near_dedup._find_cross_cluster_links(
        candidates_df, Fraction(4, 5), block_size=20
    )
    assert (
        count_shuffled_rows(spark, lambda: links.extend(links_df.collect())) < 5 * 400
        and len(links) == 399
    )


def test_builds_one_star_edge_per_non_centre_member(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS node", "explode(array(-1, -2, id)) AS bucket"
    )
    assert to_row_counter(build_star_edges(members_df), "centre") == {(2999,): 2999}


def test_keeps_one_full_row_per_component(spark, odd_docs):
    duplicates_df = documents(
        spark,
        [
            (20, make_text("repeated", 80) + " more", "a"),
            (4, make_text("long", 29_000), "z"),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        odd_docs.unionByName(duplicates_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == odd_docs.columns
    assert to_row_counter(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in [*EDGE_CASE_ROWS, (4,)] if row[0] not in (5, 7)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


@pytest.mark.parametrize("length", [12, 60, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(length):
    texts = [
        " ".join(prose(pair, length)[start:])
        for pair in range(150)
        for start in (0, length // 4)
    ]
    signatures = minhash.compute_signatures(
        *minhash.compute_shingle_sets(pa.array(texts), 5), bins=128
    )
    similarity = (length - 4 - length // 4) / (length - 4)
    assert signatures.all() and np.mean(
        signatures[0::2] == signatures[1::2]
    ) == pytest.approx(similarity, abs=0.015)


@pytest.mark.parametrize("bins", [1, 7, 256, 300])
def test_signature_contains_only_shingles_from_its_own_text(bins):
    shingles, bounds = minhash.compute_shingle_sets(
        pa.array(["", "word", make_text(1, 7), make_text(2, 900)]), 5
    )
    hashes = [
        set(signature)
        for signature in minhash.compute_signatures(shingles, bounds, bins)
    ]
    assert (
        hashes[:2] == [{0}, {shingles[0]}]
        and hashes[2] <= set(shingles[1:4])
        and hashes[3] <= set(shingles[4:])
    )


def test_raises_when_too_few_bins_for_target_recall():
    with pytest.raises(ValueError, match="too few"):
        minhash.choose_band_size(0.5, bins=4, max_miss=1e-3)


def test_job_matches_reference_sql(spark, sample_dir):
    result = near_duplicate_components(spark, sample_dir).toArrow()
    assert_same_rows(
        result, connect(sample_dir), read_function_sql(near_duplicate_components)
    )
