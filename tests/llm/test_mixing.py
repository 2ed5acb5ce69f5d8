from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.errors import InputError
from claimloom.llm.jobs import source_mix, plan_default_mix
from claimloom.llm.mixing import allocate_capped_targets, plan_mix, solve_token_flows
from tests.llm.corpora import EDGE_CASE_ROWS, to_row_counter, split_words


def compute_expected_targets(rows):
    """Return source sizes and default targets, redistributing the excess until no target exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, set()
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(2 * sizes[name] for name in capped)
        per_weight = remaining_budget / sum(
            weights[name] for name in names if name not in capped
        )
        targets = {
            name: 2 * sizes[name] if name in capped else per_weight * weights[name]
            for name in names
        }
        if not (
            over_cap := {name for name in names if targets[name] > 2 * sizes[name]}
        ):
            return sizes, targets
        capped |= over_cap


def assert_meets_targets(result, rows):
    sizes, targets = compute_expected_targets(rows)
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    for name, target in targets.items():
        source_rows = [row for row in result if row.source == name]
        assert all(
            row.source_size == sizes[name] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_redistributes_excess_to_uncapped_sources():
    assert allocate_capped_targets(
        {"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 100
    ) == {"a": 10, "b": 60, "c": 30}


def test_allocates_shared_documents_to_minimize_repetition():
    flows = solve_token_flows(
        {("a",): 800, ("a", "b"): 80, ("b",): 80}, {"a": 400, "b": 160}, max_epochs=2
    )
    assert flows == {(("a",), "a"): 400, (("a", "b"), "b"): 80, (("b",), "b"): 80}


def test_meets_quotas_with_many_overlapping_patterns():
    rng = random.Random(0)
    names = [f"source {number}" for number in range(40)]
    patterns = (
        tuple(sorted(rng.sample(names, rng.randint(1, 5)))) for _ in range(30_000)
    )
    supply = {pattern: int(1000 * rng.paretovariate(1.2)) for pattern in patterns}
    quotas = Counter()
    source_totals = Counter()
    pattern_totals = Counter()
    for pattern, tokens in supply.items():
        quotas[pattern[0]] += 3 * tokens // 2
    for (pattern, name), tokens in solve_token_flows(
        supply, quotas, max_epochs=2
    ).items():
        source_totals[name] += tokens
        pattern_totals[pattern] += tokens
    assert source_totals == quotas and all(
        0 < tokens <= 2 * supply[pattern] for pattern, tokens in pattern_totals.items()
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 4, 8]), min_size=4, max_size=4),
    st.tuples(*[st.integers(0, 5)] * 3),
)
def test_solver_finds_min_cost_max_flow(sizes, demands):
    supply = dict(zip([("a",), ("a", "b"), ("b", "c"), ("c",)], sizes))
    quotas = dict(zip("abc", demands))
    arcs = sorted(
        ((pattern, name) for pattern in supply for name in pattern),
        key=lambda arc: arc[1],
    )

    def score_flow(amounts):
        used = Counter()
        for (pattern, _), amount in zip(arcs, amounts):
            used[pattern] += amount
        if any(used[pattern] > 2 * supply[pattern] for pattern in supply):
            return -1, 0
        return used.total(), -sum(
            nth / supply[pattern]
            for pattern in supply
            for nth in range(1, used[pattern] + 1)
        )

    splits = [
        [(x, y) for x in range(quota + 1) for y in range(quota + 1 - x)]
        for quota in demands
    ]
    candidate_flows = [sum(choice, ()) for choice in product(*splits)]
    flows = solve_token_flows(supply, quotas, max_epochs=2)
    actual = tuple(flows.get(arc, 0) for arc in arcs)
    assert actual in candidate_flows and score_flow(actual) == max(
        map(score_flow, candidate_flows)
    )


def test_overlapping_sources_meet_targets_and_sampling_depends_on_seed(spark):
    tags_expr = "CASE WHEN id % 3 = 0 THEN array('web', 'code') WHEN id % 30 = 1 THEN array('code') ELSE array('web') END"
    docs_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS doc_id", f"{tags_expr} AS tags", "1 + id % 7 AS tokens"
    )
    mixes = [
        plan_mix(
            docs_df,
            {"web": 1, "code": 1},
            sources="tags",
            size=F.col("tokens"),
            seed=seed,
        )
        for seed in (0, 1)
    ]
    draws = mixes[0].draws(docs_df).collect()
    for name, target in mixes[0].targets.items():
        assert sum(
            row.tokens * row.drawn_for.count(name) for row in draws
        ) == pytest.approx(target, abs=14)
    assert all(set(row.drawn_for) <= set(row.tags) for row in draws)
    assert {len(row.drawn_for) for row in draws if "code" in row.tags} == {1, 2}
    assert {len(row.drawn_for) for row in draws if "code" not in row.tags} == {0, 1}
    assert to_row_counter(mixes[0].apply(docs_df), "doc_id") == +Counter(
        {(row.doc_id,): len(row.drawn_for) for row in draws}
    )
    assert to_row_counter(mixes[0].apply(docs_df), "doc_id") != to_row_counter(
        mixes[1].apply(docs_df), "doc_id"
    )


def test_edge_case_mix_meets_targets_and_preserves_columns(spark, odd_docs):
    assert_meets_targets(
        source_mix(spark, {"documents": odd_docs}).collect(), EDGE_CASE_ROWS
    )
    mixed_df = plan_default_mix(odd_docs).apply(odd_docs)
    assert mixed_df.columns == odd_docs.columns and set(
        to_row_counter(mixed_df)
    ) <= set(to_row_counter(odd_docs))


def test_sample_data_meets_targets_regardless_of_partitioning(
    spark, sample_dir, sample_rows
):
    result = source_mix(spark, sample_dir).collect()
    assert_meets_targets(result, sample_rows)
    repartitioned_df = spark.read.parquet(
        f"{sample_dir}/documents.parquet"
    ).repartition(5)
    assert sorted(
        source_mix(spark, {"documents": repartitioned_df}).collect()
    ) == sorted(result)


def test_empty_input_returns_no_rows(spark, no_docs):
    assert source_mix(spark, {"documents": no_docs}).isEmpty()


def test_raises_when_max_patterns_is_exceeded(odd_docs):
    with pytest.raises(InputError, match="more than 2"):
        plan_mix(odd_docs, {}, max_patterns=2)
