"""Test operators against brute-force results on skewed synthetic data, where one key has at least a third of the rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from claimloom.errors import EmptyBatchError, InputError, MissingColumnsError
from claimloom.operators import (
    cleaning,
    columns,
    graphs,
    intervals,
    joins,
    latest,
    ordered,
    pairs,
)
from claimloom.operators.partitioning import hot_keys, spread
from claimloom.operators.sieve import BLOOM_FILTER_WORDS, Sieve
from tests.comparison import rows_of
from tests.samples import make_table_df, line, make_df_from_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot", "hot", "a", "b", "c"]


@pytest.fixture
def rng():
    return random.Random(3)


def day(number):
    return None if number is None else date(2025, 1, 1) + timedelta(number)


def to_row_counter(df):
    return Counter(map(tuple, df.collect()))


def test_column_names_are_normalized(spark):
    raw_df = spark.range(1).selectExpr("1 AS ` Long  Description `", "2 AS `Code(s)`")
    assert columns.with_clean_names(raw_df, {"code_s": "code"}).columns == [
        "long_description",
        "code",
    ]
    with pytest.raises(InputError):
        columns.with_clean_names(raw_df.toDF("a b", "A-B"))


def test_union_matches_columns_by_name(spark):
    dfs_by_label = {
        "old": make_df_from_tuples(spark, [(1, 2)], "a int, b int"),
        "new": make_df_from_tuples(spark, [(3, 4)], "c int, a int"),
    }
    assert rows_of(columns.union_with_label(dfs_by_label, "part")) == [
        ("new", 4, None, 3),
        ("old", 1, 2, None),
    ]


def test_cleaning_rules_apply_only_to_existing_columns(spark):
    schema = "ndc_code string, days_supply string, fill_date string, paid_amount string, note string, run_id string"
    cleaned_df = cleaning.standardize(
        make_df_from_tuples(
            spark, [(" ab ", "30", "3/4/2025", "N/A", " x ", " r ")], schema
        )
    )
    assert rows_of(cleaned_df) == [("AB", 30, date(2025, 3, 4), None, "x", " r ")]
    imputed_df = cleaning.impute_zeros(cleaned_df)
    assert rows_of(
        imputed_df,
        "paid_amount",
        "paid_amount_imputed_flag",
        "days_supply_imputed_flag",
    ) == [(0, 1, 0)]


@pytest.mark.parametrize(
    ("kept", "rejected"), [(["claim_id", "member_id"], 2), (["claim_id"], 1), ([], 0)]
)
def test_required_key_validation_checks_only_existing_columns(spark, kept, rejected):
    df = make_df_from_tuples(
        spark,
        [("C", "M", 1), (" ", "M", 2), ("C", None, 3)],
        "claim_id string, member_id string, n int",
    )
    split_result = cleaning.split_on_required_keys(df.select("n", *kept))
    assert (split_result.passed.count(), split_result.rejected.count()) == (
        3 - rejected,
        rejected,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_standard_join(spark, how, null_safe):
    df = make_df_from_tuples(
        spark, [("hot", 1), ("hot", 2), ("x", 3), (None, 4)], "k string, n int"
    )
    lookup_df = make_df_from_tuples(
        spark, [("hot", "H"), (None, "N"), ("y", "Y")], "k string, name string"
    )
    expected_df = df.join(
        lookup_df,
        df.k.eqNullSafe(lookup_df.k) if null_safe else df.k == lookup_df.k,
        how,
    ).drop(lookup_df.k)
    assert to_row_counter(
        joins.lookup_join(df, lookup_df, "k", how, null_safe)
    ) == to_row_counter(expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_standard_join(spark, how):
    keys = (
        ["hot"] * 1500
        + [None] * 1000
        + ["unlisted"] * 1000
        + [f"k{i}" for i in range(500)]
    )
    df = make_df_from_tuples(spark, [(key,) for key in keys], "k string").repartition(7)
    lookup_df = make_df_from_tuples(
        spark, [("hot", "H"), (None, "N"), ("k1", "K")], "k string, name string"
    )
    skewed_keys = hot_keys(df)
    assert set(skewed_keys["k"]) == {"hot", None, "unlisted"}
    assert to_row_counter(
        joins.salted_lookup(df, lookup_df, "k", skewed_keys, how)
    ) == to_row_counter(df.join(lookup_df, "k", how))


def test_group_totals_treat_null_as_a_group(spark):
    df = make_df_from_tuples(
        spark, [("a", 1), ("a", 2), (None, 4), (None, 8)], "k string, n int"
    )
    assert rows_of(joins.with_group_totals(df, ["k"], t=F.sum("n")), "n", "t") == [
        (1, 3),
        (2, 3),
        (4, 12),
        (8, 12),
    ]
    assert rows_of(joins.with_group_totals(df, [], t=F.sum("n")), "t") == [(15,)] * 4


def test_get_latest_records_does_not_mix_values_across_versions(spark):
    versions = [("a", 1, "z", "z"), ("a", 2, None, "y"), ("a", 2, "b", None)]
    df = make_df_from_tuples(spark, versions, "k string, t int, x string, y string")
    assert rows_of(latest.get_latest_records(df, ["k"], ["t"], first=F.min("t"))) == [
        ("a", 2, "b", None, 1)
    ]


def test_batch_selection(spark):
    lines_df = make_table_df(
        spark,
        "claims_lines",
        [line("A"), line("B", number=2), line("C", number=2, run_id="load-0")],
    )
    for requested, expected, claim_ids in [
        ("latest", "load-2", "B"),
        ("load-1", "load-1", "A"),
        ("all", "all", "ABC"),
    ]:
        df, batch = latest.select_batch(lines_df, requested, "lines")
        assert (batch, rows_of(df, "claim_id")) == (
            expected,
            [(claim_id,) for claim_id in claim_ids],
        )
    for df, requested in [
        (lines_df, "load-9"),
        (lines_df.limit(0), "latest"),
        (lines_df.limit(0), "all"),
    ]:
        with pytest.raises(EmptyBatchError):
            latest.select_batch(df, requested, "lines")
    with pytest.raises(MissingColumnsError):
        latest.select_batch(lines_df.drop("run_id"), "latest", "lines")


@pytest.mark.parametrize("loads", [[], [1, 1], [1, 2, 3, 12]])
def test_split_by_ingestion_time_preserves_all_rows_in_order(spark, loads):
    lines_df = make_table_df(
        spark, "claims_lines", [line("A", number=number) for number in loads]
    )
    splits = [
        rows_of(split_df, "ingestion_timestamp")
        for split_df in latest.split_by_ingestion_time(lines_df, 3)
    ]
    assert len(splits) == 3 and sum(splits, []) == rows_of(
        lines_df, "ingestion_timestamp"
    )


def test_repartition_is_skipped_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=8)
    assert spread(df, "id") is df
    assert to_row_counter(spread(df.coalesce(1), "id")) == to_row_counter(df)


def test_running_totals_lag_and_rank_are_correct_across_partitions(spark, rng):
    data = [
        (rng.choice([*KEYS, None]), position, rng.choice([None, 1, 5, 5, -2]))
        for position in range(200)
    ]
    df = make_df_from_tuples(spark, data, "k string, place int, n int")
    rows_by_key = {key: [row for row in data if row[0] == key] for key, _, _ in data}

    def get_prefix(key, position):
        return [
            n for _, row_position, n in rows_by_key[key] if row_position <= position
        ]

    expected_totals = [
        (
            k,
            p,
            n,
            sum(filter(None, get_prefix(k, p))),
            sum(filter(None, get_prefix(k, 200))),
        )
        for k, p, n in data
    ]
    assert to_row_counter(
        ordered.with_running_totals(df, ["k"], ["place"], n=F.col("n"))
    ) == Counter(expected_totals)
    expected_lags = [(k, p, n, [None, *get_prefix(k, p)][-2]) for k, p, n in data]
    assert to_row_counter(
        ordered.with_lag(df, ["k"], ["place"], "n", "before")
    ) == Counter(expected_lags)
    expected_ranks = [
        (k, p, n, 1 + sum(other > n for other in get_prefix(k, 200) if other))
        for k, p, n in data
        if n
    ]
    assert to_row_counter(
        ordered.rank_descending(df.dropna(subset="n"), ["k"], "n", "rank")
    ) == Counter(expected_ranks)


def test_span_coverage(spark, rng):
    scopes = ["x", "y", None]
    day_offsets = [None, *range(30)]
    spans = [
        (
            rng.choice(KEYS),
            rng.choice(scopes),
            day(rng.choice(day_offsets)),
            day(rng.choice(day_offsets)),
        )
        for _ in range(14)
    ]
    points = list(itertools.product({*KEYS, "unknown"}, scopes, map(day, range(31))))

    def compute_expected_coverage(key, scope, point_date):
        key_spans = [span for span in spans if span[0] == key]
        active_scopes = [
            span_scope
            for _, span_scope, start, end in key_spans
            if start and end and start <= point_date <= end
        ]
        return (
            key,
            scope,
            point_date,
            bool(key_spans),
            bool(active_scopes),
            scope is not None and scope in active_scopes,
        )

    result_df = intervals.compute_span_coverage(
        make_df_from_tuples(spark, points * 2, "k string, s string, d date"),
        make_df_from_tuples(spark, spans, "k string, s string, first date, last date"),
        *("k", "s", "d", "first", "last"),
    )
    assert to_row_counter(result_df) == Counter(
        itertools.starmap(compute_expected_coverage, points)
    )


def test_next_start_skips_overlapping_intervals(spark, rng):
    starts = [rng.randrange(40) for _ in range(80)]
    stays = [
        (rng.choice(KEYS), day(start), day(start + rng.randrange(4)), n)
        for n, start in enumerate(starts)
    ]

    def find_next_stay(key, end):
        return min(
            (
                (start, n)
                for stay_key, start, _, n in stays
                if stay_key == key and start > end
            ),
            default=(None, None),
        )

    df = make_df_from_tuples(spark, stays, "k string, first date, last date, n int")
    expected = Counter(stay + find_next_stay(stay[0], stay[2]) for stay in stays)
    assert (
        to_row_counter(intervals.with_next_start(df, "k", "first", "last", "n"))
        == expected
    )


@pytest.mark.parametrize("max_gap", [0, 3])
def test_merge_intervals_matches_brute_force_gaps_and_islands(spark, rng, max_gap):
    starts = [rng.randrange(120) for _ in range(70)]
    spans = [
        (rng.choice(KEYS), start, start + rng.randrange(-2, 9)) for start in starts
    ]
    expected = []
    for key in set(KEYS):
        key_spans = [
            range(start, end + 1)
            for span_key, start, end in spans
            if span_key == key and start <= end
        ]
        islands = []
        for covered_day in sorted(set().union(*key_spans)):
            if islands and covered_day - islands[-1][-1] - 1 <= max_gap:
                islands[-1].append(covered_day)
            else:
                islands.append([covered_day])
        for i, island in enumerate(islands):
            gap = island[0] - islands[i - 1][-1] - 1 if i else None
            expected.append(
                (
                    key,
                    i + 1,
                    day(island[0]),
                    day(island[-1]),
                    gap,
                    sum(span[0] in island for span in key_spans),
                )
            )
    date_spans = [
        (key, day(start), day(end))
        for key, start, end in [*spans, ("a", None, 3), ("a", 3, None)]
    ]
    df = make_df_from_tuples(spark, date_spans, "k string, first date, last date")
    assert to_row_counter(
        intervals.merge_intervals(df, ["k"], "first", "last", max_gap, spans=F.lit(1))
    ) == Counter(expected)


@pytest.mark.parametrize("min_groups", [1, 5, 70])
def test_frequent_pairs(spark, rng, min_groups):
    baskets = [set(range(210))] * 2 + [
        {0, 1, *rng.choices(range(15), k=rng.randrange(5))} for _ in range(90)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_groups
    ]
    df = make_df_from_tuples(
        spark,
        [(g, item) for g, basket in enumerate(baskets) for item in basket] * 2,
        "g int, item int",
    )
    assert expected and to_row_counter(
        pairs.find_frequent_pairs(df, "g", "item", min_groups)
    ) == Counter(expected)


def test_frequent_combinations(spark, rng):
    def generate_rows(count):
        return [
            (rng.choice([0, rng.randrange(40)]), f"v{int(rng.expovariate(0.4))}")
            for _ in range(count)
        ]

    tags = generate_rows(90)
    events = generate_rows(400)
    counts = Counter(
        (tag, event)
        for tag_group, tag in set(tags)
        for event_group, event in events
        if tag_group == event_group
    )
    expected = [
        (*pair, n, counts.total())
        for pair, n in counts.items()
        if n * 100 >= counts.total()
    ]
    result_df = pairs.find_frequent_combinations(
        make_df_from_tuples(spark, tags, "g int, tag string"),
        make_df_from_tuples(spark, events, "g int, event string"),
        "g",
        0.01,
    )
    assert 0 < len(expected) < len(counts) and to_row_counter(result_df) == Counter(
        expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"c{n}" for n in range(150)]
    star = ["hub", *(f"s{n}" for n in range(100))]
    degenerate_edges = [("alone", None), ("loop", "loop"), (None, None)]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", target) for target in star),
        *degenerate_edges,
    ]
    nodes_by_component = defaultdict(list)
    for node, component in graphs.connected_components(
        make_df_from_tuples(spark, edges, "a string, b string")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        [sorted(chain), sorted(star), ["alone"], ["loop"]]
    )


@pytest.mark.parametrize("words", [1, BLOOM_FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words):
    df = spark.range(3000).selectExpr(
        "nullif(id, 1000) AS row", "string(id % 7) AS word"
    )
    keys_df = df.filter("row IS NULL OR row % 10 = 5")
    bloom_filter = Sieve(keys_df, words)
    candidates, non_matches = map(rows_of, bloom_filter.split(df))
    assert (
        set(rows_of(keys_df))
        <= set(rows_of(bloom_filter.caught(df)))
        <= set(candidates)
    )
    assert len({*candidates, *non_matches}) == len(candidates) + len(
        non_matches
    ) == 3000 and (len(candidates) < 310) == (words > 1)


def test_pagerank_redistributes_dangling_node_scores(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (3, 0, 2)]
    out_weights = {
        source: sum(weight for edge_source, _, weight in edges if edge_source == source)
        for source, _, _ in edges
    }
    scores = [1 / 5] * 5
    for _ in range(3):
        dangling_mass = sum(
            score for node, score in enumerate(scores) if node not in out_weights
        )
        contributions = [
            sum(scores[s] * w / out_weights[s] for s, t, w in edges if t == node)
            for node in range(5)
        ]
        scores = [
            0.15 / 5 + 0.85 * (contribution + dangling_mass / 5)
            for contribution in contributions
        ]
    edges_df = make_df_from_tuples(
        spark, edges, "source bigint, target bigint, weight int"
    )
    result_df = graphs.weighted_pagerank(
        spark.range(5).toDF("node"), edges_df, iterations=3
    )
    assert [score for _, score in rows_of(result_df)] == pytest.approx(scores)
