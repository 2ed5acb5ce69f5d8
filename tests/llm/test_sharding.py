from __future__ import annotations

import zlib
from collections import Counter
from itertools import islice
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.llm.jobs import shard_assignment
from claimloom.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import simulate_shuffle_loss, count_shuffled_rows
from tests.llm.corpora import EDGE_CASE_ROWS, to_row_counter


def assert_balanced_and_contiguous(assignments, total_rows, shards):
    sizes = [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]
    assert assignments == Counter(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


def assert_chi_square_fit(observed, expected, freedom):
    """Assert that Pearson's statistic is within four standard deviations of its mean, to catch bias or underdispersion."""
    assert abs(((observed - expected) ** 2 / expected).sum() - freedom) < 4 * np.sqrt(
        2 * freedom
    )


def draw_samples(spark, marked, total, draws, times):
    sample_col = sample_hypergeometric(
        *(F.lit(value).cast("long") for value in (marked, total, draws)), F.col("id")
    )
    return spark.range(times).select(sample_col).toArrow().column(0).to_numpy()


def test_samples_follow_hypergeometric_distribution(spark):
    pmf = np.array(
        [comb(6, hits) * comb(14, 9 - hits) / comb(20, 9) for hits in range(7)]
    )
    assert_chi_square_fit(
        np.bincount(draw_samples(spark, 6, 20, 9, times=20_000)),
        20_000 * pmf,
        freedom=6,
    )


def test_sample_mean_and_std_for_population_of_billions(spark):
    samples = draw_samples(spark, 40_000, 30 * 10**9, 15 * 10**9, times=1000)
    assert samples.mean() == pytest.approx(
        20_000, abs=13
    ) and samples.std() == pytest.approx(100, rel=0.1)


@pytest.mark.parametrize(
    ("marked", "total", "draws"),
    [(1, 2, 1), (3, 900, 300), (95, 100, 97), (400, 1000, 450)],
)
def test_samples_fit_narrow_skewed_and_wide_distributions(spark, marked, total, draws):
    outcomes = range(min(marked, draws) + 1)
    pmf = np.array(
        [
            comb(marked, hits) * comb(total - marked, draws - hits) / comb(total, draws)
            for hits in outcomes
        ]
    )
    observed = np.bincount(
        draw_samples(spark, marked, total, draws, times=100_000), minlength=len(pmf)
    )
    is_frequent = pmf > 1e-4
    assert not observed[pmf == 0].any()
    assert_chi_square_fit(
        observed[is_frequent], 100_000 * pmf[is_frequent], freedom=is_frequent.sum() - 1
    )


@pytest.mark.parametrize(
    ("marked", "total", "draws", "one"),
    [(0, 0, 0, 0), (1, 1, 1, 1), (0, 9, 4, 0), (9, 9, 4, 4)],
)
def test_degenerate_distribution_returns_its_only_outcome(
    spark, marked, total, draws, one
):
    assert set(draw_samples(spark, marked, total, draws, times=10)) == {one}


def test_sample_mean_and_std_for_population_of_trillions(spark):
    samples = draw_samples(spark, 2 * 10**12, 4 * 10**12, 2 * 10**12, times=20_000)
    assert samples.mean() == pytest.approx(
        10**12, abs=15_000
    ) and samples.std() == pytest.approx(500_000, rel=0.02)


def test_matrix_for_ten_billion_rows_has_exact_marginals_and_passes_chi_square(spark):
    sent = [2_500_000_000] * 4
    received = [500_000] * 20_000
    matrix = np.array(
        [
            row.counts
            for row in communication_matrix(spark, sent, received, seed=0).collect()
        ]
    )
    assert (
        matrix.sum(axis=1).tolist() == sent and matrix.sum(axis=0).tolist() == received
    )
    assert_chi_square_fit(matrix, 125_000, freedom=3 * 19_999)


def test_matrix_has_exact_marginals(spark):
    sent = [0, 700, 1, 0, 299, *[5] * 20]
    received = [500, 0, 1, 599]
    rows = dict(communication_matrix(spark, sent, received, seed=3).collect())
    assert {partition: sum(counts) for partition, counts in rows.items()} == {
        p: n for p, n in enumerate(sent) if n
    }
    assert (
        np.sum(list(rows.values()), axis=0).tolist() == received
        and min(map(min, rows.values())) == 0
    )


def test_assignments_are_uniformly_distributed(spark):
    sharded_rows = shuffle_into_shards(
        spark.range(20_000).toDF("doc_id"), 10, partition_rows=200
    ).collect()
    assert_balanced_and_contiguous(
        Counter((row.shard, row.slot) for row in sharded_rows), 20_000, 10
    )
    observed = np.bincount(
        [
            row.doc_id // 2000 * 40 + row.shard * 4 + row.slot // 500
            for row in sharded_rows
        ]
    )
    assert_chi_square_fit(observed, 50, freedom=9 * 39)


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    docs_df = spark.range(500).selectExpr(
        "id % 200 AS doc_id", "map('id', id) AS details"
    )

    def get_assignments(df, seed):
        return to_row_counter(
            shuffle_into_shards(df, 7, seed=seed), "details.id", "shard", "slot"
        )

    assert (
        get_assignments(docs_df, seed=0)
        == get_assignments(docs_df.repartition(3), seed=0)
        != get_assignments(docs_df, seed=1)
    )


def test_emits_each_row_exactly_once_after_shuffle_output_loss(spark, as_if_large):
    docs_df = spark.range(3000).selectExpr("id % 1000 AS doc_id", "id").repartition(5)
    row_iterator = shuffle_into_shards(docs_df, 7).toLocalIterator()
    sharded_rows = list(islice(row_iterator, 1000))
    simulate_shuffle_loss(spark)
    assert count_shuffled_rows(spark, lambda: sharded_rows.extend(row_iterator)) > 3000
    assert sorted(row.id for row in sharded_rows) == list(range(3000))
    assert_balanced_and_contiguous(
        Counter((row.shard, row.slot) for row in sharded_rows), 3000, 7
    )


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(session, sent, *args):
        partition_sizes.extend(sent)
        return communication_matrix(session, sent, *args)

    monkeypatch.setattr(
        "claimloom.llm.sharding.communication_matrix", record_partition_sizes
    )
    docs_df = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    assert_balanced_and_contiguous(
        to_row_counter(shuffle_into_shards(docs_df, 4), "shard", "slot"), 9000, 4
    )
    assert max(partition_sizes) < 2 * np.mean(partition_sizes)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_preserves_edge_case_rows(odd_docs, shards):
    sharded_df = shuffle_into_shards(odd_docs, shards)
    assert_balanced_and_contiguous(
        to_row_counter(sharded_df, "shard", "slot"), len(EDGE_CASE_ROWS), shards
    )
    assert to_row_counter(sharded_df.drop("shard", "slot")) == to_row_counter(
        odd_docs.drop("shard", "slot")
    )


def test_empty_input_returns_no_rows(no_docs):
    assert shuffle_into_shards(no_docs, 3).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100).toDF("doc_id"), 2),
        str(tmp_path / "shards"),
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_job_returns_metadata_for_every_record_without_python_udfs(
    spark, odd_docs, without_python
):
    result_df = shard_assignment(spark, {"documents": odd_docs})
    records = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in records
    )
    assert to_row_counter(result_df.drop("shard", "slot")) == expected
