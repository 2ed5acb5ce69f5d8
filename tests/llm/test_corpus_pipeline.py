from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm import test_bpe, test_exact_dedup, test_mixing, test_near_dedup
from tests.llm.corpora import to_row_counter, make_labels_df, split_words


def run_pipeline_stages(spark, source, output_dir):
    """Run the pipeline and return the output of each stage."""
    corpus_pipeline.run(spark, source, str(output_dir))
    return [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_correctly_transforms_previous_stage_output(
    spark, sample_root, tmp_path
):
    source = sample_root / "sf0.001"
    *stage_dfs, tokens = run_pipeline_stages(spark, str(source), tmp_path)
    docs, labels = (
        spark.read.parquet(f"{source}/{name}.parquet")
        for name in ("documents", "labels")
    )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        df.select("doc_id", "text", "source").collect() for df in stage_dfs
    )
    assert docs.count() > len(filtered) > len(exact_deduped) > len(near_deduped)

    labelled = docs.join(labels, "doc_id").collect()
    passed_ids = {row.doc_id for row in filtered}
    assert all(
        (row.doc_id in passed_ids)
        == (row.quality == 1 and len(split_words(row.text)) >= 50)
        for row in labelled
    )
    expected_exact = test_exact_dedup.brute_force(filtered)
    expected_near = test_near_dedup.brute_force(exact_deduped, 80)
    for actual, expected in (exact_deduped, expected_exact), (
        near_deduped,
        expected_near,
    ):
        assert sorted(row.doc_id for row in actual) == sorted(
            doc_id for doc_id, *_, is_kept in expected if is_kept
        )

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    for source_name, target_words in test_mixing.compute_expected_targets(near_deduped)[
        1
    ].items():
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed if row.source == source_name
        )
        assert abs(sampled_words - target_words) <= max(
            len(split_words(row.text))
            for row in near_deduped
            if row.source == source_name
        )
    encoded = Counter((row.doc_id, tuple(row.token_ids)) for row in tokens.collect())
    assert encoded == Counter(
        (row.doc_id, test_bpe.round_trip_unchunked(row.text)[0]) for row in mixed
    )


def test_pipeline_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_docs, tmp_path
):
    source = {
        "documents": odd_docs,
        "labels": make_labels_df(spark, "quality", [(9, 1), (None, 0), (10, None)]),
    }
    *stage_dfs, tokens = run_pipeline_stages(spark, source, tmp_path)
    assert all(df.columns == odd_docs.columns for df in stage_dfs)
    assert to_row_counter(stage_dfs[2], "doc_id") == {
        (9,): 1,
        (10,): 2,
        (None,): 1,
        (-(2**63),): 1,
    }
    assert to_row_counter(tokens, "doc_id") == to_row_counter(stage_dfs[3], "doc_id")


def test_empty_corpus_returns_no_tokens(spark, no_docs, tmp_path):
    source = {"documents": no_docs, "labels": make_labels_df(spark, "quality", [])}
    tokens = run_pipeline_stages(spark, source, tmp_path)[-1]
    assert tokens.isEmpty() and "token_ids" in tokens.columns
