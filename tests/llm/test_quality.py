from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from claimloom.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from claimloom.llm.jobs import quality_verdicts
from claimloom.llm.labelled import sample_labelled_docs
from claimloom.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from claimloom.sources.warehouse import open_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_row_counter,
    documents,
    make_labels_df,
    split_words,
    make_text,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(rows):
    def compute_metrics(text):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeats = len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for i in range(3)
            }
        )
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        symbols = len(re.findall("[#*$%&|<>]", text))
        return (
            len(words),
            len("".join(words)),
            symbols,
            len(lines) - len(set(lines)),
            repeats,
            failed,
        )

    return Counter((doc_id, *compute_metrics(text or "")) for doc_id, text, *_ in rows)


def make_noisy_examples(seed):
    """Return features, true labels that are positive in two axis-aligned regions, and labels with 2% noise."""
    rng = np.random.default_rng(seed)
    features = dict(zip("xyzw", rng.random((4, 3000))))
    true_labels = (features["x"] > 0.85) | (
        (features["y"] <= 0.3) & (features["z"] > 0.6)
    )
    return features, true_labels, true_labels ^ (rng.random(3000) < 0.02)


def test_metrics_match_brute_force_without_python_udfs(spark, without_python):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A\t", "c\n", "\n", " \r\n", "é|", "d e "]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n)), "a") for n in range(120)),
    ]
    rows += [
        (300 + n, "p q r " * 10 + " ".join(map(str, range(29 + n))), "a")
        for n in range(2)
    ]
    tables = {
        "documents": with_conflicting_columns(documents(spark, rows)),
        "labels": make_labels_df(spark, "quality", []),
    }
    result_df = quality_verdicts(spark, tables)
    assert to_row_counter(result_df, *BASE_COLUMNS) == brute_force(rows)
    assert result_df.filter("kept = base_failed").isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir, sample_rows):
    assert to_row_counter(
        quality_verdicts(spark, sample_dir), *BASE_COLUMNS
    ) == brute_force(sample_rows)


def test_learns_compact_rules_from_noisy_labels_and_applies_them_in_order(spark):
    train_features, _, noisy_labels = make_noisy_examples(0)
    rules = learn_rules(train_features, noisy_labels)
    assert len(rules) <= 3 and sum(len(rule.conditions) for rule in rules) <= 7
    test_features, true_labels, _ = make_noisy_examples(1)
    matched_rules = [
        row[0]
        for row in spark.createDataFrame(pa.table(test_features))
        .select(first_matching_rule(rules))
        .collect()
    ]
    assert (
        matched_rules
        == np.select(
            [rule.covers(test_features) for rule in rules], list(map(str, rules)), None
        ).tolist()
    )
    assert (
        np.mean(np.array([rule is not None for rule in matched_rules]) == true_labels)
        > 0.99
    )


def test_random_or_constant_labels_produce_no_rules():
    features, true_labels, noisy_labels = make_noisy_examples(2)
    assert not any(
        learn_rules(features, labels)
        for labels in (
            true_labels ^ noisy_labels,
            true_labels | True,
            true_labels & False,
        )
    )


def test_learned_rules_generalize_to_held_out_documents(spark, sample_root):
    tables = open_tables(spark, str(sample_root / "sf0.1"))
    rules = learn_quality_rules(
        tables["documents"], tables["labels"].filter("doc_id % 2 = 0")
    )
    evaluated_df = evaluate_quality(tables["documents"], rules).join(
        tables["labels"].filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        evaluated_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_drops_rows_failing_any_rule_and_preserves_columns(spark, odd_docs):
    uppercase_df = documents(spark, [(20, make_text("loud", 90).upper(), "a")])
    rules = [Rule((Condition("capital_share", True, 0.5),))]
    filtered_df = drop_low_quality(
        odd_docs.unionByName(uppercase_df, allowMissingColumns=True), rules
    )
    assert filtered_df.columns == odd_docs.columns
    assert to_row_counter(filtered_df, "doc_id") == {
        (9,): 2,
        (10,): 2,
        (None,): 2,
        (-(2**63),): 1,
    }


def test_labelled_sample_is_bounded_and_ignores_null_labels(spark, odd_docs):
    labels_df = make_labels_df(
        spark,
        "quality",
        [(1, 0), (4, None), (None, 1), (9, 0), (9, 1), (10, 0), (99, 1)],
    )
    actual = to_row_counter(
        sample_labelled_docs(
            odd_docs, with_conflicting_columns(labels_df), "quality", 10
        ),
        "doc_id",
        "label",
    )
    assert actual == Counter([(1, False), (9, True), (10, False)])
    assert 1 <= sample_labelled_docs(odd_docs, labels_df, "quality", 2).count() <= 2


def test_empty_input_returns_no_rows(spark, no_docs):
    assert quality_verdicts(
        spark,
        {"documents": no_docs, "labels": make_labels_df(spark, "quality", [(1, 0)])},
    ).isEmpty()
