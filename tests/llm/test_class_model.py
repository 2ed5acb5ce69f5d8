from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from claimloom.llm.class_model import score_documents, train_class_model
from claimloom.llm.jobs import class_model_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_lowercase_words

END_TOKEN = None


def compute_unigram_metrics(train_rows, rows):
    counts = Counter(
        token
        for _, text, *_ in train_rows
        for token in [*split_lowercase_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for _, text, *_ in rows:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(text), END_TOKEN]
        ]
        yield len(token_counts), sum(map(bool, token_counts)), sum(
            log10((count + 0.1) / smoothed_total) for count in token_counts
        )


def compute_class_log_probs(model, train_rows, rows):
    """Compute reference log-probabilities from the model's definition, reusing only its word class assignments."""
    vocabulary = list(
        {
            word
            for _, text, *_ in [*train_rows, *rows]
            for word in split_lowercase_words(text)
        }
    )
    word_to_class = dict(zip(vocabulary, model.classes_of(vocabulary))) | {END_TOKEN: 0}
    n_classes = len(model.log_transitions)
    sequences = [
        [END_TOKEN, *split_lowercase_words(text), END_TOKEN]
        for _, text, *_ in train_rows
    ]
    word_counts = Counter(word for tokens in sequences for word in tokens[1:-1])
    transition_counts = Counter(
        (word_to_class[prev_word], word_to_class[word])
        for tokens in sequences
        for prev_word, word in pairwise(tokens)
    )
    class_counts = Counter(
        word_to_class[word] for tokens in sequences for word in tokens[1:]
    )
    class_vocab_sizes = Counter(map(word_to_class.get, word_counts))

    def compute_bigram_prob(prev_word, word):
        prev_class = word_to_class[prev_word]
        word_class = word_to_class[word]
        transition_prob = (transition_counts[prev_class, word_class] + 0.1) / (
            class_counts[prev_class] + 0.1 * n_classes
        )
        return transition_prob * (
            1
            if word is END_TOKEN
            else (word_counts[word] + 0.1)
            / (class_counts[word_class] + 0.1 * (class_vocab_sizes[word_class] + 1))
        )

    return [
        sum(
            log10(compute_bigram_prob(*bigram))
            for bigram in pairwise(
                [END_TOKEN, *split_lowercase_words(row[1]), END_TOKEN]
            )
        )
        for row in rows
    ]


@pytest.mark.parametrize("head_words", [40, 250_000])
def test_edge_case_scores_match_reference_for_any_broadcast_size(odd_docs, head_words):
    train_rows = [row for row in EDGE_CASE_ROWS if row[0] != 10]
    model = train_class_model(
        odd_docs.filter("doc_id IS DISTINCT FROM 10"), 6, 40, 2, head_words=head_words
    )
    actual = (
        score_documents(odd_docs, model)
        .select("n_tokens", "n_known", "unigram_score", "score")
        .collect()
    )
    expected = zip(
        compute_unigram_metrics(train_rows, EDGE_CASE_ROWS),
        compute_class_log_probs(model, train_rows, EDGE_CASE_ROWS),
    )
    assert np.allclose(
        sorted(actual),
        sorted((*metrics, score) for metrics, score in expected),
        rtol=1e-9,
    )


def test_exchange_clustering_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(0)
    pos_groups = [
        [f"{prefix}{n}" for n in range(8)] for prefix in ("the", "big", "dog", "runs")
    ]
    texts = [
        [rng.choice(group) for _ in range(5) for group in pos_groups]
        for _ in range(301)
    ]
    model = train_class_model(
        documents(spark, enumerate(map(" ".join, texts[1:]))),
        n_classes=9,
        iterations=12,
    )
    classes = [set(model.classes_of(group)) for group in pos_groups]
    assert sum(map(len, classes)) == len(set().union(*classes))
    held_out_df = documents(
        spark, [(0, " ".join(texts[0])), (1, " ".join(reversed(texts[0])))]
    )
    original_row, reversed_row = sorted(score_documents(held_out_df, model).collect())
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert original_row.perplexity < 10 and reversed_row.perplexity > 1000


def test_empty_model_scores_all_documents_and_empty_input_returns_no_rows(
    odd_docs, no_docs
):
    model = train_class_model(no_docs, iterations=1)
    scored = score_documents(odd_docs, model).collect()
    assert all(
        row.n_known == 0 and row.perplexity == pytest.approx(64) for row in scored
    )
    assert (
        len(scored) == len(EDGE_CASE_ROWS) and score_documents(no_docs, model).isEmpty()
    )


def test_job_returns_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    rows = sorted(sample_rows)
    result = sorted(class_model_scores(spark, sample_dir).collect())
    held_out_mask = [zlib.crc32(str(row[0]).encode()) % 10 == 0 for row in rows]
    expected = list(
        compute_unigram_metrics(
            [row for row, is_held_out in zip(rows, held_out_mask) if not is_held_out],
            rows,
        )
    )
    assert [row.held_out for row in result] == held_out_mask
    assert np.allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in result],
        expected,
        rtol=1e-9,
    )
    assert {row.train_tokens for row in result} == {
        sum(row.n_tokens for row in result if not row.held_out)
    }
    held_out_rows = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
