"""Tests for toxicity scoring. The sentences, including the mild insults, are synthetic test data."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimloom.llm.jobs import toxicity_scores
from claimloom.llm.string_kernel import DECAY, MAX_GAPS, ORDER, LandmarkIndex
from claimloom.llm.toxicity import (
    SENTENCE_WORDS,
    WORD_CHARS,
    score_toxicity,
    split_sentences,
    train_toxicity,
)
from claimloom.sources.warehouse import open_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_row_counter,
    documents,
    make_labels_df,
    prose,
    make_text,
)

INSULTS = ("blockhead", "numbskull", "dimwit", "buffoon", "halfwit")
LOOKALIKES = ("block", "head", "wit", "buffet", "halfway")


def make_sentence(seed, *extra_words):
    words = [*prose(seed, 8), *extra_words]
    random.Random(seed).shuffle(words)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, (LOOKALIKES if n % 3 else INSULTS)[n % 5]))
        for n in range(900)
    ]
    return train_toxicity(
        documents(spark, rows),
        make_labels_df(spark, "toxic", [(n, int(n % 3 == 0)) for n in range(900)]),
    )


def score_texts(spark, model, texts):
    return [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]


def plain_features(word):
    """Return subsequence features of the space-padded word, with weights that decay per skipped character."""
    padded, features, sum_squares = f" {word} ", Counter(), 0
    for indices in combinations(range(len(padded)), ORDER):
        if (gaps := indices[-1] - indices[0] + 1 - ORDER) <= MAX_GAPS:
            features["".join(padded[index] for index in indices)] += DECAY**gaps
            sum_squares += DECAY ** (2 * gaps)
    return Counter(
        {sequence: weight / sum_squares**0.5 for sequence, weight in features.items()}
    )


def reference_kernel(text, landmark):
    features = sum(map(plain_features, text.split()), Counter())
    return sum(
        weight * features[sequence]
        for sequence, weight in plain_features(landmark).items()
    )


def test_kernel_matches_weighted_common_subsequence_count():
    words = ["dimwit", "bananana", "öde", "a"]
    texts = ["dimwit", "you dimxwit dimwitted", "ananas öde", "", "no"]
    expected = [[reference_kernel(text, word) for word in words] for text in texts]
    assert np.allclose(
        LandmarkIndex(words).kernel(texts), expected, atol=1e-6
    ) and expected[0][0] == pytest.approx(1)


def test_nystroem_features_reconstruct_kernel_and_model_returns_weighted_sum():
    landmarks = LandmarkIndex(["dimwit", "dimwits", "halfwit", "nitwit", "a"])
    kernel = landmarks.kernel(landmarks.words)
    coefficients = np.arange(5.0)
    features = kernel @ landmarks.whitening()
    assert np.allclose(features @ features.T, kernel, atol=1e-5)
    assert np.allclose(
        landmarks.machine(coefficients, 0).shares(pa.array(landmarks.words)),
        kernel @ coefficients,
    )


def test_splits_sentences_at_punctuation_newlines_and_max_length():
    texts = [
        'One, One, TWO!" t h r e e\nf.o.u.r',
        "",
        "up d0wn " * (SENTENCE_WORDS // 2) + "out",
    ]
    words, bounds = split_sentences(pa.array(texts))
    decoded_words = words.distinct.take(words.codes).to_pylist()
    sentences = [
        " ".join(decoded_words[start:end]).strip()
        for start, end in pairwise(words.bounds)
    ]
    assert sentences == [
        "one two",
        "three",
        "four",
        "",
        " ".join(["up dwn"] * (SENTENCE_WORDS // 2)),
        "out",
    ]
    assert bounds.tolist() == [0, 3, 4, 6]


@pytest.mark.parametrize("text", ["häm" * 80, "h ä m " * 80])
def test_long_word_is_chunked_without_losing_characters(text):
    words, _ = split_sentences(pa.array([text]))
    chunks = words.distinct.take(words.codes).to_pylist()
    assert "".join(chunks) == "häm" * 80 and max(map(len, chunks)) == WORD_CHARS


def test_training_handles_very_long_words(spark):
    rows = [
        (n, make_sentence(n, (LOOKALIKES if n % 3 else INSULTS)[n % 5]))
        for n in range(900)
    ]
    rows += [
        (901, "ha" * 200_000),
        (902, "a b c " * 100_000),
        (903, "no" * 200_000 + " dimwit"),
    ]
    trained_model = train_toxicity(
        documents(spark, rows),
        make_labels_df(spark, "toxic", [(n, int(n % 3 == 0)) for n, _ in rows]),
    )
    clean_score, toxic_score = score_texts(
        spark, trained_model, ["ha" * 300_000, "ha" * 300_000 + " dimwit"]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated = [
        "BLOCKHEAD",
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
        "dim-wit",
        "numbxskull",
        "bufffooooon",
        "blokhead",
    ]
    obfuscated += ["numb5kull", "halfqwit", "blockheads"]
    assert (
        min(
            score_texts(
                spark,
                model,
                [make_sentence(f"new {word}", word) for word in obfuscated],
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [make_sentence(f"clean {n}", *LOOKALIKES) for n in range(300)],
            )
        )
        < 0.3
    )


def test_detects_single_insult_at_end_of_long_text(spark, model):
    result = score_toxicity(
        documents(spark, [(1, make_text("long", 50_000) + ". You Dimwit")]), model
    ).first()
    assert result.score >= 0.7 and (result.n_offending, result.worst_sentence) == (
        1,
        "you dimwit",
    )


def test_edge_case_rows_are_scored_as_clean(odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    assert to_row_counter(
        scored_df.filter("score BETWEEN 0 AND 0.3"), "doc_id"
    ) == Counter((row[0],) for row in EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("labelled", "score"), [([], 0.5), ([(4, 0), (5, 0), (6, None), (None, 1)], 0.25)]
)
def test_score_is_constant_when_training_data_lacks_a_class(
    spark, odd_docs, labelled, score
):
    constant_model = train_toxicity(odd_docs, make_labels_df(spark, "toxic", labelled))
    assert score_texts(spark, constant_model, ["dimwit", None]) == pytest.approx(
        [score, score]
    )


def test_training_succeeds_without_informative_words(spark, odd_docs):
    trained_model = train_toxicity(
        odd_docs, make_labels_df(spark, "toxic", [(1, 1), (2, 0)]), iterations=1
    )
    assert score_texts(spark, trained_model, ["dimwit", ""]) == pytest.approx(
        [0.5, 0.5]
    )


def test_empty_input_returns_no_rows(no_docs, model):
    assert score_toxicity(no_docs, model).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, sample_root):
    tables = {
        name: open_tables(spark, str(sample_root / "sf0.1"))[name]
        for name in ("documents", "labels")
    }
    flipped_labels_df = tables["labels"].withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    rows = (
        toxicity_scores(spark, tables | {"labels": flipped_labels_df})
        .join(tables["labels"], "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )
