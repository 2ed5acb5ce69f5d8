"""Sentence-level toxicity scoring with a string-kernel support vector machine (SVM).

The SVM is trained on labelled sentences. Longer texts use multiple-instance learning: a label means that either
all sentences are clean or at least one is toxic (Andrews, Tsochantaridis and Hofmann, 2002). Training is therefore
iterative: Spark finds the highest-scoring sentence of each labelled text, and the SVM is refitted on those.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from functools import partial
from itertools import compress
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    map_texts,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)
from claimloom.llm.labelled import sample_labelled_docs
from claimloom.llm.string_kernel import (
    LandmarkIndex,
    KernelClassifier,
    fit_kernel_classifier,
    extract_subsequences,
)
from claimloom.llm.text import select_id_and_text
from claimloom.session import checkpoint_with_metrics

# Longer sentences are scored in chunks of this many words, so weak matches cannot accumulate.
SENTENCE_WORDS = 24

# Longer words are scored in chunks of this many characters, which bounds the sentence size.
WORD_CHARS = 100

# Maximum number of character n-grams in the initial classifier.
_SEED_SEQUENCES = 5000

# Cap on an n-gram's log-likelihood ratio, so duplicates of one text cannot dominate the weights.
_MIN_EVIDENCE = 20

# Skip a toxic text if the initial classifier scores its most toxic word below this fraction of the median.
_MIN_CREDIBILITY = 0.02

# Number of hard negatives (highest-scoring clean sentences) added per iteration.
_NEGATIVES_PER_ITERATION = 1500

# Features for calibrating a text's toxicity probability. The margin is clipped: beyond it, a sentence is simply toxic.
_CALIBRATION_FEATURES = (
    "1D",
    "least(greatest(margin, -1), 1)",
    "log1p(n_offending)",
    "sqrt(n_offending / n_sentences)",
)
_RIDGE_PENALTY = 0.1


class ToxicityModel(NamedTuple):
    """A sentence classifier and the logistic regression weights that convert its outputs to a probability."""

    machine: KernelClassifier
    calibration: list[float]


def _split_words_capped(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, splitting words longer than ``WORD_CHARS`` into chunks. Most batches need only one pass."""
    words = split_words(texts)
    if (pc.utf8_length(words.distinct).to_numpy() <= WORD_CHARS).all():
        return words
    return split_words(
        pc.replace_substring_regex(texts, rf"[^ \t-\r]{{{WORD_CHARS}}}", r"\0 ")
    )


def _flag_chunk_starts(is_segment_start: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return a mask of chunk starts that splits each segment into chunks of at most ``chunk_size`` elements."""
    indices = np.arange(len(is_segment_start))
    return (
        indices - np.maximum.accumulate(indices * is_segment_start)
    ) % chunk_size == 0


def split_sentences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized sentences and each text's sentence offsets. Every text has at least one sentence.

    Words are lowercased and stripped of non-letters, and consecutive single letters are joined, to catch
    obfuscations such as ``f.o.o.l`` and ``f o o l``. Consecutive repeats of a word are deduplicated.
    """
    tokens = _split_words_capped(
        pc.binary_join_element_wise(pc.replace_substring(texts, "\n", ". "), ".", " ")
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(tokens.distinct), r"\PL+", "")
    is_sentence_end = pc.match_substring_regex(tokens.distinct, r"[.!?]\PL*$").to_numpy(
        zero_copy_only=False
    )[tokens.codes]
    is_single_letter = (pc.utf8_length(normalized).to_numpy() == 1)[tokens.codes]

    is_word_start = np.where(
        is_single_letter,
        ~np.roll(is_single_letter, 1),
        is_sentence_end | (tokens.codes != np.roll(tokens.codes, 1)),
    )
    is_word_start[is_single_letter] = _flag_chunk_starts(
        is_word_start[is_single_letter], WORD_CHARS
    )
    merged_offsets = np.append(
        np.flatnonzero(is_word_start[is_single_letter]), is_single_letter.sum()
    )
    merged_words = pc.binary_join(
        to_list_array(normalized.take(tokens.codes[is_single_letter]), merged_offsets),
        "",
    )
    codes = tokens.codes[is_word_start]
    codes[is_single_letter[is_word_start]] = len(normalized) + np.arange(
        len(merged_words)
    )

    sentence_starts = np.flatnonzero(
        _flag_chunk_starts(np.roll(is_sentence_end, 1)[is_word_start], SENTENCE_WORDS)
    )
    words = TokenizedTexts(
        pa.concat_arrays([normalized, merged_words]),
        codes,
        np.append(sentence_starts, len(codes)),
    )
    return words, np.searchsorted(
        sentence_starts, lengths_to_offsets(is_word_start)[tokens.bounds]
    )


def _segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment. Segments must be non-empty."""
    max_indices = np.flatnonzero(
        values
        == np.maximum.reduceat(values, offsets[:-1])[offsets_to_segment_ids(offsets)]
    )
    return max_indices[np.searchsorted(max_indices, offsets[:-1])]


def _classify_batch(batch: pa.RecordBatch, machine: KernelClassifier) -> pa.RecordBatch:
    words, offsets = split_sentences(batch["text"])
    contributions = machine.shares(words.distinct)[words.codes]
    margins = sum_segments(contributions, words.bounds) + machine.bias
    worst_indices = _segment_argmax(margins, offsets)
    worst_codes = to_list_array(words.codes, words.bounds).take(worst_indices)
    worst_words = to_list_array(
        words.distinct.take(worst_codes.values), worst_codes.offsets.to_numpy()
    )
    output_columns = {
        "margin": margins[worst_indices],
        "n_sentences": np.diff(offsets),
        "n_offending": sum_segments(margins > 0, offsets).astype(np.int64),
        "worst_sentence": pc.ascii_trim_whitespace(pc.binary_join(worst_words, " ")),
        "worst_word": words.distinct.take(
            words.codes[_segment_argmax(contributions, words.bounds)[worst_indices]]
        ),
    }
    return pa.record_batch(
        {name: batch[name] for name in batch.column_names if name != "text"}
        | output_columns
    )


def _classify_texts(texts: DataFrame, machine: KernelClassifier) -> DataFrame:
    """Classify each row, replacing ``text`` with the classifier's output columns."""
    output_schema = "margin double, n_sentences long, n_offending long, worst_sentence string, worst_word string"
    return map_texts(
        texts,
        partial(_classify_batch, machine=machine),
        f"{texts.drop('text').schema.toDDL()}, {output_schema}",
    )


def _count_char_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count character n-grams across all texts and across toxic texts. Each word counts once per text."""
    words, offsets = split_sentences(batch["text"])
    n_words = len(words.distinct)
    text_ids, codes = np.divmod(
        np.unique(
            offsets_to_segment_ids(words.bounds[offsets]) * n_words + words.codes
        ),
        n_words,
    )
    toxic_counts = np.bincount(
        codes[batch["label"].to_numpy(zero_copy_only=False)[text_ids]],
        minlength=n_words,
    )
    (ngrams,) = extract_subsequences(words.distinct, max_gaps=0)
    total_counts = np.bincount(codes, minlength=n_words)
    return pa.record_batch(
        {
            "code": ngrams.codes,
            "seen": total_counts[ngrams.words],
            "toxic": toxic_counts[ngrams.words],
        }
    )


def _fit_initial_classifier(sample: DataFrame, base_rate: float) -> KernelClassifier:
    """Build an initial classifier from the n-grams most strongly associated with toxic texts."""
    counts = map_texts(
        sample, _count_char_ngrams, "code long, seen long, toxic long"
    ).groupBy("code")
    rates = counts.agg(
        F.sum("seen").alias("seen"),
        F.try_divide(F.sum("toxic"), F.sum("seen")).alias("rate"),
    )
    rate = F.col("rate")
    kl_divergence = rate * F.log(rate / base_rate) + F.zeroifnull(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate))
    )
    log_likelihood_ratio = F.least(F.col("seen") * kl_divergence, F.lit(_MIN_EVIDENCE))
    weighted = rates.filter(rate > base_rate).withColumn(
        "weight", F.pow(log_likelihood_ratio * (rate - base_rate), 4)
    )
    top_ngrams = (
        weighted.orderBy(F.desc("weight"), F.desc("seen"), "code")
        .limit(_SEED_SEQUENCES)
        .toArrow()
    )
    return KernelClassifier(
        top_ngrams["code"].to_numpy(),
        top_ngrams["weight"].to_numpy(),
        bias=0.0,
        max_gaps=0,
    )


def _filter_noisy_labels(
    toxic_rows: list[Row], initial_classifier: KernelClassifier
) -> list[Row]:
    """Drop rows whose ``worst_word`` lacks support in other texts, so label noise cannot make a benign word toxic."""
    word_scores = initial_classifier.shares(
        pa.array([row.worst_word for row in toxic_rows])
    )
    return list(
        compress(toxic_rows, word_scores >= _MIN_CREDIBILITY * np.median(word_scores))
    )


def _select_new_landmarks(
    rows: Iterable[Row], existing_landmarks: list[str], limit: int
) -> list[str]:
    """Return the most frequent ``worst_word`` values across distinct sentences, excluding existing landmarks."""
    word_counts = Counter({row.worst_sentence: row.worst_word for row in rows}.values())
    return [
        word for word, _ in word_counts.most_common() if word not in existing_landmarks
    ][:limit]


def _make_adversarial_example(row: Row) -> str:
    """Return ``worst_sentence`` with a random letter inserted into ``worst_word``, as an obfuscated toxic example."""
    rng = random.Random(row.worst_sentence)
    word = row.worst_word
    position = rng.randint(1, max(len(word) - 1, 1))
    return f" {row.worst_sentence} ".replace(
        f" {word} ",
        f" {word[:position]}{rng.choice(ascii_lowercase)}{word[position:]} ",
    )


def _calibrate(predictions: DataFrame) -> list[float]:
    """Fit a logistic regression of the labels on ``_CALIBRATION_FEATURES`` using Newton's method."""
    rows = np.array(
        sorted(
            predictions.selectExpr("double(label)", *_CALIBRATION_FEATURES).collect()
        )
    )
    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = np.zeros(len(_CALIBRATION_FEATURES))
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        )
    return weights.tolist()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 10_000,
    max_landmarks: int = 600,
    iterations: int = 4,
    cost: float = 3.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to at most ``max_examples`` labelled texts, which may be single sentences or whole documents.

    Full texts stay on the executors. Each iteration collects one sentence per text, limited to
    ``SENTENCE_WORDS`` words of ``WORD_CHARS`` characters even if the text has no spaces. A benign word that
    resembles an insult can be distinguished from an obfuscated insult only if it appears in the clean examples.

    Null labels are ignored. If either class is missing, every text's score is the smoothed fraction of toxic
    examples, or 0.5 if there are no examples at all.
    """
    length = F.length("text") + 1
    sample, metrics = checkpoint_with_metrics(
        sample_labelled_docs(docs, labels, label_column, max_examples, seed),
        toxic=F.count_if("label"),
        clean=F.count_if(~F.col("label")),
        toxic_share=F.sum(length * F.col("label").cast("int")) / F.sum(length),
    )
    if not metrics["toxic"] or not metrics["clean"]:
        odds = (metrics["toxic"] + 1) / (metrics["clean"] + 1)
        return ToxicityModel(
            KernelClassifier(np.zeros(0, np.int64), np.zeros(0), bias=0.0),
            [float(np.log(odds))],
        )

    classifier = initial_classifier = _fit_initial_classifier(
        sample, metrics["toxic_share"]
    )
    landmarks = []
    positives_by_doc = {}
    clean_sentences = set()
    for _ in range(iterations):
        rows = sorted(
            _classify_texts(sample, classifier).collect(),
            key=lambda row: (-row.margin, row.doc_id),
        )
        positives = _filter_noisy_labels(
            [row for row in rows if row.label], initial_classifier
        )
        hard_negatives = list(
            {row.worst_sentence: row for row in rows if not row.label}.values()
        )[:_NEGATIVES_PER_ITERATION]
        for examples in (positives, hard_negatives):
            landmarks += _select_new_landmarks(
                examples, landmarks, max_landmarks // (2 * iterations)
            )
        clean_sentences |= {row.worst_sentence for row in hard_negatives}
        positives_by_doc |= {
            row.doc_id: (row.worst_sentence, _make_adversarial_example(row))
            for row in positives
        }
        toxic_sentences = set().union(*positives_by_doc.values())
        classifier = fit_kernel_classifier(
            sorted(toxic_sentences),
            sorted(clean_sentences),
            LandmarkIndex(landmarks),
            cost,
        )
    return ToxicityModel(classifier, _calibrate(_classify_texts(sample, classifier)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and explanatory columns for each row.

    ``n_offending`` of the ``n_sentences`` are classified as toxic. ``margin`` is the margin of ``worst_sentence``,
    and ``worst_word`` is its largest contributor. Null or empty text is treated as one empty sentence. Scores
    depend only on the text, so null and duplicate IDs have no effect.
    """
    log_odds = sum(
        weight * F.expr(feature)
        for weight, feature in zip(model.calibration, _CALIBRATION_FEATURES)
    )
    return _classify_texts(select_id_and_text(docs), model.machine).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
