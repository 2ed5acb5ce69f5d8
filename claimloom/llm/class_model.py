"""Score texts with a class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class), both with additive smoothing.

Frequent words are clustered individually. Rare words have too little context for that, so they are grouped by
suffix, which also assigns a class to out-of-vocabulary words. Counts stay exact for every word. The vocabulary
remains a DataFrame: only a bounded head of frequent words is broadcast, and other counts are looked up with a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    Batches,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
    slice_text_batches,
)
from claimloom.llm.exchange import BOUNDARY_UNIT, exchange_classes
from claimloom.llm.text import select_id_and_text
from claimloom.operators.joins import lookup_join
from claimloom.session import checkpoint

# Suffix length in characters, and the number of hash buckets for suffixes. Each bucket is one clustering unit.
_ENDING_CHARS, _ENDINGS = 3, 1024

# Longer words are excluded from the head vocabulary, which bounds its size in bytes as well as rows.
_HEAD_WORD_BYTES = 64

# Number of bigrams a task buffers before emitting partial counts to Spark.
_MAX_BUFFERED_BIGRAMS = 6_000_000


class HeadVocabulary(NamedTuple):
    """The top words and their counts, by descending frequency. The first ``clustered`` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or ``len(self.words)`` for words outside the head."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def units(self, words: pa.Array) -> np.ndarray:
        ranks = (
            pc.index_in(words, self.words[: self.clustered]).fill_null(-1).to_numpy()
        )
        return np.where(ranks < 0, _get_suffix_units(words), 1 + _ENDINGS + ranks)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. ``tokens`` and ``distinct_tokens`` include the end-of-text token."""

    vocabulary: DataFrame
    head: Broadcast
    classes: np.ndarray
    log_transitions: np.ndarray
    log_class_mass: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    smoothing: float

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class id of each word. Words must already be lowercase."""
        return self.classes[
            self.head.value.units(pa.array(words, pa.string()))
        ].tolist()


def _split_lowercase_words(batch: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(batch["text"]))


def _get_suffix_units(words: pa.Array) -> np.ndarray:
    suffixes = pc.dictionary_encode(pc.utf8_slice_codeunits(words, -_ENDING_CHARS))
    units = [
        1 + zlib.crc32(suffix.encode()) % _ENDINGS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(units, np.int32)[suffixes.indices.to_numpy()]


def _build_unit_sequence(words: TokenizedTexts, units: np.ndarray) -> np.ndarray:
    """Concatenate the unit ids of all texts, with a boundary unit before, between and after the texts."""
    return np.insert(units[words.codes], words.bounds, BOUNDARY_UNIT)


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _split_lowercase_words(batch)
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    return pa.record_batch(
        {
            "word": words.distinct,
            "ending": _get_suffix_units(words.distinct),
            "count": counts,
        }
    )


def _count_bigrams(
    batches: Batches, head: Broadcast, n_units: int
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(chunks), return_counts=True)
        left, right = (side.astype(np.int32) for side in np.divmod(pairs, n_units))
        return pa.record_batch({"left": left, "right": right, "count": counts})

    buffer = []
    for batch in slice_text_batches(batches):
        words = _split_lowercase_words(batch)
        sequence = _build_unit_sequence(words, head.value.units(words.distinct)).astype(
            np.min_scalar_type(n_units**2)
        )
        buffer.append(sequence[:-1] * n_units + sequence[1:])
        if sum(map(len, buffer)) >= _MAX_BUFFERED_BIGRAMS:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _build_head_vocabulary(
    vocabulary: DataFrame, max_words: int, max_clustered: int
) -> HeadVocabulary:
    """Collect up to ``max_words`` top words, using a count cutoff so no task sends more. Ties are never split."""
    vocabulary = vocabulary.filter(F.octet_length("word") <= _HEAD_WORD_BYTES)
    histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(max_words)
    )
    counts, words_per_count = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    cumulative_words = np.cumsum(words_per_count)
    min_count = int(
        counts[cumulative_words <= max_words].min(initial=np.iinfo(np.int64).max)
    )
    head = (
        vocabulary.filter(F.col("count") >= min_count).select("word", "count").toArrow()
    )
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    # Individually clustering a word seen only once or twice would overfit to those occurrences.
    n_clustered = int(
        cumulative_words[(cumulative_words <= max_clustered) & (counts > 2)].max(
            initial=0
        )
    )
    return HeadVocabulary(
        head["word"].combine_chunks(), head["count"].to_numpy(), n_clustered
    )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    clustered_words: int = 8000,
    iterations: int = 9,
    smoothing: float = 0.1,
    head_words: int = 250_000,
) -> ClassModel:
    """Count the ASCII-lowercased words and bigrams in ``docs`` and cluster the words into ``n_classes`` classes.

    At most ``clustered_words`` words are clustered individually. ``head_words`` limits how much is collected and
    broadcast, and does not affect scores. Rows are not deduplicated. A null or empty text contributes only an
    end-of-text token. Training on no documents gives an empty vocabulary and uniform class probabilities.
    """
    texts = select_id_and_text(docs).select("text")
    partial_counts = map_texts(
        texts, _count_words, "word string, ending int, count long"
    )
    vocabulary = checkpoint(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    head = _build_head_vocabulary(
        vocabulary, max(head_words, clustered_words), clustered_words
    )
    broadcast_head = docs.sparkSession.sparkContext.broadcast(head)

    n_units = 1 + _ENDINGS + head.clustered
    count_bigrams = partial(_count_bigrams, head=broadcast_head, n_units=n_units)
    bigrams = map_batches(texts, count_bigrams, "left int, right int, count long")
    bigrams = bigrams.groupBy("left", "right").agg(F.sum("count").alias("count"))
    classes, transitions = exchange_classes(bigrams, n_units, n_classes, iterations)

    words_per_unit = np.concatenate([np.zeros(1 + _ENDINGS), np.ones(head.clustered)])
    for suffix_unit, n_words in (
        vocabulary.groupBy("ending").agg(F.count("*")).collect()
    ):
        words_per_unit[suffix_unit] = n_words
    words_per_unit -= np.bincount(
        _get_suffix_units(head.words[: head.clustered]), minlength=n_units
    )
    tokens_per_class = transitions.sum(axis=1)
    words_per_class = np.bincount(classes, words_per_unit, n_classes)
    return ClassModel(
        vocabulary=vocabulary.select("word", "count"),
        head=broadcast_head,
        classes=classes,
        log_transitions=np.log10(
            (transitions + smoothing)
            / (tokens_per_class[:, None] + smoothing * n_classes)
        ),
        # The extra pseudocount reserves probability mass in each class for unseen words.
        log_class_mass=np.log10(tokens_per_class + smoothing * (words_per_class + 1)),
        texts=int(tokens_per_class[BOUNDARY_UNIT]),
        tokens=int(tokens_per_class.sum()),
        distinct_tokens=int(
            words_per_class.sum() + (tokens_per_class[BOUNDARY_UNIT] > 0)
        ),
        smoothing=smoothing,
    )


def _score_by_head(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute partial scores from the broadcast tables, and list the ``rare`` words that still need a count lookup."""
    head = model.head
    classes = model.classes
    smoothing = model.smoothing
    log_transitions = model.log_transitions
    log_class_mass = model.log_class_mass

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _split_lowercase_words(batch)
        counts = np.append(head.value.counts, 0)[head.value.ranks(words.distinct)]
        units = head.value.units(words.distinct)
        sequence = classes[_build_unit_sequence(words, units)]
        transition_scores = sum_segments(
            log_transitions[sequence[:-1], sequence[1:]],
            words.bounds + np.arange(len(words.bounds)),
        )
        is_rare = (counts == 0)[words.codes]
        rare_offsets = lengths_to_offsets(
            np.bincount(
                offsets_to_segment_ids(words.bounds)[is_rare], minlength=batch.num_rows
            )
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_rare": np.diff(rare_offsets),
                "log_counts": sum_segments(
                    np.log10(counts + smoothing)[words.codes], words.bounds
                ),
                "log_classes": transition_scores
                - sum_segments(
                    log_class_mass[classes[units]][words.codes], words.bounds
                ),
                "rare": pc.binary_join(
                    to_list_array(
                        words.distinct.take(words.codes[is_rare]), rare_offsets
                    ),
                    " ",
                ),
            }
        )

    schema = "doc_id long, n_words long, n_rare long, log_counts double, log_classes double, rare string"
    return map_texts(select_id_and_text(docs), score_batch, schema)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each row.

    ``n_tokens`` includes the end-of-text token, so it is 1 for a null or empty text. ``n_known`` counts tokens seen
    in training. ``score`` is the text's log10 probability, and ``unigram_score`` is a smoothed unigram baseline.
    Rows are scored independently, so null and duplicate ids do not affect the result.
    """
    scored = checkpoint(
        _score_by_head(docs, model).withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = scored.filter("n_rare > 0").select(
        "row", F.explode(F.split("rare", " ")).alias("word")
    )
    # Rare words were initially scored as unseen, so correct the scores of those in the full vocabulary.
    correction = F.log10(F.col("count") / model.smoothing + 1)
    matches_by_row = lookup_join(rare_words, model.vocabulary, "word", "inner").groupBy(
        "row"
    )
    joined = scored.join(
        matches_by_row.agg(
            F.count("*").alias("n_found"), F.sum(correction).alias("gain")
        ),
        "row",
        "left",
    )

    n_tokens = F.col("n_words") + 1
    log_counts = F.expr("log_counts + ifnull(gain, 0)")
    log_end_count = float(np.log10(model.texts + model.smoothing))
    log_total = float(
        np.log10(model.tokens + model.smoothing * (model.distinct_tokens + 1))
    )
    score = log_counts + F.col("log_classes")
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.expr("n_words - n_rare + ifnull(n_found, 0)") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (log_counts + log_end_count - n_tokens * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )
