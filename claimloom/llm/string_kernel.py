"""A sentence-level support vector machine (SVM) using a subsequence kernel and the Nystroem approximation.

The subsequence kernel (Lodhi et al., 2002) compares strings by their shared character subsequences, contiguous
or not, with a penalty for each gap. This makes word similarity robust to inserted or deleted characters. Here
subsequences never cross word boundaries, so the kernel of two sentences is the sum over their word pairs. The
Nystroem method (Williams and Seeger, 2001) represents a sentence by its kernel values against a small set of
landmark words, so the model is linear and its size is independent of the training set size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

# Subsequences have ORDER characters and skip at most MAX_GAPS. Each skipped character scales the weight by DECAY.
ORDER, MAX_GAPS, DECAY = 5, 2, 0.7

# Odd multiplier for the polynomial hash that maps a subsequence to a 64-bit code.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

_NEWTON_STEPS = 40


class SubsequenceFeatures(NamedTuple):
    """Sparse kernel features as parallel arrays of word index, subsequence hash code and weight."""

    words: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the space-padded words, capping runs of the same character at two."""
    padded = (
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[2:] = (code_points[2:] != code_points[1:-1]) | (
        code_points[2:] != code_points[:-2]
    )
    offsets = lengths_to_offsets(keep_mask)[
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    ]
    return code_points[keep_mask].astype(np.int64), offsets


def extract_subsequences(
    words: pa.Array, max_gaps: int = MAX_GAPS
) -> Iterator[SubsequenceFeatures]:
    """Yield the words' subsequence features, one gap pattern at a time. Word boundaries count as characters.

    Weights are normalized so that a word with no repeated subsequence has a self-similarity of 1.
    """
    code_points, offsets = _to_code_points(words)
    char_word_ids = offsets_to_segment_ids(offsets)
    remaining_chars = offsets[1:][char_word_ids] - np.arange(len(code_points))
    squared_norms = sum(
        comb(ORDER - 2 + gaps, gaps)
        * DECAY ** (2 * gaps)
        * np.maximum(np.diff(offsets) - ORDER - gaps + 1, 0)
        for gaps in range(max_gaps + 1)
    )
    for gaps in range(max_gaps + 1):
        starts = np.flatnonzero(remaining_chars >= ORDER + gaps)
        first, *inner, last = (
            code_points[starts + offset] for offset in range(ORDER + gaps)
        )
        word_ids = char_word_ids[starts]
        weights = DECAY**gaps / np.sqrt(squared_norms[word_ids])
        for selected in combinations(inner, ORDER - 2):
            yield SubsequenceFeatures(
                word_ids,
                reduce(
                    lambda acc, char: acc * _HASH_MULTIPLIER + char,
                    (*selected, last),
                    first,
                ),
                weights,
            )


def _filter_and_index_features(
    features: SubsequenceFeatures, vocabulary: np.ndarray
) -> SubsequenceFeatures:
    """Keep the features whose code is in ``vocabulary`` and replace each code with its vocabulary index."""
    vocab_indices = (
        pc.index_in(features.codes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(vocab_indices >= 0)
    return SubsequenceFeatures(
        features.words[matched], vocab_indices[matched], features.weights[matched]
    )


class KernelClassifier(NamedTuple):
    """A decision function expanded to one weight per subsequence, so inference needs only lookups.

    A sentence's margin is ``bias`` plus the per-word contributions returned by ``shares``.
    """

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    max_gaps: int = MAX_GAPS

    def shares(self, words: pa.Array) -> np.ndarray:
        contributions = np.zeros(len(words))
        for features in extract_subsequences(words, self.max_gaps):
            word_ids, vocab_indices, weights = _filter_and_index_features(
                features, self.codes
            )
            contributions += np.bincount(
                word_ids, weights * self.weights[vocab_indices], len(words)
            )
        return contributions


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, with one entry per distinct (subsequence, word) pair."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        word_ids, codes, weights = map(
            np.concatenate, zip(*extract_subsequences(pa.array(words, pa.string())))
        )
        (codes, self._holders), entry_ids = np.unique(
            [codes, word_ids], axis=1, return_inverse=True
        )
        self._weights = np.bincount(entry_ids.ravel(), weights)
        self._codes, entry_counts = np.unique(codes, return_counts=True)
        self._bounds = lengths_to_offsets(entry_counts)

    def kernel(self, sentences: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the sentences and the landmarks."""
        words = split_words(pa.array(sentences, pa.string()))
        sentence_ids = offsets_to_segment_ids(words.bounds)
        kernel_matrix = np.zeros((len(sentences), len(self.words)), np.float32)
        for features in extract_subsequences(words.distinct.take(words.codes)):
            word_ids, vocab_indices, weights = _filter_and_index_features(
                features, self._codes
            )
            pair_offsets = lengths_to_offsets(np.diff(self._bounds)[vocab_indices])
            feature_ids = offsets_to_segment_ids(pair_offsets)
            entry_ids = (
                np.arange(len(feature_ids))
                + (self._bounds[vocab_indices] - pair_offsets[:-1])[feature_ids]
            )
            products = (weights[feature_ids] * self._weights[entry_ids]).astype(
                np.float32
            )
            np.add.at(
                kernel_matrix,
                (sentence_ids[word_ids[feature_ids]], self._holders[entry_ids]),
                products,
            )
        return kernel_matrix

    def whitening(self) -> np.ndarray:
        """Compute the matrix that maps kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    def machine(self, coefficients: np.ndarray, bias: float) -> KernelClassifier:
        """Build a classifier that weights the landmark kernel values by ``coefficients``."""
        entry_weights = self._weights * coefficients[self._holders]
        return KernelClassifier(
            self._codes,
            np.bincount(
                offsets_to_segment_ids(self._bounds), entry_weights, len(self._codes)
            ),
            bias,
        )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit weights that minimize their squared norm plus ``cost`` times the squared hinge loss (Chapelle, 2007)."""
    weights = np.zeros(features.shape[1])
    support_mask = np.ones(len(labels), bool)
    for _ in range(_NEWTON_STEPS):
        support_vectors = features[support_mask]
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)) / cost,
            support_vectors.T @ labels[support_mask],
        )
        previous_mask = support_mask
        support_mask = labels * (features @ weights.astype(features.dtype)) < 1
        if np.array_equal(previous_mask, support_mask):
            break
    return weights


def fit_kernel_classifier(
    positive: Sequence[str],
    negative: Sequence[str],
    landmarks: LandmarkIndex,
    cost: float,
) -> KernelClassifier:
    """Fit an SVM that separates positive from negative sentences. Words must be space-delimited."""
    whitening = landmarks.whitening()
    features = np.pad(
        landmarks.kernel([*positive, *negative]) @ whitening,
        ((0, 0), (0, 1)),
        constant_values=1,
    )
    labels = np.repeat(np.float32([1, -1]), [len(positive), len(negative)])
    weights = _fit_linear_svm(features, labels, cost)
    return landmarks.machine(whitening @ weights[:-1], float(weights[-1]))
