"""Compute shingle sets and one-permutation MinHash signatures for a batch of texts."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _flag_run_starts(values: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose value or segment id differs from the previous element's."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = (values[1:] != values[:-1]) | (segment_ids[1:] != segment_ids[:-1])
    return is_start


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that sliding windows do not cross into the next one.
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(words.codes)) + width * offsets_to_segment_ids(words.bounds)
    ] = word_hashes[words.codes]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _GOLDEN + padded[shift : shift + len(window_hashes)]
        )

    offsets = lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
    segment_ids = offsets_to_segment_ids(offsets)
    shingles = _mix64(
        window_hashes[
            np.arange(len(segment_ids)) + (padded_offsets - offsets)[segment_ids]
        ]
    )
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_new = _flag_run_starts(shingles, segment_ids)
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]


@cache
def _build_probe_order(bins: int) -> np.ndarray:
    """Build a matrix whose column i lists all bins in the order bin i first probes them, starting with i itself."""
    bin_ids = np.arange(bins)
    first_visit = np.where(bin_ids[:, None] == bin_ids, 0, -1)
    attempt, n_unvisited = 0, bins * (bins - 1)
    while n_unvisited:
        attempt += 1
        probes = (
            _mix64((attempt * bins + bin_ids).astype(np.uint64) * _GOLDEN) % bins
        ).astype(np.int64)
        is_new = first_visit[probes, bin_ids] < 0
        first_visit[probes[is_new], bin_ids[is_new]] = attempt
        n_unvisited -= is_new.sum()
    return np.argsort(first_visit, axis=0)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return ``bins`` hashes per set. Two sets match at a position with probability equal to their Jaccard similarity.

    One-permutation hashing (Li, Owen and Zhang, 2012) splits the hash range into bins and keeps the minimum hash
    in each. Optimal densification (Shrivastava, 2017) fills an empty bin from the first occupied bin in its own
    random probe sequence, which is the same for all sets. Sequential probing gets slower for shorter texts, so
    each bin instead takes the occupied bin with the lowest probe rank. An empty set has an all-zero signature.
    """
    segment_ids = offsets_to_segment_ids(offsets)
    bin_ids = (((shingles >> 32) * bins) >> 32).astype(np.int64)
    is_bin_min = _flag_run_starts(bin_ids, segment_ids)
    signatures = np.zeros((len(offsets) - 1, bins), np.uint64)
    occupied = np.zeros(signatures.shape, bool)
    signatures[segment_ids[is_bin_min], bin_ids[is_bin_min]] = shingles[is_bin_min]
    occupied[segment_ids[is_bin_min], bin_ids[is_bin_min]] = True

    probe_order = _build_probe_order(bins)
    probe_ranks = np.argsort(probe_order, axis=0).astype(np.min_scalar_type(bins - 1))
    min_ranks = np.full(signatures.shape, bins - 1, probe_ranks.dtype)
    for is_occupied, bin_ranks in zip(occupied.T, probe_ranks):
        min_ranks[is_occupied] = np.minimum(min_ranks[is_occupied], bin_ranks)
    return np.take_along_axis(
        signatures, np.take_along_axis(probe_order, min_ranks, axis=0), axis=1
    )


def choose_band_size(threshold: float, bins: int, max_miss: float) -> int:
    """Return the largest LSH band size whose false negative rate at similarity ``threshold`` is at most ``max_miss``."""
    valid_sizes = [
        height
        for height in range(1, bins + 1)
        if (1 - threshold**height) ** (bins // height) <= max_miss
    ]
    if not valid_sizes:
        raise ValueError(
            f"{bins} bins are too few to find pairs of similarity {threshold}"
        )
    return max(valid_sizes)


def compute_lsh_buckets(signatures: np.ndarray, height: int) -> np.ndarray:
    """Hash each signature to one bucket id per band of ``height`` bins. Per-band seeds keep the bands' ids distinct."""
    n_bands = signatures.shape[1] // height
    buckets = np.arange(n_bands, dtype=np.uint64) * _GOLDEN
    for band_row in range(height):
        buckets = _mix64(
            buckets + signatures[:, band_row * n_bands : (band_row + 1) * n_bands]
        )
    return buckets.view(np.int64)
