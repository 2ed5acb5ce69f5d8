"""Exchange clustering: assign units to classes to maximize corpus likelihood under a class-bigram model.

Uses the objective of Brown et al. (1992) and the search algorithm of Kneser and Ney (1993), distributed as in
Uszkoreit and Brants (2008). Each task holds the bigrams for a subset of units and greedily moves each unit to
its best class. Class bigram counts are recomputed after every iteration. Tasks return only the new assignments
and the class transition counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.batches import Batches, map_batches, map_groups
from claimloom.session import checkpoint

# Marks the start and end of every text. It is the only member of the class with the same id.
BOUNDARY_UNIT = 0

# Upper bound on bigrams per shard, reached only if every pair of units occurs.
_BIGRAMS_PER_SHARD = 3_000_000

# Concurrent moves can cancel out each other's gains, so each unit is updated only once per this many iterations.
_NUM_PHASES = 3

_BIGRAM_DTYPE = np.dtype([("left", "<i4"), ("right", "<i4"), ("count", "<i8")])


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from class bigram counts."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def _move_to_best_class(
    unit: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    classes: np.ndarray,
    transitions: np.ndarray,
) -> None:
    """Move a unit to the best class for its bigrams, updating ``classes`` and ``transitions`` in place."""
    self_loops = outgoing["count"][outgoing["right"] == unit].sum()
    out_counts = np.bincount(
        classes[outgoing["right"]], outgoing["count"], len(transitions)
    )
    in_counts = np.bincount(
        classes[incoming["left"]], incoming["count"], len(transitions)
    )
    out_counts[classes[unit]] -= self_loops
    in_counts[classes[unit]] -= self_loops

    def update_transitions(sign: int) -> None:
        transitions[classes[unit], :] += sign * out_counts
        transitions[:, classes[unit]] += sign * in_counts
        transitions[classes[unit], classes[unit]] += sign * self_loops

    update_transitions(-1)
    baseline = _x_log_x(transitions)
    class_totals = transitions.sum(axis=1)
    out_gains = _x_log_x(transitions + out_counts) - baseline
    in_gains = _x_log_x(transitions + in_counts[:, None]) - baseline
    diagonal_gains = (
        _x_log_x(transitions.diagonal() + out_counts + in_counts + self_loops)
        - baseline.diagonal()
    )
    gains = (
        out_gains.sum(axis=1)
        - out_gains.diagonal()
        + in_gains.sum(axis=0)
        - in_gains.diagonal()
        + diagonal_gains
    )
    gains -= 2 * (
        _x_log_x(class_totals + out_counts.sum() + self_loops) - _x_log_x(class_totals)
    )
    gains[BOUNDARY_UNIT] = -np.inf
    classes[unit] = np.argmax(gains)
    update_transitions(+1)


def _pack_bigrams(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("left", "ascending"), ("right", "ascending")])
    bigrams = np.empty(shard.num_rows, _BIGRAM_DTYPE)
    for name in _BIGRAM_DTYPE.names:
        bigrams[name] = shard[name].to_numpy()
    return pa.table({"shard": shard["shard"][:1], "bigrams": [bigrams.tobytes()]})


def _unpack_bigrams(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for shard, bigrams in zip(batch["shard"].to_pylist(), batch["bigrams"]):
            yield shard, np.frombuffer(bigrams.as_buffer(), _BIGRAM_DTYPE)


def _count_transitions(
    batches: Batches, shards: int, classes: np.ndarray, n_classes: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_classes**2)
    for shard, bigrams in _unpack_bigrams(batches):
        outgoing = bigrams[bigrams["left"] % shards == shard]
        counts += np.bincount(
            classes[outgoing["left"]] * n_classes + classes[outgoing["right"]],
            outgoing["count"],
            len(counts),
        )
    yield pa.record_batch({"counts": [counts.tobytes()]})


def _run_exchange_step(
    batches: Batches,
    shards: int,
    classes: np.ndarray,
    transitions: np.ndarray,
    turn: int,
) -> Iterator[pa.RecordBatch]:
    for shard, bigrams in _unpack_bigrams(batches):
        local_classes = classes.copy()
        local_transitions = transitions.copy()
        incoming = bigrams[bigrams["right"] % shards == shard]
        incoming = incoming[np.argsort(incoming["right"], kind="stable")]
        units = np.arange(shard, len(classes), shards)[
            (turn + shard) % _NUM_PHASES :: _NUM_PHASES
        ]
        units = units[units != BOUNDARY_UNIT]
        out_ranges = np.searchsorted(bigrams["left"], [units, units + 1]).T
        in_ranges = np.searchsorted(incoming["right"], [units, units + 1]).T
        for unit, out_range, in_range in zip(units, out_ranges, in_ranges):
            if out_range[0] < out_range[1]:
                _move_to_best_class(
                    unit,
                    bigrams[slice(*out_range)],
                    incoming[slice(*in_range)],
                    local_classes,
                    local_transitions,
                )
        yield pa.record_batch({"unit": units, "class": local_classes[units]})


def exchange_classes(
    bigrams: DataFrame, n_units: int, n_classes: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return the class assignments and class bigram counts from the best iteration.

    ``bigrams`` holds the ``count`` for each pair of unit ids ``left`` and ``right``, both less than ``n_units``.
    """
    shards = 1 + 2 * n_units**2 // _BIGRAMS_PER_SHARD
    sharded = bigrams.selectExpr(
        "*",
        f"explode(array_distinct(array(left % {shards}, right % {shards}))) AS shard",
    )
    packed = checkpoint(
        map_groups(sharded, ["shard"], _pack_bigrams, "shard int, bigrams binary")
    ).coalesce(shards)

    def compute_state(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count_transitions = partial(
            _count_transitions, shards=shards, classes=classes, n_classes=n_classes
        )
        partial_counts = (
            np.frombuffer(row["counts"])
            for row in map_batches(packed, count_transitions, "counts binary").collect()
        )
        return classes, sum(partial_counts, np.zeros(n_classes**2)).reshape(
            n_classes, n_classes
        )

    best_state = classes, transitions = compute_state(
        np.concatenate([[BOUNDARY_UNIT], 1 + np.arange(n_units - 1) % (n_classes - 1)])
    )
    for iteration in range(iterations):
        run_step = partial(
            _run_exchange_step,
            shards=shards,
            classes=classes,
            transitions=transitions,
            turn=iteration,
        )
        moves = map_batches(packed, run_step, "unit long, class long").toArrow()
        updated_classes = classes.copy()
        updated_classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
        classes, transitions = compute_state(updated_classes)
        best_state = max(
            best_state,
            (classes, transitions),
            key=lambda state: log_likelihood(state[1]),
        )
    return best_state
