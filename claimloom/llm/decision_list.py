"""Decision lists of threshold rules, learned by sequential covering and applied as a single CASE expression.

Training uses incremental reduced-error pruning (Fuernkranz and Widmer, 1994; Cohen, 1995): grow a rule
on two thirds of the examples, prune it on the rest, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each feature name to its values. All arrays have the same length.
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        return reduce(
            operator.and_,
            (
                condition.holds(examples[condition.statistic])
                for condition in self.conditions
            ),
        )

    def column(self) -> Column:
        return reduce(
            operator.and_,
            (
                condition.holds(F.col(condition.statistic))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the first matching rule for each row as a string, or null if no rule matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


def _find_best_condition(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, if any, breaking ties by widest relative margin."""
    base_log_precision = np.log2(labels[covered].mean())
    candidates = []
    for feature, column in examples.items():
        values, inverse = np.unique(column[covered], return_inverse=True)
        if len(values) < 2:
            continue
        positives = np.cumsum(np.bincount(inverse, labels[covered]))
        totals = np.cumsum(np.bincount(inverse))
        for above, n_positive, n_total in (
            (False, positives, totals),
            (True, positives[-1] - positives, totals[-1] - totals),
        ):
            gains = n_positive[:-1] * (
                np.log2(np.maximum(n_positive[:-1], 1) / n_total[:-1])
                - base_log_precision
            )
            split_idx = int(np.argmax(gains))
            low = values[split_idx]
            high = values[split_idx + 1]
            margin = (high - low) / (abs(high) + abs(low))
            candidates.append(
                (
                    round(gains[split_idx], 9),
                    margin,
                    Condition(feature, above, float(low + high) / 2),
                )
            )
    gain, _, condition = max(
        candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
    )
    return condition if gain > 0 else None


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and (
        condition := _find_best_condition(examples, labels, covered)
    ):
        conditions.append(condition)
        covered = covered & condition.holds(examples[condition.statistic])
    return conditions


def _prune_rule(
    conditions: Sequence[Condition],
    examples: Examples,
    labels: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of ``conditions`` that maximizes true minus false positives on held-out examples."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.covers(examples) & held_out]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    min_support: int = 3,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive examples, where ``labels`` is true.

    Training stops at the first rule that covers fewer than ``min_support`` positives, or whose precision on the
    held-out examples is below ``min_precision``. Returns no rules if all examples have the same label.
    """
    rng = np.random.default_rng(seed)
    remaining = np.ones(len(labels), bool)
    rules = []
    while (remaining & labels).sum() >= max(min_support, 2):
        held_out = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            held_out[rng.permutation(np.flatnonzero(remaining & class_mask))[::3]] = (
                True
            )
        conditions = _grow_rule(examples, labels, remaining & ~held_out, max_conditions)
        if not conditions:
            break
        rule = _prune_rule(conditions, examples, labels, held_out)
        covered = rule.covers(examples) & remaining
        held_out_labels = labels[covered & held_out]
        if (
            labels[covered].sum() < min_support
            or not len(held_out_labels)
            or held_out_labels.mean() < min_precision
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules
