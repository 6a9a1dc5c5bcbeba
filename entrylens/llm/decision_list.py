"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray] | Mapping[str, Column]

MAX_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    measure: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that evaluates the same way on NumPy arrays and Spark columns."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


class _CandidateCondition(NamedTuple):
    gain: float
    margin: float
    condition: Condition


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_rules: int = 12,
    min_precision: float = 0.75,
    min_support: int = 2,
) -> tuple[Rule, ...]:
    """Learn rules that identify positive examples from boolean `labels`. The examples must already be shuffled.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the remaining third.
    Learning stops when the next rule covers fewer than `min_support` positives, or when its precision is below
    `min_precision`, either on the pruning set or overall.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    while len(rules) < max_rules:
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        conditions = _grow(features, labels, uncovered & ~prune_mask)
        if not conditions:
            break
        prefixes = (
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        )
        rule = max(
            prefixes,
            key=lambda prefix: _score_rule(labels[prune_mask & prefix.holds(features)]),
        )
        covered = uncovered & rule.holds(features)
        low_precision = any(
            labels[mask].sum() < min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if low_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        uncovered &= ~covered
    return tuple(rules)


def _score_rule(covered_labels: np.ndarray) -> int:
    """Return a rule's error reduction: true positives minus false positives."""
    return 2 * int(covered_labels.sum()) - len(covered_labels)


def _grow(
    features: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions by gain, breaking ties by margin, until only positives are covered or no gain remains."""
    conditions: list[Condition] = []
    while (
        len(conditions) < MAX_CONDITIONS and 0 < labels[covered].sum() < covered.sum()
    ):
        candidates = [
            candidate
            for name, values in features.items()
            for above in (True, False)
            if (
                candidate := _find_best_threshold(
                    name, above, values[covered], labels[covered]
                )
            )
        ]
        if not candidates:
            break
        conditions.append(
            max(
                candidates, key=lambda candidate: (candidate.gain, candidate.margin)
            ).condition
        )
        covered = covered & conditions[-1].holds(features)
    return tuple(conditions)


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> _CandidateCondition | None:
    """Find the midpoint between adjacent values with the highest FOIL gain. Return None if no gain is positive."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    if not (gains > 0).any():
        return None
    best = split_indices[gains.argmax()]
    margin = abs(values[best] - values[best + 1]) / np.ptp(values)
    return _CandidateCondition(
        gains.max(),
        margin,
        Condition(name, above, float(values[best] + values[best + 1]) / 2),
    )
