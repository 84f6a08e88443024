"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

The method is IREP* (Cohen, "Fast Effective Rule Induction", 1995): grow a rule on two thirds of the examples,
prune it on the rest, remove the examples it covers, and repeat.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column | Examples) -> Column | np.ndarray:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Column | Examples) -> Column | np.ndarray:
        return reduce(
            and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def get_rule_features(rules: Sequence[Rule]) -> list[str]:
    return sorted(
        {condition.feature for rule in rules for condition in rule.conditions}
    )


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a CASE expression over a feature struct that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    target: np.ndarray,
    min_precision: float = 0.7,
    min_cover: int = 2,
) -> list[Rule]:
    """Learn rules that cover the positive examples (``target`` is true) and return them in evaluation order.

    Stops at the first rule that, on the remaining examples, covers fewer than ``min_cover`` positives or has
    precision below ``min_precision``. Returns no rules if the examples are all positive or all negative.
    """
    rules: list[Rule] = []
    while target.any() and not target.all():
        holdout_mask = _stratified_holdout_mask(target)
        conditions = _grow_rule(
            _select_examples(examples, ~holdout_mask), target[~holdout_mask]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_examples(examples, holdout_mask), target[holdout_mask]
        )
        covered = rule.covers(examples)
        if target[covered].sum() < min_cover or target[covered].mean() < min_precision:
            break
        if (covered & holdout_mask).any() and target[
            covered & holdout_mask
        ].mean() < 0.5:
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        target = target[~covered]
    return rules


def _stratified_holdout_mask(target: np.ndarray) -> np.ndarray:
    """Return a mask that selects every third example of each class."""
    return np.where(target, np.cumsum(target), np.cumsum(~target)) % 3 == 0


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, target: np.ndarray) -> list[Condition]:
    """Greedily add conditions by information gain until only positives are covered or no gain is possible."""
    conditions = []
    while not target.all():
        candidates = [
            _find_best_threshold(name, examples[name], target, above)
            for name in examples
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, target = _select_examples(examples, covered), target[covered]
    return conditions


def _find_best_threshold(
    feature: str, values: np.ndarray, target: np.ndarray, above: bool
) -> tuple[float, Condition | None]:
    """Return the best ``(gain, condition)`` over all midpoints between adjacent distinct values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    num_covered = np.cumsum(np.bincount(inverse))[:-1]
    true_positives = np.cumsum(np.bincount(inverse, weights=target))[:-1]
    if above:
        num_covered = len(target) - num_covered
        true_positives = target.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / num_covered / target.mean()
    )
    best_index = int(gains.argmax())
    return float(gains[best_index]), Condition(
        feature, above, float(unique_values[best_index : best_index + 2].mean())
    )


def _prune_rule(
    conditions: list[Condition], examples: Examples, target: np.ndarray
) -> Rule:
    """Return the rule prefix that scores best on the holdout examples, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> float:
        covered_labels = target[rule.covers(examples)]
        return (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
