"""Learn an ordered list of threshold rules by sequential covering.

Follows Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown one condition at a time on two thirds of the
uncovered examples, then its trailing conditions are pruned on the remaining third.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `statistic > threshold` if `above` is true, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.statistic] > self.threshold) == self.above


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is flagged by the first rule whose conditions all hold, and passes if none matches."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a SQL expression that returns the text of the first matching rule, or null if none matches."""
        predicates = [" AND ".join(map(str, rule)) for rule in self.rules]
        branches = "".join(
            f"\n  WHEN {predicate} THEN '{predicate}'" for predicate in predicates
        )
        return f"CASE{branches}\nEND" if predicates else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        """Return the `sql` expression as a Column."""
        return expr(self.sql())


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.8,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the positive examples.

    Args:
        examples: Feature values, keyed by statistic name.
        labels: Boolean label per example, true if it should be flagged.
        min_support: Stop at the first rule that covers fewer positive examples than this.
        min_precision: Stop at the first rule whose precision is below this.
        seed: Random seed for the grow/prune split.
    """
    rng = np.random.default_rng(seed)
    uncovered = np.ones(len(labels), bool)
    rules = []
    while (uncovered & labels).sum() >= min_support:
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (uncovered & labels, uncovered & ~labels):
            prune_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
        rule = _prune_rule(
            _grow_rule(examples, labels, uncovered & ~prune_mask),
            examples,
            labels,
            prune_mask,
        )
        covered = _coverage_mask(rule, examples, uncovered)
        if not rule or labels[covered].sum() < max(
            min_support, min_precision * covered.sum()
        ):
            break
        if _score_rule(labels[covered & prune_mask]) < 0:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, labels: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives remain or no condition has positive gain."""
    rule: Rule = ()
    while not labels[mask].all():
        candidates = [
            _find_best_split(name, values[mask], labels[mask])
            for name, values in examples.items()
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        rule, mask = (*rule, condition), mask & condition.holds(examples)
    return rule


def _find_best_split(
    statistic: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return (information gain, relative gap, condition) for a statistic's best split. The gap is a tie-breaker."""
    levels, level_indices = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, 0.0, Condition(statistic, True, 0.0)
    counts_below, positives_below = (
        np.bincount(level_indices, weights).cumsum()[:-1] for weights in (None, labels)
    )
    counts = np.stack([counts_below, len(values) - counts_below])
    positives = np.stack([positives_below, labels.sum() - positives_below])
    gains = positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    low = float(levels[split_index])
    high = float(levels[split_index + 1])
    condition = Condition(statistic, bool(above), _round_midpoint(low, high))
    return (
        round(float(gains[above, split_index]), 9),
        (high - low) / (abs(high) + abs(low)),
        condition,
    )


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval, for readable rules."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if value < high and abs(value - midpoint) <= (high - low) / 4
        ),
        low,
    )


def _prune_rule(
    rule: Rule, examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the rule prefix that scores best on the rows selected by `mask`, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _score_rule(labels[_coverage_mask(prefix, examples, mask)]),
        default=(),
    )


def _score_rule(covered_labels: np.ndarray) -> float:
    """Return (positives - negatives) / total over the covered rows, smoothed toward zero for small samples."""
    return (2 * int(covered_labels.sum()) - len(covered_labels)) / (
        len(covered_labels) + 2
    )


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(examples) for condition in rule)]
    )
