"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# Fraction of the uncovered examples used to grow a rule. The rest form the pruning set.
GROW_SET_FRACTION = 2 / 3


@dataclass(frozen=True)
class Condition:
    """A threshold test: `feature > threshold` if `above` is true, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions.

    `caught` and `mistaken` count its true and false positives among examples not covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    caught: int
    mistaken: int

    def __str__(self) -> str:
        """Return the rule as a SQL predicate."""
        return " AND ".join(map(str, self.conditions))


def first_match(predicates: Sequence[Rule | str]) -> Column:
    """Build a CASE expression that returns the text of the first matching predicate, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for predicate in map(str, predicates):
        case_expr = case_expr.when(F.expr(predicate), predicate)
    return case_expr


def learn_rules(
    features: Features, labels: np.ndarray, min_support: int = 2, seed: int = 0
) -> list[Rule]:
    """Learn rules that cover the positive `labels`, fitting each on the examples not covered by earlier rules.

    Learning stops at the first rule with fewer than `min_support` true positives, or with a precision
    of 50% or less on either the remaining examples or the pruning set.
    """
    rng, rules = np.random.default_rng(seed), []
    uncovered = np.ones(len(labels), bool)
    while (uncovered & labels).any():
        grow_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            indices = rng.permutation(np.flatnonzero(uncovered & class_mask))
            grow_mask[indices[: round(GROW_SET_FRACTION * len(indices))]] = True
        prune_mask = uncovered & ~grow_mask
        unpruned = _grow_rule(features, labels, grow_mask)
        if not unpruned:
            break
        conditions = _prune_rule(unpruned, features, labels, prune_mask)
        covered = uncovered & np.all(
            [condition.holds(features) for condition in conditions], axis=0
        )
        true_pos, false_pos = _count_coverage(covered, labels)
        prune_true_pos, prune_false_pos = _count_coverage(covered & prune_mask, labels)
        if (
            true_pos < min_support
            or false_pos >= true_pos
            or prune_false_pos >= max(prune_true_pos, 1)
        ):
            break
        rules.append(Rule(conditions, true_pos, false_pos))
        uncovered &= ~covered
    return rules


def _count_coverage(covered: np.ndarray, labels: np.ndarray) -> tuple[int, int]:
    return int((covered & labels).sum()), int((covered & ~labels).sum())


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until no false positives remain or no split has positive gain."""
    conditions = []
    while all(_count_coverage(covered, labels)):
        splits = [
            s
            for name in features
            for s in _find_best_splits(name, features[name][covered], labels[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best upper-bound and lower-bound splits on one feature as (gain, condition) pairs."""
    uniques, inverse = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return []
    cum_pos = np.cumsum(np.bincount(inverse, labels))[:-1]
    cum_total = np.cumsum(np.bincount(inverse))[:-1]
    splits = []
    for above, true_pos, size in (
        (False, cum_pos, cum_total),
        (True, labels.sum() - cum_pos, len(labels) - cum_total),
    ):
        gains = true_pos * np.log2(np.maximum(true_pos, 1) / size / labels.mean())
        best = int(np.argmax(gains))
        splits.append(
            (
                gains[best],
                Condition(
                    feature, above, _round_between(*uniques[best : best + 2].tolist())
                ),
            )
        )
    return splits


def _round_between(low: float, high: float) -> float:
    """Pick a readable threshold: the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    covered: np.ndarray,
) -> tuple:
    """Return the shortest prefix of `conditions` that maximizes Laplace-smoothed precision on the pruning set."""
    precisions = []
    for condition in conditions:
        covered = covered & condition.holds(features)
        true_pos, false_pos = _count_coverage(covered, labels)
        precisions.append((true_pos + 1) / (true_pos + false_pos + 2))
    return tuple(conditions[: int(np.argmax(precisions)) + 1])
