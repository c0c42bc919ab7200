"""Decision list learning by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994)."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# One in this many rows is held out while growing a rule, then used to prune and validate it.
_PRUNE_SET_DIVISOR = 3


class Condition(NamedTuple):
    """A threshold predicate: `statistic > threshold` if `above`, else `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


class Rule(NamedTuple):
    """A conjunction of conditions that classifies rows as bad.

    `bad` and `good` count the labelled rows it covers, excluding those covered by earlier rules.
    """

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    least_rows: int,
    least_precision: float,
) -> list[Rule]:
    """Grow and prune rules one at a time, removing the rows that each one covers.

    Stops when the next rule's support or precision is too low. Row order must be independent of the features.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while np.count_nonzero(uncovered & is_bad) >= least_rows:
        prune_mask = np.zeros_like(uncovered)
        for class_mask in (uncovered & is_bad, uncovered & ~is_bad):
            prune_mask[
                np.flatnonzero(class_mask)[_PRUNE_SET_DIVISOR - 1 :: _PRUNE_SET_DIVISOR]
            ] = True
        if not (conditions := _grow_rule(features, is_bad, uncovered & ~prune_mask)):
            break

        condition_masks = [
            condition.holds(features[condition.statistic]) for condition in conditions
        ]
        prefix_masks = np.logical_and.accumulate(condition_masks) & uncovered
        prune_scores = (prefix_masks & prune_mask & is_bad).sum(
            axis=1
        ) - least_precision * (prefix_masks & prune_mask).sum(axis=1)
        best_prefix = int(prune_scores.argmax())
        num_bad, num_good = (
            int(np.count_nonzero(prefix_masks[best_prefix] & class_mask))
            for class_mask in (is_bad, ~is_bad)
        )
        if prune_scores[best_prefix] <= 0 or num_bad < max(
            least_rows, least_precision * (num_bad + num_good)
        ):
            break
        rules.append(Rule(tuple(conditions[: best_prefix + 1]), num_bad, num_good))
        uncovered &= ~prefix_masks[best_prefix]
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until none has a positive gain."""
    conditions = []
    while is_bad[covered].any() and not is_bad[covered].all():
        candidates = [
            _find_best_condition(name, values[covered], is_bad[covered])
            for name, values in features.items()
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features[condition.statistic])
    return conditions


def _find_best_condition(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return (FOIL gain, margin, condition) for the best split on one feature.

    The threshold is the midpoint of two adjacent values, and the margin is their gap relative to the value range.
    """
    order = np.argsort(values)
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return 0.0, 0.0, None
    bad_counts = np.array(
        [cumulative_bad[splits], cumulative_bad[-1] - cumulative_bad[splits]]
    )
    row_counts = np.array([splits + 1, len(values) - splits - 1])
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) * len(values) / (row_counts * cumulative_bad[-1])
    )
    above, best_split = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[splits[best_split] : splits[best_split] + 2].tolist()
    return (
        gains[above, best_split],
        (high - low) / np.ptp(values),
        Condition(name, bool(above), (low + high) / 2),
    )
