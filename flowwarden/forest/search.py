"""Per-flow searches for adversarial perturbations that evade the detector.

Both searches stop processing a flow as soon as it evades detection. Flows are independent, so a task
completes the search for its batch without a shuffle between iterations.
"""

from collections.abc import Callable, Sequence

import numpy as np

from flowwarden.policy import DECISION_CUTOFF

Scorer = Callable[[np.ndarray], np.ndarray]

_SCORE_TOLERANCE = 1e-12


def least_intensity(
    score_fn: Scorer,
    features: np.ndarray,
    targets: dict[int, float],
    percents: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate features toward `targets` and return each flow's first evading percentage and its score.

    Flows that never evade detection get the last percentage and its score.
    """
    feature_indices = list(targets)
    means = np.array(list(targets.values()))[:, None]
    detected = np.arange(features.shape[1])
    percent_used = np.zeros(len(detected), dtype=np.int32)
    scores = np.zeros(len(detected))
    for percent in percents:
        perturbed = features[:, detected]
        perturbed[feature_indices] = perturbed[feature_indices] * (
            1 - percent / 100
        ) + means * (percent / 100)
        percent_used[detected], scores[detected] = percent, score_fn(perturbed)
        detected = detected[scores[detected] > DECISION_CUTOFF]
    return percent_used, scores


def greedy_replacements(
    score_fn: Scorer, features: np.ndarray, targets: dict[int, float | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each flow's replaced feature indices (in replacement order, padded with -1) and final score.

    Each step replaces the feature that gives the lowest score, breaking ties by order in `targets`.
    A feature whose target is None can still be selected, but replacing it is a no-op.
    """
    features = features.copy()
    replacements = features.copy()
    for feature, target in targets.items():
        if target is not None:
            replacements[feature] = target
    detected = np.arange(features.shape[1])
    replaced = np.full((len(detected), len(targets)), -1)
    scores = np.zeros(len(detected))
    for step in range(len(targets)):
        candidate_scores = np.full((len(targets), len(detected)), np.inf)
        for feature_scores, feature in zip(candidate_scores, targets, strict=True):
            unused = (replaced[detected] != feature).all(axis=1)
            perturbed = features[:, detected[unused]]
            perturbed[feature] = replacements[feature, detected[unused]]
            feature_scores[unused] = score_fn(perturbed)
        best = np.argmax(
            candidate_scores <= candidate_scores.min(axis=0) + _SCORE_TOLERANCE, axis=0
        )
        best_features = np.array(list(targets))[best]
        features[best_features, detected] = replacements[best_features, detected]
        replaced[detected, step], scores[detected] = (
            best_features,
            candidate_scores[best, np.arange(len(detected))],
        )
        detected = detected[scores[detected] > DECISION_CUTOFF]
    return replaced, scores
