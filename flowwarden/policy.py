"""Operating policy: routing thresholds, retraining criteria and model ownership."""

from dataclasses import dataclass

SEED = 42

# A flow is predicted malicious if its score is strictly above this.
DECISION_CUTOFF = 0.5

# Retraining is required when recall on malicious traffic is strictly below this. A policy can override it.
RETRAIN_RECALL = 0.75

# Reports show rates and scores with this many decimals; tables keep full precision.
REPORT_DECIMALS = 3

AUTO_ESCALATE = "auto_escalate"
AUTO_CLOSE = "auto_close"
HUMAN_REVIEW = "human_review"
ROUTES = (AUTO_ESCALATE, AUTO_CLOSE, HUMAN_REVIEW)


@dataclass(frozen=True)
class Thresholds:
    """Routing thresholds: escalate at or above `high`, close at or below `low`, review the rest."""

    high: float = 0.75
    low: float = 0.15

    def __post_init__(self) -> None:
        if not 0 <= self.low < self.high <= 1:
            raise ValueError(
                f"thresholds must satisfy 0 <= low < high <= 1, got {self}"
            )


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Policy:
    """Settings for model explainability, stress testing, monitoring and governance.

    Stress tests perturb the `target_count` most important features and flip `poison_percents` of the
    training labels. `drift_levels` sets the degree of attacker adaptation in each simulated month.
    """

    reasons: int = 3
    retrain_recall: float = RETRAIN_RECALL
    target_count: int = 10
    poison_percents: tuple[int, ...] = (0, 2, 5, 10)
    drift_levels: tuple[float, ...] = (0.0, 0.15, 0.3, 0.45, 0.6, 0.8, 1.0)
    model_owner: str = "unassigned"
    approval_required_for_high_impact_actions: bool = True
    rollback_procedure: str = (
        "Pause automatic decisions, run the rollback_reroute job to decide the past 24 hours anew, "
        "and restart scoring with the model version that its report names."
    )

    def __post_init__(self) -> None:
        if (
            min(
                self.reasons,
                self.target_count,
                len(self.poison_percents),
                len(self.drift_levels),
            )
            < 1
        ):
            raise ValueError(
                "a policy needs at least one reason, target, poison percent and drift level"
            )
        ratios = (
            self.retrain_recall,
            *self.drift_levels,
            *(percent / 100 for percent in self.poison_percents),
        )
        if not all(0 <= ratio <= 1 for ratio in ratios) or len(
            set(self.poison_percents)
        ) < len(self.poison_percents):
            raise ValueError(
                "recall and drift levels lie from 0 to 1; poison percents differ and lie from 0 to 100"
            )

    @property
    def drift_periods(self) -> dict[str, float]:
        """The drift level of each simulated period, keyed by period name."""
        return {
            f"Month {month}": float(level)
            for month, level in enumerate(self.drift_levels)
        }


DEFAULT_POLICY = Policy()
