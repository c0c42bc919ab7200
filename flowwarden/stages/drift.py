"""Stage 6: measure how detection degrades under simulated adversarial drift."""

import logging

from pyspark.sql import DataFrame

from flowwarden.operators.drift import drift_quality, simulate_drift
from flowwarden.operators.evasion import target_means
from flowwarden.operators.reports import chart_series
from flowwarden.policy import DEFAULT_POLICY, Policy
from flowwarden.sources.models import StoredModel
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records, round_floats

log = logging.getLogger(__name__)


def check_drift(
    samples_df: DataFrame,
    model: StoredModel,
    workspace: Workspace,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write `drift_periods`, `drift_chart` and the `drift` report, and log a warning per retraining trigger."""
    means = target_means(samples_df, model, policy.target_count)
    simulated_df = simulate_drift(samples_df, model, means, policy.drift_periods)
    metrics_df = workspace.write_table(
        "drift_periods", drift_quality(simulated_df, policy.retrain_recall)
    )
    workspace.write_table(
        "drift_chart",
        chart_series(metrics_df, ["period", "drift_level"], policy.retrain_recall),
    )

    metrics_by_period = {period["period"]: period for period in records(metrics_df)}
    periods = round_floats([metrics_by_period[name] for name in policy.drift_periods])
    for period in periods:
        if period.pop("retrain_trigger"):
            log.warning(
                "%s calls for retraining: recall %s is below %s",
                period["period"],
                period["recall_malicious"],
                policy.retrain_recall,
            )
    workspace.write_report(
        "drift",
        {
            "target_features": [model.features[name] for name in means],
            "periods": periods,
        },
    )
    return metrics_df
