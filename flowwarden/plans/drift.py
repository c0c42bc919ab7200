"""Jobs for drift simulation, drift monitoring and retraining."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import drift, monitoring, reports
from flowwarden.operators.evasion import target_means
from flowwarden.operators.retraining import retrain_at_first_trigger
from flowwarden.operators.routing import deduplicate_alerts
from flowwarden.operators.training import DEFAULT_FOREST, ForestSettings
from flowwarden.policy import DEFAULT_POLICY, DEFAULT_THRESHOLDS, Policy, Thresholds
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.drift import check_drift


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure how detection degrades as attack features shift toward benign values, and emit retraining triggers."""
    samples = read_table(spark, data_dir, "labeled_flows", spread=True)
    return check_drift(
        samples,
        ModelStore(spark, data_dir).current(),
        Workspace(spark, output_dir),
        policy,
    )


def drift_routing_impact(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure the impact of simulated drift on review load and the number of auto-closed attacks."""
    model = ModelStore(spark, data_dir).current()
    means = target_means(
        read_table(spark, data_dir, "labeled_flows"), model, policy.target_count
    )
    samples = read_table(spark, data_dir, "labeled_flows", spread=True)
    return drift.routing_impact(
        drift.simulate_drift(samples, model, means, policy.drift_periods, thresholds)
    )


def daily_quality_monitor(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Monitor the scorer by day on several metrics, and flag days whose recall calls for retraining."""
    raw_alerts = read_table(spark, data_dir, "alerts")
    alerts = deduplicate_alerts(
        raw_alerts, "alert_ts", "true_label", "predicted_label", "threat_score"
    )
    return monitoring.daily_quality(alerts, policy.retrain_recall)


def retrain_episodes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List periods of consecutive days with recall below the retraining threshold, for auditing."""
    alerts = deduplicate_alerts(
        read_table(spark, data_dir, "alerts"),
        "alert_ts",
        "true_label",
        "predicted_label",
    )
    return monitoring.retrain_episodes(alerts, policy.retrain_recall)


def measured_drift(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure the current model's weekly degradation on traffic collected after training."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return monitoring.weekly_quality(
        flows, ModelStore(spark, data_dir).current(), policy.retrain_recall
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift without labels using each feature's weekly population stability index against the baseline."""
    return drift.feature_drift(
        read_table(spark, data_dir, "flows"),
        read_table(spark, data_dir, "labeled_flows"),
    )


def score_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = drift.BASELINE_DAYS
) -> DataFrame:
    """Detect drift without labels by comparing daily score distributions with the first `baseline_days` days."""
    alerts = deduplicate_alerts(
        read_table(spark, data_dir, "alerts"), "alert_ts", "threat_score"
    )
    return drift.score_drift(alerts, baseline_days)


def drift_series(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Convert stored drift reports to a long-format series for charting against the retraining threshold."""
    periods = reports.drift_periods(
        read_table(spark, data_dir, "report_files", spread=True)
    )
    return reports.chart_series(
        periods, ["report_id", "run_id", "period_no", "period"], policy.retrain_recall
    )


def retrain_triggers(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List every period in the stored drift reports whose recall fell below the retraining threshold."""
    return reports.retrain_triggers(
        read_table(spark, data_dir, "report_files", spread=True), policy.retrain_recall
    )


def retrain_on_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Retrain on traffic up to the first week that triggers retraining, and compare both models on later weeks.

    The new model is saved as the latest version in the output directory's copy of the model store.
    """
    flows = read_table(spark, data_dir, "flows", spread=True)
    store = Workspace(spark, output_dir).models
    return retrain_at_first_trigger(
        flows,
        ModelStore(spark, data_dir).current(),
        store,
        forest,
        policy.retrain_recall,
    )
