"""Jobs that explain threat scores through feature attribution."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.functions.values import binary_label, week_start
from flowwarden.operators import attribution, routing, scoring
from flowwarden.policy import DEFAULT_POLICY, DEFAULT_THRESHOLDS, Policy, Thresholds
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.explain import explain


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Explain each prediction in plain language using its top feature contributions (three by default)."""
    model = ModelStore(spark, data_dir).current()
    samples = read_table(
        spark, data_dir, "labeled_flows", spread=True
    ).withColumnRenamed("label", "true_label")
    explained = explain(samples, model, Workspace(spark, output_dir), policy.reasons)
    return explained.select(
        "sample_id", "true_label", "predicted_label", "threat_score", "explanation"
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each labeled flow's threat score into exact per-feature Shapley values."""
    samples = read_table(spark, data_dir, "labeled_flows", spread=True)
    return attribution.shapley_contributions(
        samples, ModelStore(spark, data_dir).current()
    )


def global_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature contributions separately for benign and malicious traffic."""
    samples = read_table(spark, data_dir, "labeled_flows", spread=True)
    return attribution.aggregate_attribution(
        samples, ModelStore(spark, data_dir).current(), "label"
    )


def approx_global_attribution(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = attribution.ESTIMATE_TOLERANCE,
) -> DataFrame:
    """Estimate global feature attribution over all raw traffic without explaining every flow."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return attribution.estimate_attribution(
        flows, ModelStore(spark, data_dir).current(), tolerance
    )


def triage_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    model_version: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score and route all raw flows, then write the review queue with explanations."""
    workspace = Workspace(spark, output_dir)
    model = ModelStore(spark, data_dir).model(model_version)
    flows = read_table(spark, data_dir, "flows", spread=True)
    routed = workspace.write_table(
        "routed_flows", scoring.decide(flows, model, thresholds)
    )
    return workspace.write_table(
        "flow_review_queue",
        attribution.explain_review_queue(routed, model, policy.reasons),
    )


def weekly_attack_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature contributions for attacks by week to show which signals weaken as recall drops."""
    flows = read_table(spark, data_dir, "flows", spread=True).filter(
        "flow_ts IS NOT NULL"
    )
    attacks = flows.filter(binary_label() == 1).withColumn(
        "week_start", week_start("flow_ts")
    )
    return attribution.aggregate_attribution(
        attacks, ModelStore(spark, data_dir).current(), "week_start"
    )


def missed_attack_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature contributions for false negatives by attack type."""
    model = ModelStore(spark, data_dir).current()
    attacks = read_table(spark, data_dir, "flows", spread=True).filter(
        binary_label() == 1
    )
    return attribution.aggregate_attribution(
        scoring.score(attacks, model).filter("predicted_label = 0"), model, "raw_label"
    )


def reason_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each reason appears in the stored explanations, per route."""
    alerts = routing.deduplicate_alerts(
        read_table(spark, data_dir, "alerts"), "threat_score", "explanation"
    )
    return attribution.reason_frequency(routing.route(alerts))
