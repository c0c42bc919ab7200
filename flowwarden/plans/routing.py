"""Jobs for alert routing, threshold tuning and analyst review tracking."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import routing, tuning, verdicts
from flowwarden.policy import DEFAULT_THRESHOLDS, Thresholds
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.route import route


def route_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Route each alert to auto-escalation, auto-close or human review based on its score."""
    alerts_df = _alerts(
        spark, data_dir, "true_label", "predicted_label", "threat_score", "explanation"
    )
    return route(alerts_df, Workspace(spark, output_dir), thresholds)


def routing_summary(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize alert counts per route and the accuracy of automatic decisions."""
    return routing.routing_summary(
        _alerts(spark, data_dir, "threat_score", "true_label"), thresholds
    )


def review_queue(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank the alerts routed to human review by descending score."""
    return routing.review_queue(
        routing.route(
            _alerts(spark, data_dir, "threat_score", "explanation"), thresholds
        )
    )


def top_alerts(
    spark: SparkSession, data_dir: str, count: int = routing.TOP_ALERTS
) -> DataFrame:
    """Return the top `count` alerts by score, both overall and among those awaiting review."""
    return routing.top_alerts(read_table(spark, data_dir, "alerts"), count)


def top_alerts_per_port(
    spark: SparkSession, data_dir: str, count: int = routing.TOP_ALERTS
) -> DataFrame:
    """Return the top `count` alerts by score per destination port, so high-volume ports don't dominate."""
    alerts_df = _alerts(
        spark, data_dir, "destination_port", "threat_score", "explanation"
    )
    return routing.top_alerts_per_port(alerts_df, count)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review load and automatic decision errors over a threshold grid to weigh capacity against risk."""
    return tuning.threshold_sweep(
        _alerts(spark, data_dir, "threat_score", "true_label")
    )


def thresholds_for_risk(
    spark: SparkSession,
    data_dir: str,
    accuracy_percent: int = tuning.REQUIRED_ACCURACY_PERCENT,
) -> DataFrame:
    """Find the widest automatic decision bands with an accuracy of at least `accuracy_percent`."""
    return tuning.thresholds_for_risk(
        _alerts(spark, data_dir, "threat_score", "true_label"), accuracy_percent
    )


def threshold_for_capacity(
    spark: SparkSession, data_dir: str, capacity_percent: int = tuning.CAPACITY_PERCENT
) -> DataFrame:
    """Find the daily auto-close threshold that keeps review load within capacity, and the threats it misses."""
    alerts_df = _alerts(spark, data_dir, "received_ts", "threat_score", "true_label")
    return tuning.threshold_for_capacity(alerts_df, capacity_percent)


def merge_analyst_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert analyst verdicts into the outcomes table, keeping one current outcome per alert."""
    table = Workspace(spark, output_dir).keyed_table(
        "alert_outcomes", verdicts.OUTCOME_SCHEMA, "alert_id"
    )
    routed_df = _read_routed_alerts(spark, data_dir)
    table.upsert(
        verdicts.changed_outcomes(
            table.read(), routed_df, read_table(spark, data_dir, "analyst_verdicts")
        )
    )
    return table.read().drop("decided_ts")


def analyst_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare analyst verdicts with model predictions per route, for alerts that have both."""
    routed_df = _read_routed_alerts(spark, data_dir, "true_label", "predicted_label")
    return verdicts.analyst_agreement(
        routed_df, read_table(spark, data_dir, "analyst_verdicts")
    )


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of the review queue."""
    routed_df = _read_routed_alerts(spark, data_dir, "received_ts")
    return verdicts.review_backlog(
        routed_df, read_table(spark, data_dir, "analyst_verdicts")
    )


def unapproved_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List automatic escalations that lack the human approval required for high-impact action."""
    routed_df = _read_routed_alerts(spark, data_dir, "received_ts")
    return verdicts.unapproved_escalations(
        routed_df, read_table(spark, data_dir, "analyst_verdicts")
    )


def _alerts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return routing.deduplicate_alerts(read_table(spark, data_dir, "alerts"), *columns)


def _read_routed_alerts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return routing.route(_alerts(spark, data_dir, "threat_score", *columns))
