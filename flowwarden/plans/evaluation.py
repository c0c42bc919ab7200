"""Jobs that evaluate stored alerts and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowwarden.functions.metrics import (
    HEADLINE_METRICS,
    confusion_counts,
    evaluated_row_count,
)
from flowwarden.functions.values import week_start
from flowwarden.operators import evaluation, scoring
from flowwarden.operators.routing import deduplicate_alerts
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC-AUC for stored alerts."""
    return evaluation.evaluate(
        _alerts(spark, data_dir, "predicted_label", "threat_score")
    ).select(
        evaluated_row_count().alias("judged_alerts"),
        *HEADLINE_METRICS,
        col("scored_rows").alias("scored_alerts"),
        "roc_auc"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by true and predicted label."""
    return evaluation.confusion_matrix(
        _alerts(spark, data_dir, "predicted_label").agg(*confusion_counts())
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    return evaluation.class_report(
        _alerts(spark, data_dir, "predicted_label").agg(*confusion_counts())
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves at every score threshold."""
    return evaluation.roc_curve(_alerts(spark, data_dir, "threat_score"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly ROC-AUC from sketches when there are too many distinct scores to rank."""
    alerts = _alerts(spark, data_dir, "threat_score", "alert_ts").filter(
        "alert_ts IS NOT NULL"
    )
    return evaluation.approx_roc_auc(
        alerts.withColumn("week_start", week_start("alert_ts")), "week_start"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether threat scores are calibrated probabilities, as the routing thresholds assume."""
    return evaluation.calibration(_alerts(spark, data_dir, "threat_score"))


def quality_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current model by destination port to locate false negatives and false positives."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    scored = scoring.score_raw_flows(flows, ModelStore(spark, data_dir).current())
    return evaluation.quality_by(scored, "destination_port")


def detection_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection and routing by attack type rather than by binary label."""
    flows = read_table(spark, data_dir, "flows", spread=True)
    return evaluation.detection_by(
        scoring.decide(flows, ModelStore(spark, data_dir).current()), "raw_label"
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored models on the same held-out flows before a promotion or a rollback."""
    samples = read_table(spark, data_dir, "labeled_flows", spread=True)
    return evaluation.compare_models(samples, ModelStore(spark, data_dir).models())


def _alerts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_alerts(
        read_table(spark, data_dir, "alerts"), "true_label", *columns
    )
