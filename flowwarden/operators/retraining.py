"""Retrain and replace a model whose recall has fallen below the policy threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowwarden.functions.values import week_start
from flowwarden.operators.cleaning import fill_missing, with_label
from flowwarden.operators.monitoring import weekly_quality
from flowwarden.operators.training import (
    DEFAULT_FOREST,
    ForestSettings,
    train_and_register,
)
from flowwarden.policy import RETRAIN_RECALL
from flowwarden.session import materialize
from flowwarden.sources.models import ModelStore, StoredModel


def retrain(
    flows: DataFrame,
    outgoing: StoredModel,
    store: ModelStore,
    settings: ForestSettings = DEFAULT_FOREST,
    name: str = "retrained-forest",
) -> StoredModel:
    """Train a replacement model on raw flows and deploy it to `store`, retaining earlier versions."""
    store.copy_from(outgoing.store)
    training_rows = fill_missing(with_label(flows), outgoing.fills)
    return train_and_register(
        training_rows,
        store,
        name,
        ["flow_id"],
        outgoing.fill_values,
        settings.succeeding(outgoing),
    )


def retrain_at_first_trigger(
    flows: DataFrame,
    current_model: StoredModel,
    store: ModelStore,
    settings: ForestSettings = DEFAULT_FOREST,
    min_recall: float = RETRAIN_RECALL,
) -> DataFrame:
    """Retrain at the first week that triggers retraining, and compare both models on each later week.

    If no week triggers retraining, no model is trained and the result is empty.
    """
    current_metrics = materialize(weekly_quality(flows, current_model, min_recall))
    first_trigger = (
        current_metrics.filter("retrain_trigger").agg(F.min("week_start")).first()[0]
    )
    trigger_week = lit(first_trigger).cast("date")
    is_training_week = week_start("flow_ts") <= trigger_week
    new_model = (
        retrain(flows.filter(is_training_week), current_model, store, settings)
        if first_trigger
        else current_model
    )

    new_metrics = weekly_quality(flows.filter(~is_training_week), new_model).selectExpr(
        "week_start",
        "recall_malicious AS new_recall",
        "precision_malicious AS new_precision",
    )
    return current_metrics.join(new_metrics, "week_start").select(
        "week_start",
        trigger_week.alias("trigger_week"),
        "flow_count",
        "malicious_flows",
        col("recall_malicious").alias("current_recall"),
        "new_recall",
        "new_precision",
    )
