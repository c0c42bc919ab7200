"""Stage 2: split the labeled flows, fit and save the forest, and evaluate it on the held-out rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowwarden.functions.metrics import HEADLINE_METRICS
from flowwarden.operators import evaluation
from flowwarden.operators.sampling import TEST, TRAIN, filter_split, split_classes
from flowwarden.operators.scoring import score
from flowwarden.operators.training import (
    DEFAULT_FOREST,
    ForestSettings,
    train_and_register,
)
from flowwarden.operators.trees import ranked_features
from flowwarden.policy import SEED
from flowwarden.session import run_concurrently, materialize
from flowwarden.sources.models import StoredModel
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records


def write_split(
    samples_df: DataFrame, workspace: Workspace, seed: int = SEED
) -> DataFrame:
    """Write the samples with their train/test assignment to `split_flows` for downstream stages."""
    return workspace.write_table("split_flows", split_classes(samples_df, seed=seed))


def train(
    samples_df: DataFrame,
    workspace: Workspace,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train and save the model, and write the split, the test set `predictions` and the `training` report.

    Returns every sample with its train/test assignment and, for test rows, its score and prediction.
    """
    split_df = write_split(samples_df, workspace, settings.seed)
    train_df = filter_split(split_df, TRAIN)
    model = train_and_register(
        train_df, workspace.models, "threat-forest", settings=settings
    )

    true_label = col("label").alias("true_label")
    test_df = filter_split(split_df, TEST).select(
        "sample_id", *model.features, true_label
    )
    predictions_df = workspace.write_table("predictions", score(test_df, model))
    workspace.write_report("training", _report(train_df, predictions_df, model))

    scored_df = predictions_df.selectExpr(
        "sample_id",
        "true_label",
        f"'{TEST}' AS split",
        "threat_score",
        "predicted_label",
    )
    return scored_df.unionByName(
        train_df.select("sample_id", true_label, "split"), allowMissingColumns=True
    )


def _report(train_df: DataFrame, predictions_df: DataFrame, model: StoredModel) -> dict:
    spark = predictions_df.sparkSession
    metrics_df, train_size, importances = run_concurrently(
        spark,
        lambda: materialize(evaluation.evaluate(predictions_df)),
        train_df.count,
        lambda: ranked_features(model),
    )
    [overall_metrics], confusion_matrix, class_metrics = run_concurrently(
        spark,
        lambda: records(metrics_df),
        lambda: records(evaluation.confusion_matrix(metrics_df)),
        lambda: records(evaluation.class_report(metrics_df)),
    )
    return {
        "model_version": model.version,
        "features": list(model.features.values()),
        "train_rows": train_size,
        "test_rows": overall_metrics["scored_rows"],
        "test_metrics": {
            name: overall_metrics[name] for name in (*HEADLINE_METRICS, "roc_auc")
        },
        "confusion_matrix": confusion_matrix,
        "class_report": class_metrics,
        "feature_importances": importances,
    }
