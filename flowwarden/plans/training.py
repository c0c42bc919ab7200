"""Jobs that sample and split labeled flows and train the threat model."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import sampling, training
from flowwarden.operators.cleaning import CONTENT_COLUMNS, with_label
from flowwarden.operators.training import DEFAULT_FOREST, ForestSettings
from flowwarden.policy import SEED
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records
from flowwarden.stages.train import write_split, train


def stratified_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int = sampling.CLASS_CAP,
    seed: int = SEED,
) -> DataFrame:
    """Draw a reproducible sample of at most `cap` flows per class to limit class imbalance."""
    workspace = Workspace(spark, output_dir)
    flagged_df = sampling.cap_classes(
        with_label(read_table(spark, data_dir, "flows")), ["flow_id"], cap, seed
    )
    sampled_df = workspace.write_table(
        "sampled_flows", flagged_df.filter("kept").select("flow_id", *CONTENT_COLUMNS)
    )
    class_distribution = records(
        training.class_weights(sampled_df).drop("class_weight").orderBy("label")
    )
    workspace.write_report(
        "sampling", {"cap": cap, "seed": seed, "classes": class_distribution}
    )
    return flagged_df.select("flow_id", "label", "class_rows", "class_kept", "kept")


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Create and write a stratified 80/20 train/test split of the labeled flows."""
    split_df = write_split(
        read_table(spark, data_dir, "labeled_flows"), Workspace(spark, output_dir), seed
    )
    return split_df.select(
        "sample_id", "label", "class_rows", "class_test_rows", "split"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and balanced class weights for training."""
    return training.class_weights(read_table(spark, data_dir, "labeled_flows"))


def train_threat_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Split the labeled flows, train and save the threat model, and score the test set."""
    return train(
        read_table(spark, data_dir, "labeled_flows"),
        Workspace(spark, output_dir),
        forest,
    )


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    folds: int = sampling.FOLDS,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run k-fold cross-validation to measure how model quality varies across splits."""
    return training.cross_validate(
        read_table(spark, data_dir, "labeled_flows"), folds, forest
    )
