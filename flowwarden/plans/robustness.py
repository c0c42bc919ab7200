"""Jobs for adversarial robustness testing and adversarial training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import evasion
from flowwarden.operators.cleaning import fill_missing, with_label
from flowwarden.operators.sampling import (
    TEST,
    TRAIN,
    filter_split,
    poison_labels,
    split_classes,
)
from flowwarden.operators.training import (
    DEFAULT_FOREST,
    ForestSettings,
    train_and_register,
)
from flowwarden.policy import DEFAULT_POLICY, SEED, Policy
from flowwarden.session import run_concurrently
from flowwarden.sources.models import ModelStore, StoredModel
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.robustness import stress_test


def robustness_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the evasion and label poisoning tests and write the robustness report."""
    split_df = split_classes(
        read_table(spark, data_dir, "labeled_flows"), seed=forest.seed
    )
    model = ModelStore(spark, data_dir).current()
    return stress_test(
        _samples(spark, data_dir),
        model,
        split_df,
        Workspace(spark, output_dir),
        forest,
        policy,
    )


def benign_reference(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the benign means of the current model's top features, used as perturbation targets."""
    model = ModelStore(spark, data_dir).current()
    return evasion.benign_reference(
        read_table(spark, data_dir, "labeled_flows"), model, policy.target_count
    )


def evasion_sweep(
    spark: SparkSession,
    data_dir: str,
    intensities: Sequence[float] = evasion.INTENSITIES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run only the evasion test at the given intensities, without the retraining that poisoning tests need."""
    model, means = _load_model_and_targets(spark, data_dir, policy)
    return evasion.evasion_sweep(_samples(spark, data_dir), model, means, intensities)


def evasion_by_attack_type(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run the evasion test on all raw flows and group the results by attack type."""
    model, means = _load_model_and_targets(spark, data_dir, policy)
    flows_df = fill_missing(
        with_label(read_table(spark, data_dir, "flows", spread=True)), model.fills
    )
    return evasion.evasion_sweep(flows_df, model, means, groups=["raw_label"])


def minimal_evasion_intensity(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the minimum perturbation intensity at which each detected attack evades the model."""
    model, means = _load_model_and_targets(spark, data_dir, policy)
    return evasion.minimal_evasion_intensity(_samples(spark, data_dir), model, means)


def single_feature_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the detections lost when each feature alone is set to its benign mean."""
    model = ModelStore(spark, data_dir).current()
    means = evasion.benign_means(
        read_table(spark, data_dir, "labeled_flows"), model.features
    )
    return evasion.single_feature_evasion(_samples(spark, data_dir), model, means)


def greedy_evasion(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Test each detection against a greedy attack that perturbs the most effective feature at each step."""
    model, means = _load_model_and_targets(spark, data_dir, policy)
    return evasion.greedy_evasion(_samples(spark, data_dir), model, means)


def poisoned_labels(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Generate label sets for poisoning tests, each with an exact percentage of labels flipped."""
    poisoned = poison_labels(
        read_table(spark, data_dir, "labeled_flows"),
        percents=policy.poison_percents,
        seed=seed,
    )
    return poisoned.select(
        "poison_pct", "sample_id", "label", "n_labels_flipped", "poisoned_label"
    )


def adversarial_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Retrain on data augmented with perturbed attacks and evaluate the new model under evasion.

    The hardened model is registered as the latest version in the output directory's copy of the model store.
    """
    source_store = ModelStore(spark, data_dir)
    output_store = Workspace(spark, output_dir).models
    split_df, current_model, _ = run_concurrently(
        spark,
        lambda: split_classes(
            read_table(spark, data_dir, "labeled_flows"), seed=forest.seed
        ),
        source_store.current,
        lambda: output_store.copy_from(source_store),
    )
    train_df = filter_split(split_df, TRAIN)
    means = evasion.target_means(train_df, current_model, policy.target_count)
    hardened_model = train_and_register(
        evasion.with_perturbed_attacks(train_df, means),
        output_store,
        "hardened-forest",
        key=["sample_id", "scenario"],
        fill_values=current_model.fill_values,
        settings=forest.succeeding(current_model),
    )
    return evasion.quality_under_evasion(
        filter_split(split_df, TEST), hardened_model, means
    )


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_flows", spread=True)


def _load_model_and_targets(
    spark: SparkSession, data_dir: str, policy: Policy
) -> tuple[StoredModel, evasion.Means]:
    model = ModelStore(spark, data_dir).current()
    return model, evasion.target_means(
        read_table(spark, data_dir, "labeled_flows"), model, policy.target_count
    )
