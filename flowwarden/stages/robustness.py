"""Stage 5: evaluate the model's robustness to evasion and label poisoning attacks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowwarden.operators.evasion import evasion_sweep, target_means
from flowwarden.operators.sampling import TEST, TRAIN, filter_split
from flowwarden.operators.training import (
    DEFAULT_FOREST,
    ForestSettings,
    poisoning_sweep,
)
from flowwarden.policy import DEFAULT_POLICY, Policy
from flowwarden.session import run_concurrently
from flowwarden.sources.models import StoredModel
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records, round_floats

_NO_DETECTIONS_ERROR = {
    "error": "the model flagged no malicious row, so there was nothing to disguise"
}


def stress_test(
    samples_df: DataFrame,
    model: StoredModel,
    split_df: DataFrame,
    workspace: Workspace,
    settings: ForestSettings = DEFAULT_FOREST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the evasion sweep on `samples_df`, refit on poisoned copies of `split_df`, and write the report.

    Returns one row per attack type and strength; columns specific to the other attack type are null.
    """

    def run_evasion() -> tuple[list[str], DataFrame]:
        means = target_means(samples_df, model, policy.target_count)
        return list(means), workspace.write_table(
            "evasion_results", evasion_sweep(samples_df, model, means)
        )

    def run_poisoning() -> DataFrame:
        refit_settings = settings.succeeding(model)
        results_df = poisoning_sweep(
            filter_split(split_df, TRAIN),
            filter_split(split_df, TEST),
            policy.poison_percents,
            refit_settings,
        )
        return workspace.write_table("poisoning_results", results_df)

    (target_features, evasion_df), poisoning_df = run_concurrently(
        workspace.spark, run_evasion, run_poisoning
    )
    evasion_results = sorted(records(evasion_df), key=lambda entry: entry["intensity"])
    report = {
        "target_features": [model.features[name] for name in target_features],
        "evasion_attack_by_intensity": [
            entry if entry["malicious_samples_tested"] else _NO_DETECTIONS_ERROR
            for entry in evasion_results
        ],
        "poisoning_attack": sorted(
            records(poisoning_df), key=lambda entry: entry["poison_fraction"]
        ),
    }
    workspace.write_report("robustness", round_floats(report))

    evasion_df = evasion_df.withColumnsRenamed(
        {"intensity": "strength", "malicious_samples_tested": "rows_attacked"}
    )
    evasion_df = evasion_df.withColumn(
        "samples_that_evaded", expr("IF(rows_attacked > 0, samples_that_evaded, NULL)")
    )
    poisoning_df = poisoning_df.withColumnsRenamed(
        {"poison_fraction": "strength", "n_labels_flipped": "rows_attacked"}
    )
    return evasion_df.selectExpr("'evasion' AS attack", "*").unionByName(
        poisoning_df.selectExpr("'poisoning' AS attack", "*"), allowMissingColumns=True
    )
