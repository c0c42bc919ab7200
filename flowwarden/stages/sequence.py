"""Run the seven stages in order. Each reads only persisted upstream outputs, so it can also run independently."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, size

from flowwarden.features import map_headers_to_features
from flowwarden.operators.attribution import split_reasons
from flowwarden.operators.ordering import with_row_numbers
from flowwarden.operators.sampling import TEST, filter_split
from flowwarden.operators.training import (
    DEFAULT_FOREST,
    ForestSettings,
    placeholder_model,
)
from flowwarden.policy import (
    DEFAULT_POLICY,
    DEFAULT_THRESHOLDS,
    ROUTES,
    Policy,
    Thresholds,
)
from flowwarden.session import run_concurrently
from flowwarden.sources.models import StoredModel
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.audit import (
    read_workspace_reports,
    write_decision_log,
    write_governance_record,
)
from flowwarden.stages.drift import check_drift
from flowwarden.stages.explain import explain
from flowwarden.stages.ingest import LINE_KEY, ingest
from flowwarden.stages.robustness import stress_test
from flowwarden.stages.route import route
from flowwarden.stages.train import train

log = logging.getLogger(__name__)

STATUS_REPORT = "run_status"


class StageFailed(RuntimeError):
    """Raised when a stage fails, with the original exception chained as the cause."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"stage '{stage}' failed")
        self.stage = stage


@dataclass(frozen=True)
class RunSettings:
    """Input path and configuration of a pipeline run. An interrupted run resumes only with identical settings."""

    captures: str
    cap: int | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    forest: ForestSettings = DEFAULT_FOREST
    policy: Policy = DEFAULT_POLICY


def _ingest(workspace: Workspace, settings: RunSettings) -> None:
    ingest(
        settings.captures,
        workspace,
        settings.cap,
        settings.forest.seed,
        settings.forest.features,
    )


def _train(workspace: Workspace, settings: RunSettings) -> None:
    processed_df = workspace.read_table("processed_flows").select(
        *LINE_KEY, *settings.forest.features, "label"
    )
    samples_df = workspace.write_table(
        "numbered_flows", with_row_numbers(processed_df, "sample_id", LINE_KEY)
    )
    train(samples_df, workspace, settings.forest)


def _load_trained_model(workspace: Workspace) -> StoredModel:
    """Load this run's model, which may not be the latest if an earlier run trained an identical one."""
    training = workspace.read_report("training") or {}
    if training.get("train_rows") == 0:
        return placeholder_model(
            workspace.spark, map_headers_to_features(training["features"])
        )
    return workspace.models.model(training.get("model_version"))


def _explain(workspace: Workspace, settings: RunSettings) -> None:
    predictions_df = workspace.read_table("predictions", spread=True)
    explain(
        predictions_df,
        _load_trained_model(workspace),
        workspace,
        settings.policy.reasons,
    )


def _route(workspace: Workspace, settings: RunSettings) -> None:
    alerts_df = workspace.read_table("explained_predictions").withColumnRenamed(
        "sample_id", "alert_id"
    )
    route(alerts_df, workspace, settings.thresholds)


def _robustness(workspace: Workspace, settings: RunSettings) -> None:
    split_df = workspace.read_table("split_flows")
    stress_test(
        filter_split(split_df, TEST),
        _load_trained_model(workspace),
        split_df,
        workspace,
        settings.forest,
        settings.policy,
    )


def _drift(workspace: Workspace, settings: RunSettings) -> None:
    split_df = workspace.read_table("split_flows", spread=True)
    check_drift(
        filter_split(split_df, TEST),
        _load_trained_model(workspace),
        workspace,
        settings.policy,
    )


def _audit(workspace: Workspace, settings: RunSettings) -> None:
    model = _load_trained_model(workspace)
    decisions_df = write_decision_log(
        workspace.read_table("routed_alerts"), model.version, workspace
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_csv(
            "decision_log", decisions_df.sortWithinPartitions("decision_id")
        ),
        lambda: write_governance_record(
            decisions_df,
            read_workspace_reports(workspace),
            model,
            workspace,
            settings.policy,
        ),
    )


STAGES: dict[str, Callable[[Workspace, RunSettings], None]] = {
    "ingest": _ingest,
    "train": _train,
    "explain": _explain,
    "route": _route,
    "robustness": _robustness,
    "drift": _drift,
    "audit": _audit,
}


def run_stage(name: str, workspace: Workspace, settings: RunSettings) -> float:
    """Run one stage on the persisted upstream outputs and return its duration in seconds."""
    stage = STAGES[name]
    start_time = time.perf_counter()
    try:
        stage(workspace, settings)
    except Exception as error:
        raise StageFailed(name) from error
    elapsed_seconds = round(time.perf_counter() - start_time, 3)
    log.info("stage '%s' took %.1f s", name, elapsed_seconds)
    return elapsed_seconds


def run_stages(workspace: Workspace, settings: RunSettings) -> None:
    """Run all stages, stopping at the first failure.

    The `run_status` report lists the completed stages and their durations. If it shows an unfinished
    run with the same settings, resume that run; otherwise start from the first stage.
    """
    last_status = workspace.read_report(STATUS_REPORT) or {}
    settings_dict = json.loads(json.dumps(asdict(settings)))
    resumable = (
        last_status.get("settings") == settings_dict
        and last_status["state"] != "finished"
    )
    stage_seconds = last_status["stage_seconds"] if resumable else {}

    def write_status(state: str, stage: str | None) -> None:
        timings = {
            "stage_seconds": stage_seconds,
            "total_seconds": round(sum(stage_seconds.values()), 3),
        }
        workspace.write_report(
            STATUS_REPORT,
            {"state": state, "stage": stage, **timings, "settings": settings_dict},
        )

    for name in [name for name in STAGES if name not in stage_seconds]:
        write_status("running", name)
        try:
            stage_seconds[name] = run_stage(name, workspace, settings)
        except StageFailed:
            write_status("failed", name)
            raise
    write_status("finished", None)


def run_summary(workspace: Workspace, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single row with the row counts, routing counts and key metrics of a completed run."""
    training = workspace.read_report("training")
    num_reasons = min(policy.reasons, len(training["features"]))
    explained_count_df = workspace.read_table("decision_log").agg(
        count_if(size(split_reasons()) == num_reasons)
    )
    return workspace.read_table("governance_facts").select(
        lit(workspace.read_report("cleaning")["rows_kept"])
        .cast("bigint")
        .alias("processed_rows"),
        *[
            lit(training[field]).cast("bigint").alias(field)
            for field in ("train_rows", "test_rows")
        ],
        col("total_decisions_logged").alias("decisions_logged"),
        explained_count_df.scalar().alias("decisions_explained"),
        *ROUTES,
        lit(training["test_metrics"]["f1_malicious"]).alias("test_f1"),
        "model_version_hash",
        "evasion_rate_at_full_intensity",
        "recall_at_10pct_poisoning",
        "latest_recall",
        "retrain_recommended",
    )


def run_outcomes(workspace: Workspace) -> DataFrame:
    """Return each capture line retained by a completed run, with its split and, for test rows, the decision."""
    lines_df = workspace.read_table("split_flows").selectExpr(
        "sample_id", *LINE_KEY, "label AS true_label", "split"
    )
    decisions_df = workspace.read_table("routed_alerts").selectExpr(
        "alert_id AS sample_id", "threat_score", "routing_decision", "explanation"
    )
    return lines_df.join(decisions_df, "sample_id", "left").drop("sample_id")
