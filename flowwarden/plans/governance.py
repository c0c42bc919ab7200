"""Jobs that write and validate the audit trail, and run the end-to-end pipeline."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from flowwarden.features import HEADER_NAMES
from flowwarden.functions.metrics import HEADLINE_METRICS
from flowwarden.operators import audit, dossiers, reports
from flowwarden.operators.evaluation import compare_models
from flowwarden.operators.routing import deduplicate_alerts, route
from flowwarden.operators.training import DEFAULT_FOREST, ForestSettings
from flowwarden.policy import DEFAULT_POLICY, DEFAULT_THRESHOLDS, Policy, Thresholds
from flowwarden.session import run_concurrently, fetch, materialize
from flowwarden.sources.models import MAX_MODELS, ModelStore
from flowwarden.sources.tables import SCHEMAS, read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.audit import write_decision_log, write_governance_record
from flowwarden.stages.documents import format_utc
from flowwarden.stages.sequence import (
    RunSettings,
    run_outcomes,
    run_stages,
    run_summary,
)

# Historical runs did not log `alert_id` or `log_day`, so both are null in their rows.
DECISION_LEDGER_SCHEMA = f"{SCHEMAS['decision_history']}, log_day date, alert_id bigint"

# Default custom feature set: the standard features minus port and idle time, plus one extra statistic.
CUSTOM_FEATURE_HEADERS = (
    *(
        header
        for header in HEADER_NAMES.values()
        if header not in ("Destination Port", "Idle Mean")
    ),
    "Aux Stat 01",
)
STRICT_THRESHOLDS = Thresholds(high=0.9, low=0.1)
FIVE_REASONS = Policy(reasons=5)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    forest: ForestSettings = DEFAULT_FOREST,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all seven stages, from the CSV captures in `data_dir` to the governance record."""
    workspace = Workspace(spark, output_dir)
    run_stages(workspace, RunSettings(str(data_dir), cap, thresholds, forest, policy))
    return run_summary(workspace, policy)


def run_on_chosen_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_headers: Sequence[str] = CUSTOM_FEATURE_HEADERS,
    thresholds: Thresholds = STRICT_THRESHOLDS,
    forest: ForestSettings = DEFAULT_FOREST,
    policy: Policy = FIVE_REASONS,
) -> DataFrame:
    """Train, evaluate and audit a detector with a custom feature set and policy.

    The selected columns determine which files and lines are accepted, and are saved with the model.
    Returns each retained line with its train/test split and, for test rows, its score, route and reasons.
    """
    workspace = Workspace(spark, output_dir)
    custom_forest = replace(forest, feature_headers=tuple(feature_headers))
    run_stages(
        workspace, RunSettings(str(data_dir), None, thresholds, custom_forest, policy)
    )
    return run_outcomes(workspace)


def audit_decision_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit trail: one numbered decision per alert, tied to the exact model version."""
    routed = materialize(
        route(
            deduplicate_alerts(
                read_table(spark, data_dir, "alerts"), *audit.LOGGED_COLUMNS
            )
        )
    )
    return write_decision_log(
        routed,
        ModelStore(spark, data_dir).current().version,
        Workspace(spark, output_dir),
    )


def append_decision_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append one run per day of new alerts to the decision log.

    The log is an append-only ledger initialized from `decision_history`. New runs are committed atomically,
    so an interrupted job leaves no partial writes. Returns all decisions added since initialization.
    """
    log = Workspace(spark, output_dir).ledger("decision_ledger", DECISION_LEDGER_SCHEMA)
    history = read_table(spark, data_dir, "decision_history")
    log.start_from(
        history.selectExpr("*", "date(NULL) AS log_day", "bigint(NULL) AS alert_id")
    )

    logged = log.read()
    version = ModelStore(spark, data_dir).current().version
    unlogged = materialize(
        audit.unlogged_alerts(read_table(spark, data_dir, "alerts"), logged)
    )
    log.append(audit.build_daily_runs(unlogged, logged, version, datetime.now(UTC)))
    return (
        log.read()
        .filter("alert_id IS NOT NULL")
        .select(
            "run_id",
            "decision_id",
            "log_day",
            "alert_id",
            "threat_score",
            "routing_decision",
            "model_version",
        )
    )


def export_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full decision log to CSV for auditing, and return the data read back from the files.

    Rows are not corrected or merged. Nulls, NaNs and empty strings are all written as empty fields.
    """
    decisions = audit.format_for_export(read_table(spark, data_dir, "decision_history"))
    return Workspace(spark, output_dir).write_csv("audit_trail", decisions)


def governance_record(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compile routing counts, robustness findings, drift status and the model version for auditors."""
    return write_governance_record(
        route(
            deduplicate_alerts(read_table(spark, data_dir, "alerts"), "threat_score")
        ),
        read_table(spark, data_dir, "report_files", spread=True),
        ModelStore(spark, data_dir).current(),
        Workspace(spark, output_dir),
        policy,
    )


def model_dossier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report each model's deployment period, held-out metrics, retraining triggers and post-trigger decisions.

    Each drift report is attributed to the model deployed when it was written. Writes all drift periods
    to `drift_history`, and one `dossier_<version>` audit report per model.
    """
    workspace = Workspace(spark, output_dir)
    models = ModelStore(spark, data_dir).models()

    def build_model_history() -> DataFrame:
        report_files = read_table(spark, data_dir, "report_files", spread=True)
        drift = materialize(
            dossiers.match_reports_to_models(
                report_files, models, policy.retrain_recall
            )
        )
        workspace.write_table("drift_history", dossiers.drift_history(drift))
        return dossiers.summarize_model_history(
            models, drift, read_table(spark, data_dir, "decision_history")
        )

    samples = read_table(spark, data_dir, "labeled_flows", spread=True)
    history, metrics = run_concurrently(
        spark, build_model_history, lambda: compare_models(samples, models)
    )
    metadata_cols = [
        "model_id",
        "model_version",
        "trained_at",
        "deployed_at",
        "retired_at",
    ]
    columns = [
        *metadata_cols,
        *HEADLINE_METRICS,
        "roc_auc",
        *history.drop(*metadata_cols).columns,
    ]
    joined = workspace.write_table(
        "model_dossiers", history.join(metrics, metadata_cols[:2]).select(*columns)
    )
    for dossier in fetch(joined, MAX_MODELS, "models").to_pylist():
        record = dossier | {"written_at_utc": datetime.now(UTC)}
        document = {
            name: format_utc(value) if isinstance(value, datetime) else value
            for name, value in record.items()
        }
        workspace.write_report(f"dossier_{dossier['model_version']}", document)
    return joined


def report_headlines(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Extract key robustness metrics and drift status from each past run's reports, including legacy formats."""
    report_files = read_table(spark, data_dir, "report_files", spread=True)
    return reports.summarize_latest_reports(
        report_files, ["run_id"], policy.retrain_recall
    )


def decision_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decision counts per route and the human review rate for each past run."""
    return audit.decision_breakdown(read_table(spark, data_dir, "decision_history"))


def decision_log_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy violations in the decision log: wrong routes, missing reasons, unknown models and duplicates."""
    versions = [model.version for model in ModelStore(spark, data_dir).models()]
    return audit.policy_violations(
        read_table(spark, data_dir, "decision_history"), versions
    )


def decision_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the audit trail's decision IDs, which should be consecutive from 1 within each run."""
    return audit.decision_id_gaps(read_table(spark, data_dir, "decision_history"))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace logged decisions to model files by matching content hashes to logged versions."""
    return audit.model_lineage(
        read_table(spark, data_dir, "decision_history"),
        ModelStore(spark, data_dir).registry(),
    )
