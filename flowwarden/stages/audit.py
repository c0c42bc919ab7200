"""Stage 7: write the decision log and the governance record."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, substring_index

from flowwarden.operators.audit import decision_log, governance_facts
from flowwarden.operators.reports import DRIFT, ROBUSTNESS, retrain_triggers
from flowwarden.policy import DEFAULT_POLICY, ROUTES, Policy
from flowwarden.session import run_concurrently
from flowwarden.sources import files
from flowwarden.sources.models import StoredModel
from flowwarden.sources.tables import SCHEMAS, create_local_df
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records, round_floats, format_utc

log = logging.getLogger(__name__)

# Maps each nested section of the governance record to its fields.
_SECTIONS = {
    "routing_breakdown": ROUTES,
    "adversarial_robustness_summary": (
        "evasion_rate_at_full_intensity",
        "recall_at_10pct_poisoning",
    ),
    "drift_status": (
        "latest_period_checked",
        "latest_recall",
        "retrain_threshold",
        "retrain_recommended",
    ),
}
_ACCOUNTABILITY_FIELDS = (
    "model_owner",
    "approval_required_for_high_impact_actions",
    "rollback_procedure",
)

# Maximum number of triggers in the record, newest reports first. The `model_dossier` job stores the full list.
_MAX_TRIGGERS_LISTED = 100


def write_decision_log(
    routed_df: DataFrame, model_version: str, workspace: Workspace
) -> DataFrame:
    """Overwrite `decision_log` with one numbered decision per routed alert."""
    return workspace.write_table(
        "decision_log", decision_log(routed_df, model_version, datetime.now(UTC))
    )


def read_workspace_reports(workspace: Workspace) -> DataFrame:
    """Read the workspace's robustness and drift reports, if any, with the same columns as `report_files`."""
    spark = workspace.spark
    paths = [
        path
        for path in map(workspace.report_path, (ROBUSTNESS, DRIFT))
        if files.exists(spark, path)
    ]
    if not paths:
        return create_local_df(spark, [], SCHEMAS["report_files"])
    return spark.read.text(paths, wholetext=True).select(
        lit(0).alias("report_id"),
        lit(0).alias("run_id"),
        substring_index("_metadata.file_name", ".", 1).alias("kind"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("body"),
    )


def write_governance_record(
    routed_df: DataFrame,
    reports_df: DataFrame,
    model: StoredModel,
    workspace: Workspace,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the `governance_record` report, flag the model if it needs retraining, and return `governance_facts`.

    Deployment metrics are null unless the workspace has a training report for the same model version.
    """
    facts_df = governance_facts(
        routed_df, reports_df, model.version, policy.retrain_recall
    )
    triggers_df = retrain_triggers(reports_df, policy.retrain_recall).orderBy(
        desc("report_id"), "period_no"
    )
    stored_facts_df, recent_triggers = run_concurrently(
        workspace.spark,
        lambda: workspace.write_table("governance_facts", facts_df),
        lambda: records(
            triggers_df.limit(_MAX_TRIGGERS_LISTED).select(
                "report_id", "period", "recall_malicious"
            )
        ),
    )
    [facts], training = (
        records(stored_facts_df),
        workspace.read_report("training") or {},
    )
    flags = []
    if facts["retrain_recommended"]:
        flags.append(
            f"model {model.version} needs retraining: its latest recall is {facts['latest_recall']}"
        )
        log.warning("governance flag: %s", flags[0])
    record = {
        "audit_generated_at_utc": datetime.now(UTC).isoformat(),
        "model_version_hash": model.version,
        "model": {
            "trained_at_utc": format_utc(model.trained_at),
            "deployed_at_utc": format_utc(model.deployed_at),
            "features": list(model.features.values()),
            "deployment_metrics": (
                training["test_metrics"]
                if training.get("model_version") == model.version
                else None
            ),
        },
        "total_decisions_logged": facts["total_decisions_logged"],
        "human_review_rate_pct": round_floats(facts["human_review_rate_pct"], 1),
        **{
            section: {field: facts[field] for field in fields}
            for section, fields in _SECTIONS.items()
        },
        "recent_retraining_triggers": recent_triggers,
        "accountability": {
            field: getattr(policy, field) for field in _ACCOUNTABILITY_FIELDS
        },
        "governance_flags": flags,
    }
    workspace.write_report("governance_record", record)
    return stored_facts_df
