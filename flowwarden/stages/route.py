"""Stage 4: route each alert to auto-escalation, auto-closure or human review."""

from pyspark.sql import DataFrame

from flowwarden.functions.decisions import routed_to
from flowwarden.operators import routing
from flowwarden.policy import DEFAULT_THRESHOLDS, HUMAN_REVIEW, Thresholds
from flowwarden.session import run_concurrently
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records, round_floats


def route(
    alerts_df: DataFrame,
    workspace: Workspace,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write `routed_alerts`, the `routing_summary` report and the head of the review queue."""
    routed_df = workspace.write_table(
        "routed_alerts", routing.route(alerts_df, thresholds)
    )
    [summary], queue_head = run_concurrently(
        workspace.spark,
        lambda: records(routing.routing_summary(routed_df, thresholds)),
        lambda: records(
            routing.top_alerts_by_urgency(routed_df.filter(routed_to(HUMAN_REVIEW)))
        ),
    )
    workspace.write_report("routing_summary", _summary_document(summary))
    workspace.write_report("review_queue_head", {"alerts": queue_head})
    return routed_df


def _summary_document(summary: dict) -> dict:
    count_fields = (
        "total_alerts",
        "auto_escalated",
        "auto_closed",
        "sent_to_human_review",
    )
    accuracy_fields = ("auto_escalate_accuracy", "auto_close_accuracy")
    return {
        **{name: summary[name] for name in count_fields},
        "pct_requiring_human_review": round_floats(
            summary["pct_requiring_human_review"], 1
        ),
        "thresholds": {
            "high": summary["high_threshold"],
            "low": summary["low_threshold"],
        },
        **{
            name: round_floats(summary[name])
            for name in accuracy_fields
            if summary[name] is not None
        },
    }
