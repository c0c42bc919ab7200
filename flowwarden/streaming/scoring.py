"""Streaming jobs that score and route incoming flows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowwarden.operators.ordering import with_row_numbers
from flowwarden.operators.scoring import decide
from flowwarden.policy import DEFAULT_POLICY, DEFAULT_THRESHOLDS, Policy, Thresholds
from flowwarden.session import materialize
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import create_local_df, stream_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import format_utc
from flowwarden.streaming.runner import (
    CATCH_UP,
    Pace,
    foreach_batch_writer,
    run_streams,
)

DECISION_SCHEMA = """
    logged_at_utc string, flow_id bigint, threat_score double, predicted_label int, true_label int,
    explanation string, routing_decision string, model_version string"""
AUDIT_TRAIL_SCHEMA = f"decision_id bigint, {DECISION_SCHEMA}"

_POSITION_SCHEMA = "last_decision_id bigint, logged_at_utc string"


def stream_score_route(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    model_version: str | None = None,
    pace: Pace = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score and route flows as they arrive, logging every decision exactly once with its model version.

    The model (`model_version`, or else the current one) is resolved at startup; a restart may change it.
    The stored log, `live_decisions`, also includes each decision's explanation and log timestamp.
    """
    workspace = Workspace(spark, output_dir)
    decision_log = workspace.ledger("live_decisions", DECISION_SCHEMA)
    scored_df = _score_and_route_stream(
        spark, data_dir, thresholds, model_version, pace, policy
    )
    writer = foreach_batch_writer(
        scored_df,
        lambda df, batch_id: decision_log.append_once(with_logged_at(df), batch_id),
    )
    run_streams(workspace, pace, score_and_route=writer)
    return drop_audit_columns(decision_log.read())


def stream_audit_trail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    model_version: str | None = None,
    pace: Pace = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append a decision with an ID, timestamp and explanation to the audit trail for every incoming flow.

    IDs are consecutive from 1 across the log, and timestamps never decrease, even if the clock moves back.
    Logged rows are never rewritten. Each micro-batch gets its starting ID from a single-row offset record
    written by the previous batch, which avoids scanning the log.
    """
    workspace = Workspace(spark, output_dir)
    audit_trail = workspace.ledger("live_audit_trail", AUDIT_TRAIL_SCHEMA)
    offsets = workspace.ledger("live_audit_positions", _POSITION_SCHEMA)

    def log_decisions(batch_df: DataFrame, batch_id: int) -> None:
        if audit_trail.has(batch_id):
            return
        batch_df = materialize(batch_df)
        last_id, last_logged_at = (
            offsets.read(since=batch_id - 1, before=batch_id).first()
            if batch_id
            else (0, "")
        )
        logged_at = max(last_logged_at, format_utc(datetime.now(UTC)))
        offsets.append(
            create_local_df(
                spark, [(last_id + batch_df.count(), logged_at)], _POSITION_SCHEMA
            ),
            batch_id,
        )
        audit_columns = {
            "decision_id": col("number") + last_id,
            "logged_at_utc": lit(logged_at),
        }
        audit_trail.append(
            with_row_numbers(batch_df, "number", ["flow_id"]).withColumns(
                audit_columns
            ),
            batch_id,
        )

    scored_df = _score_and_route_stream(
        spark, data_dir, thresholds, model_version, pace, policy
    )
    run_streams(
        workspace, pace, audit_trail=foreach_batch_writer(scored_df, log_decisions)
    )
    return audit_trail.read()


def with_logged_at(decisions: DataFrame) -> DataFrame:
    """Add the current UTC time as `logged_at_utc`."""
    return decisions.withColumn("logged_at_utc", lit(format_utc(datetime.now(UTC))))


def drop_audit_columns(decisions: DataFrame) -> DataFrame:
    """Drop the log timestamp and explanation from logged decisions."""
    return decisions.drop("logged_at_utc", "explanation")


def _score_and_route_stream(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds,
    model_version: str | None,
    pace: Pace,
    policy: Policy,
) -> DataFrame:
    flows = stream_table(spark, data_dir, "flows", pace.source_options(), spread=True)
    scored_df = decide(
        flows,
        ModelStore(spark, data_dir).model(model_version),
        thresholds,
        policy.reasons,
    )
    return scored_df.drop(*flows.drop("flow_id").columns)
