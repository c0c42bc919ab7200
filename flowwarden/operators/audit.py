"""Audit trail: assign decision ids and validate logged decisions against the policy and model registry."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from flowwarden.functions.decisions import route_counts, routed_to, routing_decision
from flowwarden.functions.values import iso_utc, nan_to_null
from flowwarden.operators.ordering import with_row_numbers, with_previous
from flowwarden.operators.reports import summarize_latest_reports
from flowwarden.operators.routing import deduplicate_alerts, route
from flowwarden.policy import HUMAN_REVIEW, RETRAIN_RECALL, ROUTES
from flowwarden.session import materialize

# Alert columns stored in the log, in addition to the alert id.
LOGGED_COLUMNS = ("threat_score", "predicted_label", "true_label", "explanation")


def decision_log(
    routed: DataFrame, model_version: str, logged_at: datetime
) -> DataFrame:
    """Build one decision record per routed alert, numbered from 1 in `alert_id` order."""
    return with_row_numbers(routed, "decision_id", ["alert_id"]).select(
        "decision_id",
        lit(logged_at.isoformat()).alias("logged_at_utc"),
        "alert_id",
        *LOGGED_COLUMNS,
        "routing_decision",
        lit(model_version).alias("model_version"),
    )


def unlogged_alerts(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Return the deduplicated, routed alerts not yet in `log`, with their arrival date as `log_day`."""
    dated_alerts = deliveries.withColumn("log_day", col("received_ts").cast("date"))
    # Duplicates of an alert have the same arrival date, so earlier days in the log can be skipped.
    recent_log = log.filter(
        col("log_day") >= dated_alerts.agg(F.min("log_day")).scalar()
    )
    return route(deduplicate_alerts(dated_alerts, "log_day", *LOGGED_COLUMNS)).join(
        recent_log, "alert_id", "left_anti"
    )


def build_daily_runs(
    unlogged: DataFrame, log: DataFrame, model_version: str, logged_at: datetime
) -> DataFrame:
    """Assign unlogged alerts to one new run per day. Late alerts for an already logged day get an additional run."""
    max_run_id = log.agg(zeroifnull(F.max("run_id"))).scalar()
    # One row per calendar day, so the unpartitioned window and the broadcast stay small.
    days = (
        unlogged.select("log_day")
        .distinct()
        .withColumn("position", row_number().over(Window.orderBy("log_day")))
    )
    return (
        with_row_numbers(unlogged, "decision_id", ["alert_id"], ["log_day"])
        .join(broadcast(days), "log_day")
        .withColumns(
            {
                "run_id": col("position") + max_run_id,
                "logged_at_utc": lit(logged_at.replace(tzinfo=None).isoformat()).cast(
                    "timestamp_ntz"
                ),
                "model_version": lit(model_version),
            }
        )
    )


def governance_facts(
    routed: DataFrame,
    reports: DataFrame,
    model_version: str,
    min_recall: float = RETRAIN_RECALL,
) -> DataFrame:
    """Return one row with the routing counts, the latest report findings and the model version."""
    findings = (
        summarize_latest_reports(reports, least_recall=min_recall)
        .select(struct("*"))
        .scalar()
    )
    return (
        routed.agg(count("*").alias("total_decisions_logged"), *route_counts())
        .withColumn("findings", findings)
        .select(
            lit(model_version).alias("model_version_hash"),
            "total_decisions_logged",
            *ROUTES,
            try_divide(100 * col(HUMAN_REVIEW), "total_decisions_logged").alias(
                "human_review_rate_pct"
            ),
            "findings.evasion_rate_at_full_intensity",
            "findings.recall_at_10pct_poisoning",
            "findings.latest_period_checked",
            "findings.latest_recall",
            lit(float(min_recall)).alias("retrain_threshold"),
            "findings.retrain_recommended",
        )
    )


def decision_breakdown(history: DataFrame) -> DataFrame:
    """Count decisions per run and logged route, with the run's review rate. Exact duplicates count once."""
    per_route = (
        history.distinct()
        .groupBy("run_id", "routing_decision")
        .agg(count("*").alias("decision_count"))
    )
    # Each window partition has only one row per distinct `routing_decision` value.
    run_window = Window.partitionBy("run_id")
    run_decisions = F.sum("decision_count").over(run_window)
    run_reviews = F.sum(
        when(routed_to(HUMAN_REVIEW), col("decision_count")).otherwise(0)
    ).over(run_window)
    return per_route.withColumns(
        {
            "run_decisions": run_decisions,
            "human_review_rate_pct": 100 * run_reviews / run_decisions,
        }
    ).filter("routing_decision IS NOT NULL")


def policy_violations(history: DataFrame, versions: list[str]) -> DataFrame:
    """Return one row per logged decision and violated rule. `versions` lists the registered model hashes."""
    row_checks = {
        "wrong_route": ~col("routing_decision").eqNullSafe(routing_decision()),
        "no_explanation": coalesce(trim("explanation"), lit("")) == "",
        "unknown_model": ~coalesce(col("model_version").isin(versions), lit(False)),
    }
    checks = {name: bool_or(condition) for name, condition in row_checks.items()}
    checks |= {"written_twice": F.max("copies") > 1, "conflicting_rows": count("*") > 1}
    violations = array_compact(array(*[when(col(name), name) for name in checks]))
    return (
        history.groupBy(*history.columns)
        .agg(count("*").alias("copies"))
        .groupBy("run_id", "decision_id")
        .agg(
            F.sum("copies").alias("stored_rows"),
            *[check.alias(name) for name, check in checks.items()],
        )
        .select(
            "run_id",
            "decision_id",
            explode(violations).alias("violation"),
            "stored_rows",
        )
    )


def decision_id_gaps(history: DataFrame) -> DataFrame:
    """Find the ranges of missing decision ids in each run."""
    logged_ids = materialize(
        history.filter("decision_id >= 1").select("run_id", "decision_id").distinct()
    )
    return (
        with_previous(logged_ids, "previous_id", "decision_id", ["run_id"])
        .selectExpr(
            "run_id",
            "zeroifnull(previous_id) + 1 AS first_missing",
            "decision_id - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
        .withColumn("missing_count", col("last_missing") - col("first_missing") + 1)
    )


def model_lineage(history: DataFrame, registry: DataFrame) -> DataFrame:
    """List every registered or logged model version with its decision and run counts."""
    time_range_aggs = [
        F.min("first_logged").alias("first_logged"),
        F.max("last_logged").alias("last_logged"),
    ]
    # Rolling up from decisions to runs to versions counts both exactly without a distinct aggregate.
    usage = (
        history.filter("model_version IS NOT NULL")
        .groupBy("model_version", "run_id", "decision_id")
        .agg(
            F.min("logged_at_utc").alias("first_logged"),
            F.max("logged_at_utc").alias("last_logged"),
        )
        .groupBy("model_version", "run_id")
        .agg(count("*").alias("decisions"), *time_range_aggs)
        .groupBy("model_version")
        .agg(
            F.sum("decisions").alias("decisions"),
            count("*").alias("runs"),
            *time_range_aggs,
        )
    )
    current_id = registry.agg(
        F.max(struct("deployed_at", "model_id"))["model_id"]
    ).scalar()
    models = registry.select(
        "model_version",
        "model_id",
        "trained_at",
        when(col("model_id") == current_id, "current")
        .otherwise("retired")
        .alias("status"),
    )
    return usage.join(models, "model_version", "full").select(
        "model_version",
        "model_id",
        "trained_at",
        coalesce("status", lit("unknown")).alias("status"),
        zeroifnull("decisions").alias("decision_count"),
        zeroifnull("runs").alias("run_count"),
        "first_logged",
        "last_logged",
    )


def format_for_export(history: DataFrame) -> DataFrame:
    """Format logged decisions for auditors: ISO-8601 timestamps, NaN as null, rows sorted within partitions."""
    formatted_columns = {
        "logged_at_utc": iso_utc("logged_at_utc"),
        "threat_score": nan_to_null(),
    }
    return history.withColumns(formatted_columns).sortWithinPartitions(
        "run_id", "decision_id"
    )
