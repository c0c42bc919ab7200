"""Analyst review of routed alerts: outcomes, backlog and missing approvals.

Verdicts are aggregated to one row per alert before being joined to alerts, so every join is one-to-one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from flowwarden.functions.decisions import routed_to, verdict_label
from flowwarden.operators.ordering import median_from_counts, with_running_totals
from flowwarden.policy import AUTO_CLOSE, AUTO_ESCALATE, HUMAN_REVIEW
from flowwarden.session import materialize

OUTCOME_SCHEMA = """
    alert_id bigint, routing_decision string, verdict_id bigint, status string, final_label int,
    overturned boolean, decided_ts timestamp_ntz"""


def usable_verdicts(verdicts: DataFrame) -> DataFrame:
    """Filter to malicious or benign verdicts and add their binary `verdict_label`."""
    return verdicts.withColumn("verdict_label", verdict_label()).filter(
        "verdict_label IS NOT NULL"
    )


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest usable verdict per `alert_id` as a `latest` struct of timestamp, ID and label."""
    latest = F.max(struct("decided_ts", "verdict_id", "verdict_label"))
    return usable_verdicts(verdicts).groupBy("alert_id").agg(latest.alias("latest"))


def changed_outcomes(
    outcomes: DataFrame, routed: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the rows to upsert into `outcomes`: new alerts and alerts with a newer verdict."""
    existing = outcomes.select(
        "alert_id",
        col("routing_decision").alias("held_route"),
        struct("decided_ts", "verdict_id").alias("held"),
    )
    has_newer_verdict = struct("latest.decided_ts", "latest.verdict_id") > col("held")
    automatic_label = when(routed_to(AUTO_ESCALATE), 1).when(routed_to(AUTO_CLOSE), 0)
    reviewed_label = col("latest.verdict_label")
    status = when(reviewed_label.isNotNull(), "reviewed").when(
        automatic_label.isNotNull(), "automatic"
    )
    return (
        routed.join(existing, "alert_id", "full")
        .join(latest_verdicts(verdicts), "alert_id", "left")
        .filter(isnull("held_route") | has_newer_verdict)
        .withColumn("routing_decision", coalesce("held_route", "routing_decision"))
        .select(
            "alert_id",
            "routing_decision",
            "latest.verdict_id",
            status.otherwise("pending").alias("status"),
            coalesce(reviewed_label, automatic_label).alias("final_label"),
            coalesce(reviewed_label != automatic_label, lit(False)).alias("overturned"),
            "latest.decided_ts",
        )
    )


def analyst_agreement(routed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute per-route review counts, analyst-model agreement and the accuracy of both on the same alerts."""
    analyst_label = col("latest.verdict_label")
    model_label = col("predicted_label")
    true_label = col("true_label")
    is_comparable = analyst_label.isNotNull() & model_label.isNotNull()

    def compute_match_rate(is_match: Column) -> Column:
        return avg(when(is_comparable, is_match.cast("int")))

    return (
        routed.join(latest_verdicts(verdicts), "alert_id", "left")
        .groupBy("routing_decision")
        .agg(
            count("*").alias("alert_count"),
            count(analyst_label).alias("reviewed_alerts"),
            compute_match_rate(analyst_label == model_label).alias("agreement"),
            compute_match_rate(analyst_label == true_label).alias("analyst_accuracy"),
            compute_match_rate(model_label == true_label).alias("model_accuracy"),
        )
    )


def review_backlog(routed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count reviews opened, closed and still open per day, with the exact median wait of those closed."""
    first_verdicts = (
        usable_verdicts(verdicts)
        .groupBy("alert_id")
        .agg(F.min("decided_ts").alias("decided_ts"))
    )
    # Open events have a null wait; they sort first within a day and do not affect the ranks of close events.
    events_sql = """array(
        struct(date(received_ts) AS review_day, double(NULL) AS wait),
        struct(date(closed_ts) AS review_day, double(CAST(closed_ts - received_ts AS DECIMAL(20, 6))) AS wait))"""
    counts_by_wait = (
        routed.filter(routed_to(HUMAN_REVIEW))
        .join(first_verdicts, "alert_id", "left")
        .withColumn(
            "closed_ts",
            when(isnotnull("decided_ts"), greatest("decided_ts", "received_ts")),
        )
        .select(inline(expr(events_sql)))
        .filter("review_day IS NOT NULL")
        .groupBy("review_day", "wait")
        .agg(count_if(isnull("wait")).alias("opened"), count("wait").alias("closed"))
    )
    daily = (
        with_running_totals(
            materialize(counts_by_wait), ["closed"], ["wait"], ["review_day"]
        )
        .groupBy("review_day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            median_from_counts("wait", "closed").alias("median_wait_seconds"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    open_count = F.sum(col("opened") - col("closed")).over(Window.orderBy("review_day"))
    return daily.select(
        "review_day",
        "opened",
        "closed",
        open_count.alias("open_at_end"),
        "median_wait_seconds",
    )


def unapproved_escalations(routed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return automatic escalations that no analyst has confirmed, with their review status."""
    reviews = (
        verdicts.select(
            "alert_id", "verdict_id", verdict_label().alias("verdict_label")
        )
        .distinct()
        .groupBy("alert_id")
        .agg(count("*").alias("verdict_count"), F.max("verdict_label").alias("gravest"))
    )
    status = when(col("gravest") == 0, "rejected").when(
        col("verdict_count") > 0, "undecided"
    )
    return (
        routed.filter(routed_to(AUTO_ESCALATE))
        .join(reviews, "alert_id", "left")
        .filter(~col("gravest").eqNullSafe(1))
        .select(
            "alert_id",
            "threat_score",
            "received_ts",
            zeroifnull("verdict_count").alias("verdict_count"),
            status.otherwise("unreviewed").alias("status"),
        )
    )
