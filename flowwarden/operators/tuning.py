"""Routing threshold tuning by grid search, risk tolerance or analyst capacity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from flowwarden.functions.values import array_sql, double_sql
from flowwarden.operators.evaluation import cumulative_counts_by_score
from flowwarden.operators.ordering import with_running_totals
from flowwarden.policy import (
    AUTO_CLOSE,
    AUTO_ESCALATE,
    DECISION_CUTOFF,
    DEFAULT_THRESHOLDS,
)
from flowwarden.session import materialize

LOW_PERCENTS = tuple(range(5, 50, 5))
HIGH_PERCENTS = tuple(range(55, 100, 5))
REQUIRED_ACCURACY_PERCENT = 99
CAPACITY_PERCENT = 5


def threshold_sweep(
    alerts: DataFrame,
    low_percents: Sequence[int] = LOW_PERCENTS,
    high_percents: Sequence[int] = HIGH_PERCENTS,
) -> DataFrame:
    """Compute review load and automatic decision errors for every (low, high) threshold pair.

    Each score band depends on only one threshold, so a single aggregation counts all bands. The
    resulting row is then exploded into the grid.
    """

    def count_bands(
        comparison: str, percents: Sequence[int], wrong_label: int
    ) -> Column:
        predicates = {
            percent: f"threat_score {comparison} {double_sql(percent / 100)}"
            for percent in percents
        }
        return expr(
            array_sql(
                f"struct({percent} AS pct, count_if({predicate}) AS decided,"
                f" count_if({predicate} AND true_label = {wrong_label}) AS wrong)"
                for percent, predicate in predicates.items()
            )
        )

    band_counts = alerts.agg(
        count("*").alias("alerts"),
        count_bands("<=", low_percents, wrong_label=1).alias("lows"),
        count_bands(">=", high_percents, wrong_label=0).alias("highs"),
    )
    return (
        band_counts.withColumn("low", explode("lows"))
        .withColumn("high", explode("highs"))
        .selectExpr(
            "low.pct AS low_pct",
            "high.pct AS high_pct",
            "high.decided AS auto_escalated",
            "low.decided AS auto_closed",
            "alerts - high.decided - low.decided AS sent_to_human_review",
            "high.wrong AS false_escalations",
            "low.wrong AS missed_threats",
        )
    )


def thresholds_for_risk(
    alerts: DataFrame, accuracy_percent: int = REQUIRED_ACCURACY_PERCENT
) -> DataFrame:
    """Find the widest score band that meets `accuracy_percent` for each automatic route."""

    def find_widest_band(
        decision: str, score_filter: Column, correct_col: str, error_col: str
    ) -> Column:
        decided_count = col(correct_col) + col(error_col)
        qualifies = score_filter & (
            100 * col(correct_col) >= accuracy_percent * decided_count
        )
        band = F.max(
            when(
                qualifies,
                struct(decided_count.alias("decided"), error_col, "threat_score"),
            )
        )
        return struct(
            lit(decision).alias("routing_decision"),
            band["threat_score"].alias("threshold"),
            zeroifnull(band["decided"]).alias("decided_alerts"),
            zeroifnull(band[error_col]).alias("wrong_alerts"),
        )

    is_flagged = col("threat_score") > DECISION_CUTOFF
    bands = array(
        find_widest_band(
            AUTO_ESCALATE,
            is_flagged,
            correct_col="malicious_from",
            error_col="benign_from",
        ),
        find_widest_band(
            AUTO_CLOSE,
            ~is_flagged,
            correct_col="benign_upto",
            error_col="malicious_upto",
        ),
    )
    return (
        cumulative_counts_by_score(alerts)
        .agg(bands.alias("bands"))
        .select(inline("bands"))
    )


def threshold_for_capacity(
    alerts: DataFrame,
    capacity_percent: int = CAPACITY_PERCENT,
    high_threshold: float = DEFAULT_THRESHOLDS.high,
) -> DataFrame:
    """Find the lowest auto-close threshold that keeps review load within capacity for each arrival day."""
    is_reviewable = col("threat_score") < high_threshold
    # Escalated alerts skip review, so they are grouped under candidate 0 and only add to the alert total.
    candidate_counts = materialize(
        alerts.filter("threat_score IS NOT NULL")
        .groupBy(
            col("received_ts").cast("date").alias("received_day"),
            when(is_reviewable, col("threat_score")).otherwise(0.0).alias("candidate"),
        )
        .agg(
            count("*").alias("alerts"),
            count_if(is_reviewable).alias("reviewable"),
            count_if(is_reviewable & (col("true_label") == 1)).alias("threats"),
        )
    )
    totals = with_running_totals(
        candidate_counts,
        ["alerts", "reviewable", "threats"],
        ["candidate"],
        ["received_day"],
    )
    # Besides each observed score, consider threshold 0, which closes nothing unless an alert scores exactly 0.
    options_sql = """array(
        struct(candidate AS low_threshold, reviewable_total - reviewable_upto AS review_alerts,
               threats_upto AS missed_threats),
        struct(0D AS low_threshold, reviewable_total AS review_alerts, 0L AS missed_threats))"""
    return (
        totals.selectExpr(
            "received_day",
            "alerts_total AS alert_count",
            f"alerts_total * {capacity_percent} DIV 100 AS capacity",
            f"explode({options_sql}) AS option",
        )
        .filter("option.review_alerts <= capacity")
        .groupBy("received_day", "alert_count", "capacity")
        .agg(F.min("option").alias("best"))
        .select("received_day", "alert_count", "capacity", "best.*")
    )
