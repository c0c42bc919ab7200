"""Column expressions for alert routing and analyst verdicts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, trim, when

from flowwarden.functions.values import nan_to_null
from flowwarden.policy import (
    AUTO_CLOSE,
    AUTO_ESCALATE,
    DEFAULT_THRESHOLDS,
    HUMAN_REVIEW,
    ROUTES,
    Thresholds,
)


def routing_decision(
    score_col: str = "threat_score", thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the route for a score. Alerts with a null or NaN score go to human review."""
    score = nan_to_null(score_col)
    return (
        when(score >= thresholds.high, AUTO_ESCALATE)
        .when(score <= thresholds.low, AUTO_CLOSE)
        .otherwise(HUMAN_REVIEW)
    )


def routed_to(route: str) -> Column:
    """Return true for rows whose `routing_decision` equals `route`."""
    return col("routing_decision") == route


def route_counts() -> list[Column]:
    """Return one row count aggregate per route, aliased to the route name."""
    return [count_if(routed_to(route)).alias(route) for route in ROUTES]


def review_sort_key() -> Column:
    """Return an ascending sort key for the review queue: highest score first, unscored alerts last."""
    return coalesce(-col("threat_score"), lit(float("inf")))


def verdict_label(verdict_col: str = "verdict") -> Column:
    """Convert an analyst's verdict to a label, ignoring case and surrounding spaces; null if unrecognized."""
    normalized = lower(trim(verdict_col))
    return when(normalized == "malicious", 1).when(normalized == "benign", 0)
