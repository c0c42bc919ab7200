"""Route alerts by confidence band and build the review queue and top-alert lists for analysts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from flowwarden.functions.decisions import routed_to, routing_decision, review_sort_key
from flowwarden.functions.values import class_name, nan_to_null
from flowwarden.operators.ordering import with_row_numbers
from flowwarden.policy import (
    AUTO_CLOSE,
    AUTO_ESCALATE,
    DEFAULT_THRESHOLDS,
    HUMAN_REVIEW,
    Thresholds,
)
from flowwarden.session import materialize

TOP_ALERTS = 3


def deduplicate_alerts(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per alert with `alert_id` and the given columns, converting NaN scores to null.

    Redeliveries are exact duplicates, so a DISTINCT over just the required columns removes them.
    Partial aggregation runs before the shuffle, however many duplicates an alert has.
    """
    selected_cols = [
        nan_to_null().alias(name) if name == "threat_score" else name
        for name in columns
    ]
    return deliveries.select("alert_id", *selected_cols).distinct()


def route(alerts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add `routing_decision`."""
    return alerts.withColumn(
        "routing_decision", routing_decision(thresholds=thresholds)
    )


def routing_summary(
    alerts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with alert counts per route and the accuracy of the automatic routes on labeled alerts."""

    def accuracy(decision: str, label: int) -> Column:
        return avg(when(routed_to(decision), (col("true_label") == label).cast("int")))

    review_count = count_if(routed_to(HUMAN_REVIEW))
    return route(alerts, thresholds).agg(
        count("*").alias("total_alerts"),
        count_if(routed_to(AUTO_ESCALATE)).alias("auto_escalated"),
        count_if(routed_to(AUTO_CLOSE)).alias("auto_closed"),
        review_count.alias("sent_to_human_review"),
        try_divide(100 * review_count, count("*")).alias("pct_requiring_human_review"),
        lit(float(thresholds.high)).alias("high_threshold"),
        lit(float(thresholds.low)).alias("low_threshold"),
        accuracy(AUTO_ESCALATE, 1).alias("auto_escalate_accuracy"),
        accuracy(AUTO_CLOSE, 0).alias("auto_close_accuracy"),
    )


def review_queue(routed_alerts: DataFrame) -> DataFrame:
    """Return all alerts awaiting review, with their `queue_position`."""
    pending = routed_alerts.filter(routed_to(HUMAN_REVIEW)).select(
        "alert_id", "threat_score", "explanation"
    )
    with_sort_key = materialize(pending.withColumn("_order", review_sort_key()))
    return with_row_numbers(
        with_sort_key, "queue_position", ["_order", "alert_id"]
    ).drop("_order")


def top_alerts_by_urgency(
    alerts: DataFrame, top_n: int = TOP_ALERTS, key: str = "alert_id"
) -> DataFrame:
    """Return the `top_n` most urgent alerts. Each task emits only its local top N."""
    alert_struct = struct(
        key, "threat_score", class_name("true_label").alias("true_class"), "explanation"
    )
    top_ranked = alerts.orderBy(review_sort_key(), key).limit(top_n)
    collected = top_ranked.agg(
        sort_array(
            collect_list(struct(review_sort_key(), key, alert_struct.alias("alert")))
        ).alias("top")
    )
    return collected.select(posexplode("top.alert")).selectExpr(
        "pos + 1 AS alert_rank", "col.*"
    )


def top_alerts(deliveries: DataFrame, top_n: int = TOP_ALERTS) -> DataFrame:
    """Return the highest-scoring alerts overall (list 'all') and among those awaiting review (list 'review').

    Both lists are ranked in one pass over IDs and scores, with each task emitting only its local
    top N. A second pass fetches explanations for just those alerts.
    """
    scores = route(deduplicate_alerts(deliveries, "threat_score")).filter(
        "threat_score IS NOT NULL"
    )
    list_names = when(routed_to(HUMAN_REVIEW), lit(["all", "review"])).otherwise(
        lit(["all"])
    )
    rank = row_number().over(
        Window.partitionBy("list_name").orderBy(review_sort_key(), "alert_id")
    )
    ranked = scores.withColumn("list_name", explode(list_names)).select(
        "list_name", rank.alias("alert_rank"), "alert_id"
    )
    top_deliveries = deliveries.join(
        broadcast(ranked.filter(col("alert_rank") <= top_n)), "alert_id"
    )
    true_class = class_name("true_label").alias("true_class")
    return top_deliveries.select(
        *ranked.columns, "threat_score", true_class, "explanation"
    ).distinct()


def top_alerts_per_port(alerts: DataFrame, top_n: int = TOP_ALERTS) -> DataFrame:
    """Return each port's highest-scoring alerts with their `alert_rank` and the port's `port_alerts` count.

    Spark applies the `row_number` limit in every task before the shuffle (a partial
    WindowGroupLimit), so even a heavily skewed port shuffles at most `top_n` rows per task.
    """
    scored = alerts.filter("destination_port IS NOT NULL AND threat_score IS NOT NULL")
    rank = row_number().over(
        Window.partitionBy("destination_port").orderBy(review_sort_key(), "alert_id")
    )
    top_ranked = scored.withColumn("alert_rank", rank).filter(
        col("alert_rank") <= top_n
    )
    port_counts = scored.groupBy("destination_port").agg(
        count("*").alias("port_alerts")
    )
    return top_ranked.join(port_counts, "destination_port").select(
        "destination_port",
        "alert_rank",
        "alert_id",
        "threat_score",
        "explanation",
        "port_alerts",
    )
