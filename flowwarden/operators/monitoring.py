"""Detection quality over time, and the moments when it calls for retraining."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    row_number,
)

from flowwarden.functions.metrics import (
    HEADLINE_METRICS,
    confusion_counts,
    evaluated_row_count,
    malicious_rows,
    metric,
    metrics,
    needs_retraining,
)
from flowwarden.functions.values import week_start
from flowwarden.operators.evaluation import evaluate
from flowwarden.operators.scoring import score_raw_flows
from flowwarden.policy import RETRAIN_RECALL
from flowwarden.sources.models import StoredModel

TRAILING_HOURS = 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def judged_alerts(alerts: DataFrame) -> DataFrame:
    """Filter to alerts with a timestamp, a true label and a predicted label, and add `alert_day`."""
    labeled = alerts.filter(
        "alert_ts IS NOT NULL AND true_label IS NOT NULL AND predicted_label IS NOT NULL"
    )
    return labeled.withColumn("alert_day", col("alert_ts").cast("date"))


def daily_quality(alerts: DataFrame, min_recall: float = RETRAIN_RECALL) -> DataFrame:
    """Compute the headline metrics, exact ROC-AUC and retraining flag per day."""
    return evaluate(judged_alerts(alerts), ["alert_day"]).select(
        "alert_day",
        evaluated_row_count().alias("judged_alerts"),
        malicious_rows().alias("malicious_alerts"),
        *HEADLINE_METRICS,
        "roc_auc",
        needs_retraining(min_recall).alias("retrain_trigger"),
    )


def retrain_episodes(
    alerts: DataFrame, min_recall: float = RETRAIN_RECALL
) -> DataFrame:
    """Summarize each period of consecutive days with recall below `min_recall`."""
    low_recall_days = (
        judged_alerts(alerts)
        .groupBy("alert_day")
        .agg(*confusion_counts())
        .filter(needs_retraining(min_recall))
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # The unpartitioned window processes only one row per day.
    episode_key = date_sub("alert_day", row_number().over(Window.orderBy("alert_day")))
    return (
        low_recall_days.withColumn("episode", episode_key)
        .groupBy("episode")
        .agg(
            F.min("alert_day").alias("first_day"),
            F.max("alert_day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum(malicious_rows()).alias("malicious_alerts"),
            F.sum("false_negatives").alias("missed_alerts"),
            F.min(metric("recall_malicious")).alias("lowest_recall"),
        )
        .drop("episode")
    )


def weekly_quality(
    flows: DataFrame, model: StoredModel, min_recall: float = RETRAIN_RECALL
) -> DataFrame:
    """Score raw flows and compute quality metrics and the retraining flag per week of `flow_ts`."""
    return (
        score_raw_flows(flows.filter("flow_ts IS NOT NULL"), model)
        .groupBy(week_start("flow_ts").alias("week_start"))
        .agg(*confusion_counts())
        .select(
            "week_start",
            evaluated_row_count().alias("flow_count"),
            malicious_rows().alias("malicious_flows"),
            *metrics(),
            needs_retraining(min_recall).alias("retrain_trigger"),
        )
    )


def hourly_detections(attacks: DataFrame) -> DataFrame:
    """Count total and detected malicious alerts per `hour`, expressed in hours since the Unix epoch."""
    epoch_hour = expr("unix_date(date(alert_ts)) * 24L + hour(alert_ts) AS hour")
    return attacks.groupBy(epoch_hour).agg(
        count("*").alias("malicious_alerts"),
        count_if(col("predicted_label") == 1).alias("detected_alerts"),
    )


def trailing_recall_triggers(
    hourly_counts: DataFrame,
    min_recall: float = RETRAIN_RECALL,
    window_hours: int = TRAILING_HOURS,
) -> DataFrame:
    """Return the hour boundaries at which recall over the trailing window crosses below `min_recall`."""

    def window_sum_sql(count_col: str, lag_hours: int) -> str:
        return (
            f"sum(IF(age - {lag_hours} BETWEEN 1 AND {window_hours}, {count_col}, 0))"
        )

    def recall_sql(lag_hours: int) -> str:
        return f"try_divide({window_sum_sql('detected_alerts', lag_hours)}, {window_sum_sql('malicious_alerts', lag_hours)})"

    # Each hour belongs to the windows ending 1 to `window_hours` hours later.
    # One extra offset is needed to compute the previous window's recall.
    windows = (
        hourly_counts.selectExpr(
            "*", f"explode(sequence(1, {window_hours + 1})) AS age"
        )
        .groupBy(expr(f"{_EPOCH} + (hour + age) * INTERVAL 1 HOUR AS window_end"))
        .agg(
            *[
                expr(window_sum_sql(name, 0)).alias(name)
                for name in ("malicious_alerts", "detected_alerts")
            ],
            expr(recall_sql(0)).alias("recall_malicious"),
            expr(recall_sql(1)).alias("recall_before"),
        )
    )
    was_below_threshold = coalesce(col("recall_before") < min_recall, lit(False))
    return windows.filter(
        (col("recall_malicious") < min_recall) & ~was_below_threshold
    ).drop("recall_before")
