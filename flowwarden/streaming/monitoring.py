"""Streaming jobs that update detection quality metrics as labeled alerts arrive.

These jobs accept arbitrarily late alerts, so they set no watermark and keep deduplication state for
every alert. `streaming.cutoff` is the variant that finalizes each day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from flowwarden.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    metrics,
    needs_retraining,
)
from flowwarden.operators.monitoring import (
    hourly_detections,
    judged_alerts,
    trailing_recall_triggers,
)
from flowwarden.policy import DEFAULT_POLICY, Policy
from flowwarden.sources.ledger import KeyedTable
from flowwarden.sources.tables import stream_table
from flowwarden.sources.workspace import Workspace
from flowwarden.streaming.runner import (
    CATCH_UP,
    Pace,
    foreach_batch_writer,
    deduplicate_stream,
    run_streams,
)

CELLS_SCHEMA = ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS)
DAILY_QUALITY_SCHEMA = f"""
    alert_day date, {CELLS_SCHEMA}, accuracy double, precision_malicious double,
    recall_malicious double, f1_malicious double, retrain_trigger boolean"""
HOURLY_SCHEMA = "hour bigint, malicious_alerts bigint, detected_alerts bigint"
TRIGGER_SCHEMA = "window_end timestamp_ntz, malicious_alerts bigint, detected_alerts bigint, recall_malicious double"


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update daily detection metrics and the retraining flag as labeled alerts arrive."""
    workspace = Workspace(spark, output_dir)
    daily_table = workspace.keyed_table(
        "live_daily_quality", DAILY_QUALITY_SCHEMA, "alert_day"
    )

    def upsert_daily_metrics(batch_df: DataFrame, batch_id: int) -> None:
        counts = add_stored_counts(
            daily_table,
            batch_df.groupBy("alert_day").agg(*confusion_counts()),
            batch_id,
        )
        retrain_flag = needs_retraining(policy.retrain_recall).alias("retrain_trigger")
        daily_table.upsert(counts.select("*", *metrics(), retrain_flag), batch_id)

    labeled_df = judged_alerts(
        stream_table(spark, data_dir, "alerts", pace.source_options())
    )
    new_alerts = deduplicate_stream(
        labeled_df.select("alert_id", "alert_day", "true_label", "predicted_label")
    )
    run_streams(
        workspace,
        pace,
        quality_monitor=foreach_batch_writer(new_alerts, upsert_daily_metrics),
    )
    return daily_table.read()


def stream_retrain_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit a retraining trigger at the hour when trailing 24-hour recall drops below the policy threshold.

    Triggers are derived from the stored hourly counts and are deleted if late alerts invalidate them.
    """
    workspace = Workspace(spark, output_dir)
    hourly_table = workspace.keyed_table(
        "live_hourly_detections", HOURLY_SCHEMA, "hour"
    )
    trigger_table = workspace.keyed_table(
        "live_retrain_triggers", TRIGGER_SCHEMA, "window_end"
    )

    def upsert_triggers(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table.upsert(
            add_stored_counts(hourly_table, hourly_detections(batch_df), batch_id),
            batch_id,
        )
        current = trailing_recall_triggers(
            hourly_table.read(before=batch_id + 1), policy.retrain_recall
        )
        stale = trigger_table.read(before=batch_id).join(
            current, "window_end", "left_anti"
        )
        changes = current.withColumn("removed", lit(False)).unionByName(
            stale.withColumn("removed", lit(True))
        )
        trigger_table.upsert(changes, batch_id)

    labeled_df = judged_alerts(
        stream_table(spark, data_dir, "alerts", pace.source_options())
    )
    new_attacks = deduplicate_stream(
        labeled_df.filter("true_label = 1").select(
            "alert_id", "alert_ts", "predicted_label"
        )
    )
    run_streams(
        workspace,
        pace,
        retrain_trigger=foreach_batch_writer(new_attacks, upsert_triggers),
    )
    return trigger_table.read()


def add_stored_counts(
    table: KeyedTable, batch_counts: DataFrame, batch_id: int
) -> DataFrame:
    """Return running totals for the keys in `batch_counts` by adding the counts stored before this batch.

    `batch_counts` is scanned only once, which is required when it comes from a stateful stream.
    """
    stored_counts = table.read(before=batch_id).select(
        *batch_counts.columns, lit(False).alias("_changed")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_counts.columns if name != table.key
    ]
    return (
        stored_counts.unionByName(batch_counts.withColumn("_changed", lit(True)))
        .groupBy(table.key)
        .agg(*sum_exprs, bool_or("_changed").alias("_changed"))
        .filter("_changed")
        .drop("_changed")
    )
