"""Streaming job that maintains the review queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flowwarden.functions.decisions import routed_to
from flowwarden.functions.values import nan_to_null
from flowwarden.operators.routing import route
from flowwarden.operators.verdicts import usable_verdicts
from flowwarden.policy import DEFAULT_THRESHOLDS, HUMAN_REVIEW, Thresholds
from flowwarden.sources.tables import stream_table
from flowwarden.sources.workspace import Workspace
from flowwarden.streaming.runner import (
    CATCH_UP,
    Pace,
    foreach_batch_writer,
    run_streams,
)

QUEUE_SCHEMA = "alert_id bigint, threat_score double, received_ts timestamp_ntz, explanation string"


def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the open review queue: add alerts routed to human review and remove those with a verdict.

    Both streams feed one aggregation keyed by alert ID, whose state never expires. A verdict can
    therefore arrive before its alert, and a redelivered alert is not reopened.
    """
    workspace = Workspace(spark, output_dir)
    queue_table = workspace.keyed_table("live_review_queue", QUEUE_SCHEMA, "alert_id")

    alerts = route(
        stream_table(spark, data_dir, "alerts", pace.source_options()), thresholds
    )
    inserts = alerts.filter(routed_to(HUMAN_REVIEW)).select(
        "alert_id",
        nan_to_null().alias("threat_score"),
        "received_ts",
        "explanation",
        lit(False).alias("removed"),
    )
    verdicts = usable_verdicts(
        stream_table(spark, data_dir, "analyst_verdicts", pace.source_options())
    )
    tombstones = verdicts.select("alert_id", lit(True).alias("removed"))
    changes = (
        inserts.unionByName(tombstones, allowMissingColumns=True)
        .groupBy("alert_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in queue_table.columns
                if name != queue_table.key
            ]
        )
    )
    run_streams(
        workspace, pace, review_queue=foreach_batch_writer(changes, queue_table.upsert)
    )
    return queue_table.read()
