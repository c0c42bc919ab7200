"""Daily monitoring metrics that are finalized at a cutoff, with late alerts written to a separate table.

A built-in watermark would also finalize days, but it silently drops late rows. Here every alert is either
counted or excluded with a reason. The cutoff clock is the latest `received_ts` that is not in the future.
It advances only once the backlog is processed, so the order of pending files doesn't matter.
The query uses no state store: each micro-batch reads back only the ids in its own day partitions.
"""

from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from flowwarden.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    metrics,
    needs_retraining,
)
from flowwarden.policy import DEFAULT_POLICY, Policy
from flowwarden.session import run_concurrently, materialize
from flowwarden.sources import files
from flowwarden.sources.tables import SCHEMAS, create_local_df, stream_table
from flowwarden.sources.workspace import Workspace
from flowwarden.streaming.monitoring import CELLS_SCHEMA
from flowwarden.streaming.runner import (
    CATCH_UP,
    Pace,
    foreach_batch_writer,
    run_streams,
)

GRACE_DAYS = 2

ON_TIME, LATE, UNDATED = OUTCOMES = ("on_time", "late", "undated")

EXCLUDED_ALERT_SCHEMA = f"{SCHEMAS['alerts']}, outcome string"
DAY_SCHEMA = f"""
    alert_day date, on_time_alerts bigint, late_alerts bigint, undated_alerts bigint, {CELLS_SCHEMA},
    last_received timestamp_ntz"""

_COUNT_COLUMNS = (*(f"{outcome}_alerts" for outcome in OUTCOMES), *CONFUSION_CELLS)
_ARRIVAL_SCHEMA = "alert_id bigint, filed_day date, batch bigint"
_CLOCK_SCHEMA = "from_batch bigint, clock timestamp_ntz, clock_before timestamp_ntz"


def stream_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_days: int = GRACE_DAYS,
    pace: Pace = CATCH_UP,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Finalize each day's metrics after a grace period (two days by default), excluding alerts that arrive later.

    Returns one row per `alert_ts` date with its cutoff time, closed status, metrics for on-time alerts
    and late alert count. Alerts with a null `alert_ts` are counted in a row with a null date. Late and
    undated alerts are stored in full in `late_alerts`. Redelivered alerts are deduplicated.
    """
    workspace = Workspace(spark, output_dir)
    state = _DailyState(workspace, grace_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.enter(batch_df.drop("file"), batch_id)
        # A busy stream may never be idle, so treat a micro-batch below the file limit as caught up.
        max_files = pace.files_per_batch
        if pace.interval and (
            not max_files or batch_df.select("file").distinct().count() < max_files
        ):
            state.close_days()

    alerts_df = stream_table(spark, data_dir, "alerts", pace.source_options())
    writer = foreach_batch_writer(
        alerts_df.withColumn("file", col("_metadata.file_path")), process_batch
    )
    run_streams(workspace, pace, state.close_days, late_cutoff=writer)
    return state.days.read().select(
        "alert_day",
        state.closes_at.alias("closes_at"),
        coalesce(
            state.clock(state.days.next_batch()) >= state.closes_at, lit(False)
        ).alias("is_closed"),
        *_COUNT_COLUMNS,
        *metrics(),
        needs_retraining(policy.retrain_recall).alias("retrain_trigger"),
    )


class _DailyState:
    """Persisted job state: daily aggregates, previously seen alert ids and cutoff clock history."""

    def __init__(self, workspace: Workspace, grace_days: int) -> None:
        self.spark = workspace.spark
        self.closes_at = date_add("alert_day", 1 + grace_days).cast("timestamp_ntz")
        self.days = workspace.keyed_table("closing_days", DAY_SCHEMA, "alert_day")
        self._set_aside = workspace.ledger("late_alerts", EXCLUDED_ALERT_SCHEMA)
        self._closings = workspace.ledger("closing_clock", _CLOCK_SCHEMA)
        self._arrivals = workspace.table_path("alert_arrivals")
        self._writing, self._closed_from = Lock(), None

    def enter(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate alerts across micro-batches, upsert the daily counts and store late or undated alerts."""
        alerts_df = batch_df.selectExpr(
            "*",
            "date(alert_ts) AS alert_day",
            "date(coalesce(alert_ts, received_ts)) AS filed_day",
        )
        with self._writing:
            is_late = greatest("received_ts", self.clock(batch_id)) >= self.closes_at
            outcome = (
                when(isnull("alert_ts"), UNDATED).when(is_late, LATE).otherwise(ON_TIME)
            )
            deduped_df = alerts_df.distinct().join(
                self._seen_before(alerts_df, batch_id),
                ["filed_day", "alert_id"],
                "left_anti",
            )
            new_alerts_df = materialize(deduped_df.withColumn("outcome", outcome))
            ids_df = new_alerts_df.select(
                "alert_id", "filed_day", lit(batch_id).alias("batch")
            ).hint("rebalance", "filed_day")
            ids_writer = ids_df.write.partitionBy("filed_day", "batch").option(
                "partitionOverwriteMode", "dynamic"
            )
            run_concurrently(
                self.spark,
                lambda: ids_writer.parquet(self._arrivals, mode="overwrite"),
                lambda: self._set_aside.append(
                    new_alerts_df.filter(col("outcome") != ON_TIME), batch_id
                ),
                lambda: self.days.upsert(
                    _merge_daily_counts(self.days.read(before=batch_id), new_alerts_df),
                    batch_id,
                ),
            )

    def close_days(self) -> None:
        """Advance the cutoff clock for all subsequent micro-batches."""
        with self._writing:
            if (batch_id := self.days.next_batch()) != self._closed_from:
                clock = F.max("last_received").alias("clock")
                prev_clock = self.clock(batch_id - 1).alias("clock_before")
                clock_df = (
                    self.days.read()
                    .agg(clock)
                    .select("*", prev_clock, expr(f"{batch_id}L AS from_batch"))
                )
                self._closings.append(clock_df)
                self._closed_from = batch_id

    def clock(self, batch_id: int) -> Column:
        """Return the cutoff clock for a micro-batch. A replay of the last batch gets its original value."""
        latest_clock_df = self._closings.read(
            since=max(0, self._closings.next_batch() - 1)
        )
        return latest_clock_df.selectExpr(
            f"IF(from_batch <= {batch_id}, clock, clock_before)"
        ).scalar()

    def _seen_before(self, alerts_df: DataFrame, batch_id: int) -> DataFrame:
        days = alerts_df.select(col("filed_day").cast("string")).distinct().collect()
        paths = [
            path
            for (day,) in days
            if files.exists(self.spark, path := f"{self._arrivals}/filed_day={day}")
        ]
        if not paths:
            return create_local_df(self.spark, [], _ARRIVAL_SCHEMA)
        seen_ids_df = (
            self.spark.read.schema(_ARRIVAL_SCHEMA)
            .option("basePath", self._arrivals)
            .parquet(*paths)
        )
        return seen_ids_df.filter(col("batch") < batch_id)


def _merge_daily_counts(existing_df: DataFrame, new_alerts_df: DataFrame) -> DataFrame:
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    delta_df = (
        new_alerts_df.withColumn(
            "true_label", when(col("outcome") == ON_TIME, col("true_label"))
        )
        .groupBy("alert_day")
        .agg(
            *[
                count_if(col("outcome") == outcome).alias(f"{outcome}_alerts")
                for outcome in OUTCOMES
            ],
            *confusion_counts(),
            F.max(when(col("received_ts") <= now, col("received_ts"))).alias(
                "last_received"
            ),
        )
    )
    matched_df = existing_df.join(
        delta_df,
        existing_df["alert_day"].eqNullSafe(delta_df["alert_day"]),
        "left_semi",
    )
    return (
        delta_df.unionByName(matched_df)
        .groupBy("alert_day")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max("last_received").alias("last_received"),
        )
    )
