"""Model history: each model's service period, with its drift reports and logged decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from flowwarden.functions.metrics import total
from flowwarden.operators.reports import DRIFT, parse_reports
from flowwarden.sources.models import StoredModel
from flowwarden.sources.tables import create_local_df

_SERVICE_PERIOD_SCHEMA = """
    model_id bigint, model_version string, trained_at timestamp_ntz, deployed_at timestamp_ntz,
    retired_at timestamp_ntz"""


def match_reports_to_models(
    reports: DataFrame, models: Sequence[StoredModel], min_recall: float
) -> DataFrame:
    """Match valid drift reports to the `model_version` deployed at the time, if any, and flag low-recall `periods`.

    `models` must be sorted latest first. The model is looked up during the scan to avoid shuffling the reports.
    """

    def with_retrain_trigger(period: Column) -> Column:
        return period.withField(
            "retrain_trigger",
            coalesce(period["recall_malicious"] < min_recall, lit(False)),
        )

    deployment_times = lit([model.deployed_at.isoformat() for model in models]).cast(
        "array<timestamp_ntz>"
    )
    model_index = size(
        F.filter(deployment_times, lambda deployed_at: deployed_at > col("written_at"))
    )
    return (
        parse_reports(reports.filter(col("kind") == DRIFT))
        .filter("valid")
        .select(
            "report_id",
            "run_id",
            "written_at",
            get(lit([model.version for model in models]), model_index).alias(
                "model_version"
            ),
            transform("periods", with_retrain_trigger).alias("periods"),
        )
    )


def drift_history(reports: DataFrame) -> DataFrame:
    """Explode the output of `match_reports_to_models` into one row per report period."""
    periods = reports.select("*", posexplode("periods").alias("position", "entry"))
    return periods.selectExpr(
        *reports.drop("periods").columns, "position + 1 AS period_no", "entry.*"
    )


def summarize_model_history(
    models: Sequence[StoredModel], reports: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize each model's service period, retraining triggers and logged decisions.

    `reports` is the output of `match_reports_to_models`.
    """
    retirements = zip(models, [None, *(model.deployed_at for model in models)])
    service_periods = [
        (m.model_id, m.version, m.trained_at, m.deployed_at, end)
        for m, end in retirements
    ]

    trigger_count = array_size(
        F.filter("periods", lambda period: period["retrain_trigger"])
    )
    triggered_at = when(trigger_count > 0, col("written_at"))
    triggers = reports.groupBy("model_version").agg(
        count("*").alias("drift_reports"),
        total(trigger_count).alias("trigger_count"),
        F.min(triggered_at).alias("first_trigger_at"),
        F.max(triggered_at).alias("last_trigger_at"),
    )
    # Broadcast `triggers`, which has one row per model. Decisions are deduplicated by key before the version join.
    decisions = (
        history.filter(col("model_version").isin([model.version for model in models]))
        .groupBy("model_version", "run_id", "decision_id")
        .agg(F.max("logged_at_utc").alias("last_logged"))
        .join(broadcast(triggers), "model_version", "left")
        .groupBy("model_version")
        .agg(
            count("*").alias("decision_count"),
            count_if(col("last_logged") > col("first_trigger_at")).alias(
                "decisions_after_trigger"
            ),
        )
    )
    return (
        create_local_df(history.sparkSession, service_periods, _SERVICE_PERIOD_SCHEMA)
        .join(triggers, "model_version", "left")
        .join(decisions, "model_version", "left")
        .fillna(0)
    )
