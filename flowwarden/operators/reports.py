"""Parse stored robustness and drift reports in both the current and legacy JSON schemas.

Input rows have `report_id`, `run_id`, `kind`, `written_at` and `body`. Reports with malformed
JSON are skipped, and fields missing from a valid report are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from flowwarden.functions.values import double_sql
from flowwarden.policy import RETRAIN_RECALL

ROBUSTNESS = "robustness"
DRIFT = "drift"

CHART_METRICS = ("recall_malicious", "precision_malicious", "accuracy")
HEADLINE_POISON_FRACTION = 0.1

_PERIODS_SCHEMA = "array<struct<period: string, accuracy: double, recall_malicious: double, precision_malicious: double>>"
_DOCUMENT_SCHEMA = f"""struct<
    evasion_attack_by_intensity: array<struct<evasion_rate: double>>,
    evasion_attack: struct<evasion_rate: double>,
    poisoning_attack: array<struct<poison_fraction: double, recall_malicious: double>>,
    periods: {_PERIODS_SCHEMA}>"""
_ENVELOPE_SCHEMA = f"objects array<{_DOCUMENT_SCHEMA}>, bare_lists array<{_PERIODS_SCHEMA}>, sealed boolean, unreadable string"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse each report body into `document` and `periods`, which are meaningful only where `valid` is true."""
    # `from_json` ignores trailing text. Wrapping the body in an envelope exposes it: the text causes a
    # syntax error, adds a second array element, or closes the envelope before `sealed`.
    prefix = when(col("body").rlike(r"\A\s*\["), '{"bare_lists":[').otherwise(
        '{"objects":['
    )
    envelope = from_json(
        concat(prefix, "body", lit('],"sealed":true}')), _ENVELOPE_SCHEMA, _STRICT_JSON
    )
    # The generator blocks predicate pushdown, so filtering on `valid` doesn't parse the body twice.
    return reports.select("*", inline_outer(array(envelope))).selectExpr(
        *reports.drop("body").columns,
        "sealed AND unreadable IS NULL AND coalesce(array_size(objects), array_size(bare_lists)) = 1 AS valid",
        "get(objects, 0) AS document",
        "coalesce(get(objects, 0).periods, get(bare_lists, 0)) AS periods",
    )


def drift_periods(
    reports: DataFrame, least_recall: float = RETRAIN_RECALL
) -> DataFrame:
    """Explode drift reports into one row per period, with `period_no` and first-trigger and last-period flags."""
    low_recall_flags = transform(
        "periods", lambda period: period["recall_malicious"] < least_recall
    )
    return (
        parse_reports(reports.filter(col("kind") == DRIFT))
        .filter("valid")
        .withColumns(
            {
                "first_failing": array_position(low_recall_flags, True),
                "period_count": size("periods"),
            }
        )
        .select("*", posexplode("periods").alias("position", "entry"))
        .selectExpr(
            "report_id",
            "run_id",
            "position + 1 AS period_no",
            "entry.*",
            "position + 1 = first_failing AS is_first_trigger",
            "position + 1 = period_count AS is_last_period",
        )
    )


def chart_series(
    periods: DataFrame, keys: Sequence[str], least_recall: float = RETRAIN_RECALL
) -> DataFrame:
    """Unpivot recall, precision and accuracy into one row each, and add the retraining threshold."""
    series = periods.unpivot(list(keys), list(CHART_METRICS), "metric", "metric_value")
    return series.withColumn("retrain_threshold", lit(float(least_recall)))


def retrain_triggers(
    reports: DataFrame, least_recall: float = RETRAIN_RECALL
) -> DataFrame:
    """Return the drift periods whose recall is below the retraining threshold."""
    low_recall_periods = drift_periods(reports, least_recall).filter(
        col("recall_malicious") < least_recall
    )
    return low_recall_periods.drop("accuracy", "precision_malicious")


def summarize_latest_reports(
    reports: DataFrame,
    group_cols: Sequence[str] = (),
    least_recall: float = RETRAIN_RECALL,
) -> DataFrame:
    """Return each group's metrics from the latest valid report of each kind, and whether to retrain."""

    def get_latest_report(kind: str, **metrics: Column) -> Column:
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        is_candidate = col("valid") & (col("kind") == kind)
        return F.max(
            when(is_candidate, struct("written_at", "report_id", *metric_cols))
        ).alias(kind)

    sweep = col("document.evasion_attack_by_intensity")
    last_evasion = when(sweep.isNull(), col("document.evasion_attack")).otherwise(
        _last(sweep)
    )
    trials = F.filter(
        "document.poisoning_attack",
        lambda trial: trial["poison_fraction"] == HEADLINE_POISON_FRACTION,
    )
    last_period = _last(col("periods"))
    latest_reports = (
        parse_reports(reports)
        .groupBy(*group_cols)
        .agg(
            get_latest_report(
                ROBUSTNESS,
                evasion=last_evasion["evasion_rate"],
                recall=get(trials, 0)["recall_malicious"],
            ),
            get_latest_report(
                DRIFT,
                period=last_period["period"],
                recall=last_period["recall_malicious"],
            ),
        )
    )
    return latest_reports.selectExpr(
        *group_cols,
        "robustness.report_id AS robustness_report_id",
        "drift.report_id AS drift_report_id",
        "robustness.evasion AS evasion_rate_at_full_intensity",
        "robustness.recall AS recall_at_10pct_poisoning",
        "drift.period AS latest_period_checked",
        "drift.recall AS latest_recall",
        f"coalesce(drift.recall < {double_sql(least_recall)}, false) AS retrain_recommended",
    )


def _last(array_col: Column) -> Column:
    return try_element_at(array_col, lit(-1))
