"""Evaluation metrics for threat scores and predicted labels.

The functions take rows with `true_label`, `predicted_label` and `threat_score`, any of which may be
null. A row is included in every metric whose required columns are non-null.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from flowwarden.functions.decisions import route_counts, routed_to, routing_decision
from flowwarden.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    evaluated_row_count,
    malicious_rows,
    metric,
    metrics,
    safe_divide,
    sum_confusion_counts,
    total,
)
from flowwarden.functions.sketches import (
    merge_bucket,
    quantile_sketch_sql,
    sketch_count_sql,
    sketch_quantiles_sql,
)
from flowwarden.functions.values import predicted_label
from flowwarden.operators.ordering import median_from_counts, with_running_totals
from flowwarden.operators.scoring import threat_score
from flowwarden.policy import HUMAN_REVIEW
from flowwarden.session import run_concurrently, materialize
from flowwarden.sources.models import StoredModel
from flowwarden.sources.tables import create_local_df

CALIBRATION_BINS = 10

# Number of quantiles per class. For any score distribution, the error of the estimated AUC is
# bounded by 1/AUC_POINTS plus twice the sketches' rank error: about 0.003.
AUC_POINTS = 400

_LABELED_AND_SCORED = "true_label IS NOT NULL AND threat_score IS NOT NULL"


def evaluate(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute confusion counts, headline metrics, `scored_rows` and the exact `roc_auc` per group.

    `extra_counts` maps output column names to additional conditions to count. The input is scanned once.
    """
    extra_counts = extra_counts or {}
    score_counts = scored.groupBy(*group_cols, "threat_score").agg(
        *confusion_counts(),
        *_class_counts(),
        *[count_if(cond).alias(name) for name, cond in extra_counts.items()],
    )
    benign_ranked_below = col("benign_upto") - col("benign") / 2
    pair_count = F.sum("malicious").cast("double") * F.sum("benign")
    return (
        with_running_totals(
            materialize(score_counts), ["benign"], ["threat_score"], group_cols
        )
        .groupBy(*group_cols)
        .agg(
            *sum_confusion_counts(),
            *[total(name).alias(name) for name in extra_counts],
            (total("malicious") + total("benign")).alias("scored_rows"),
            try_divide(F.sum(col("malicious") * benign_ranked_below), pair_count).alias(
                "roc_auc"
            ),
        )
        .select("*", *metrics())
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of confusion counts into four rows, one per matrix cell."""
    rows = [
        struct(
            lit(label).alias("true_label"),
            lit(prediction).alias("predicted_label"),
            col(cell).alias("n"),
        )
        for cell, (label, prediction) in sorted(
            CONFUSION_CELLS.items(), key=lambda item: item[1]
        )
    ]
    return counts.select(inline(array(*rows))).withColumnRenamed("n", "alert_count")


def class_report(counts: DataFrame) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages from one row of confusion counts."""
    metric_names = ("precision", "recall", "f1")
    benign, malicious = (
        [metric(f"{kind}_{name}") for kind in metric_names]
        for name in ("benign", "malicious")
    )
    n_total = evaluated_row_count()
    n_malicious = malicious_rows()
    n_benign = n_total - n_malicious
    metric_pairs = list(zip(benign, malicious, strict=True))
    report = {
        "benign": (benign, n_benign),
        "malicious": (malicious, n_malicious),
        "accuracy": ([lit(None), lit(None), metric("accuracy")], n_total),
        "macro avg": ([(b + m) / 2 for b, m in metric_pairs], n_total),
        "weighted avg": (
            [
                safe_divide(b * n_benign + m * n_malicious, n_total)
                for b, m in metric_pairs
            ],
            n_total,
        ),
    }
    rows = [
        struct(
            lit(name).alias("report_row"),
            *[
                value.alias(f"{kind}_score")
                for kind, value in zip(metric_names, values, strict=True)
            ],
            support.alias("support"),
        )
        for name, (values, support) in report.items()
    ]
    return counts.select(inline(array(*rows)))


def cumulative_counts_by_score(scored: DataFrame) -> DataFrame:
    """Count the labeled rows of each class at, at or below, and at or above each distinct score."""
    score_counts = (
        scored.filter(_LABELED_AND_SCORED).groupBy("threat_score").agg(*_class_counts())
    )
    classes = ["malicious", "benign"]
    return with_running_totals(
        materialize(score_counts), classes, ["threat_score"]
    ).withColumns(
        {
            f"{name}_from": expr(f"{name}_total - {name}_upto + {name}")
            for name in classes
        }
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return cumulative_counts_by_score(scored).selectExpr(
        "threat_score AS cutoff",
        "malicious_from AS true_positives",
        "benign_from AS false_positives",
        "try_divide(malicious_from, malicious_total) AS true_positive_rate",
        "try_divide(benign_from, benign_total) AS false_positive_rate",
        "malicious_from / (malicious_from + benign_from) AS precision_malicious",
    )


def approx_roc_auc(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute class counts and approximate ROC-AUC per group from quantile sketches, without ranking rows."""
    classes = {"malicious": 1, "benign": 0}
    midpoints = [(point + 0.5) / AUC_POINTS for point in range(AUC_POINTS)]
    sketches = [
        expr(
            quantile_sketch_sql(f"IF(true_label = {label}, threat_score, NULL)")
        ).alias(name)
        for name, label in classes.items()
    ]
    rank_sql = "aggregate(benign_scores, 0D, (wins, benign) -> wins + (1 + signum(attack - benign)) / 2)"
    return (
        scored.filter(_LABELED_AND_SCORED)
        .groupBy(group_col, merge_bucket())
        .agg(*sketches)
        .groupBy(group_col)
        .agg(
            *[expr(sketch_count_sql(name)).alias(f"{name}_alerts") for name in classes],
            *[
                expr(sketch_quantiles_sql(name, midpoints)).alias(f"{name}_scores")
                for name in classes
            ],
        )
        .selectExpr(
            group_col,
            "malicious_alerts",
            "benign_alerts",
            f"aggregate(malicious_scores, 0D, (won, attack) -> won + {rank_sql}) / {AUC_POINTS**2} AS roc_auc",
        )
    )


def calibration(scored: DataFrame, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Compute the mean score, observed malicious rate and Brier score per score bin."""
    score = col("threat_score")
    label = col("true_label")
    return (
        scored.filter(_LABELED_AND_SCORED)
        .groupBy(
            least(floor(score * bins), lit(bins - 1)).cast("int").alias("score_bin")
        )
        .agg(
            count("*").alias("alert_count"),
            avg(score).alias("mean_score"),
            avg(label).alias("malicious_share"),
            avg((score - label) * (score - label)).alias("brier_score"),
        )
    )


def quality_by(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute confusion counts, recall, precision and the exact median score per group."""
    score_counts = materialize(
        scored.groupBy(group_col, "threat_score").agg(
            count("*").alias("flows"), *confusion_counts()
        )
    )
    return (
        with_running_totals(score_counts, ["flows"], ["threat_score"], [group_col])
        .groupBy(group_col)
        .agg(
            *sum_confusion_counts(),
            median_from_counts("threat_score", "flows").alias("median_score"),
        )
        .select(
            group_col,
            evaluated_row_count().alias("flow_count"),
            *CONFUSION_CELLS,
            *metrics("recall_malicious", "precision_malicious"),
            "median_score",
        )
    )


def detection_by(routed: DataFrame, group_col: str) -> DataFrame:
    """Summarize flagged flows, routing decisions and the mean score per group."""
    return routed.groupBy(group_col).agg(
        count("*").alias("flow_count"),
        F.sum("predicted_label").alias("flagged"),
        avg("predicted_label").alias("flagged_share"),
        *route_counts(),
        avg("threat_score").alias("mean_score"),
    )


def compare_models(samples: DataFrame, models: Sequence[StoredModel]) -> DataFrame:
    """Evaluate each model on the same samples and count the rows it routes differently from the first model."""
    spark = samples.sparkSession
    scores = run_concurrently(
        spark, *[partial(threat_score, model) for model in models]
    )
    scored = samples.select(
        col("label").alias("true_label"), array(*scores).alias("scores")
    )
    predictions = scored.select(
        "true_label",
        col("scores")[0].alias("first_score"),
        posexplode("scores").alias("position", "threat_score"),
    ).withColumns(
        {"predicted_label": predicted_label(), "routing_decision": routing_decision()}
    )
    route_conditions = {
        "review_rows": routed_to(HUMAN_REVIEW),
        "rerouted_rows": col("routing_decision") != routing_decision("first_score"),
    }
    model_lookup = create_local_df(
        spark,
        [
            (position, model.model_id, model.version)
            for position, model in enumerate(models)
        ],
        "position int, model_id bigint, model_version string",
    )
    return model_lookup.join(
        evaluate(predictions, ["position"], route_conditions), "position", "left"
    ).select(
        "model_id",
        "model_version",
        *metrics(),
        "roc_auc",
        *[zeroifnull(name).alias(name) for name in route_conditions],
    )


def _class_counts() -> list[Column]:
    return [
        expr(f"count_if(true_label = {label} AND threat_score IS NOT NULL) AS {name}")
        for label, name in ((1, "malicious"), (0, "benign"))
    ]
