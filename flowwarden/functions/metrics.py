"""Confusion matrix aggregates and the classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from flowwarden.policy import RETRAIN_RECALL

# The (true_label, predicted_label) pair for each confusion matrix cell.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}

_TOTAL_SQL = " + ".join(CONFUSION_CELLS)
_MALICIOUS_SQL = "true_positives + false_negatives"

# Numerator and denominator of each metric.
_METRICS = {
    "accuracy": ("true_positives + true_negatives", _TOTAL_SQL),
    "precision_malicious": ("true_positives", "true_positives + false_positives"),
    "recall_malicious": ("true_positives", _MALICIOUS_SQL),
    "f1_malicious": (
        "2 * true_positives",
        "2 * true_positives + false_positives + false_negatives",
    ),
    "precision_benign": ("true_negatives", "true_negatives + false_negatives"),
    "recall_benign": ("true_negatives", "true_negatives + false_positives"),
    "f1_benign": (
        "2 * true_negatives",
        "2 * true_negatives + false_positives + false_negatives",
    ),
    "false_positive_rate": ("false_positives", "true_negatives + false_positives"),
}

HEADLINE_METRICS = (
    "accuracy",
    "precision_malicious",
    "recall_malicious",
    "f1_malicious",
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(count_col: str | Column) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count_col), lit(0))


def confusion_counts() -> list[Column]:
    """Return aggregates that compute the confusion matrix from `true_label` and `predicted_label`."""
    return [
        expr(
            f"count_if(true_label = {actual} AND predicted_label = {predicted})"
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def sum_confusion_counts() -> list[Column]:
    """Return aggregates that sum precomputed confusion matrix counts."""
    return [total(cell).alias(cell) for cell in CONFUSION_CELLS]


def evaluated_row_count() -> Column:
    """Return the total row count of the confusion matrix."""
    return expr(_TOTAL_SQL)


def malicious_rows() -> Column:
    """Return the number of rows in the confusion matrix whose true label is malicious."""
    return expr(_MALICIOUS_SQL)


def metric(name: str) -> Column:
    """Compute the named metric from the confusion matrix columns."""
    numerator, denominator = _METRICS[name]
    return safe_divide(expr(numerator), expr(denominator))


def metrics(*names: str) -> list[Column]:
    """Return the given metrics, each aliased to its name. Defaults to `HEADLINE_METRICS`."""
    return [metric(name).alias(name) for name in names or HEADLINE_METRICS]


def needs_retraining(min_recall: float = RETRAIN_RECALL) -> Column:
    """Return true if there are malicious rows and their recall is below `min_recall`."""
    return (malicious_rows() > 0) & (metric("recall_malicious") < min_recall)
