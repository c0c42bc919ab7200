"""Expressions for feature values, labels, scores and calendar periods.

Expressions that are repeated for all 19 features are built as SQL text (`*_sql`): one parsed
string costs the planner far less than hundreds of `Column` calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    nanvl,
    rpad,
    split_part,
    substring_index,
    translate,
    trunc,
    when,
    xxhash64,
)

from flowwarden.features import BENIGN_LABEL, FEATURES
from flowwarden.policy import DECISION_CUTOFF


def double_sql(value: float | None) -> str:
    """Format a finite double or None as an exact SQL literal."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def array_sql(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def finite_sql(column: str) -> str:
    """Return SQL that casts a column to double, with NaN and infinities as null. Spark orders NaN above infinity."""
    return f"IF(abs(double({column})) < double('inf'), double({column}), NULL)"


def feature_names(features: Iterable[str] = FEATURES) -> Column:
    """Return the feature column names as an array, in feature order."""
    return expr(array_sql(f"'{name}'" for name in features))


def feature_name(
    index_col: str = "feature_no", features: Iterable[str] = FEATURES
) -> Column:
    """Look up a feature name by its zero-based index."""
    return feature_names(features)[col(index_col)].alias("feature")


def binary_label(raw_label_col: str = "raw_label") -> Column:
    """Return 0 for an exact match with the benign label and 1 for anything else, including null."""
    return (~col(raw_label_col).eqNullSafe(BENIGN_LABEL)).cast("int")


def predicted_label(score_col: str = "threat_score") -> Column:
    """Return 1 if the score is above the decision cutoff, else 0."""
    return (col(score_col) > DECISION_CUTOFF).cast("int")


def class_name(label_col: str) -> Column:
    """Map 1 to 'malicious', 0 to 'benign' and any other label to null."""
    return when(col(label_col) == 1, "malicious").when(col(label_col) == 0, "benign")


def nan_to_null(score_col: str = "threat_score") -> Column:
    """Replace NaN with null so that comparisons never treat NaN as a high score."""
    return nanvl(col(score_col), lit(None).cast("double"))


def week_start(timestamp_col: str) -> Column:
    """Truncate a timezone-naive timestamp to the Monday of its week, regardless of the session time zone."""
    return trunc(col(timestamp_col).cast("date"), "week")


def iso_utc(timestamp_col: str) -> Column:
    """Format a timezone-naive UTC timestamp as ISO-8601 with microseconds, regardless of the session time zone."""
    text = col(timestamp_col).cast("string")
    seconds = substring_index(text, ".", 1)
    fraction = split_part(text, lit("."), lit(2))
    return concat(
        translate(seconds, " ", "T"), lit("."), rpad(fraction, 6, "0"), lit("+00:00")
    )


def seeded_hash(namespace: str, seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform 64-bit hash of the row's key that is stable across retries and file layouts.

    Hashes in different namespaces are independent of each other.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def is_sampled(row_hash: Column, fraction: float) -> Column:
    """Return true if `row_hash` falls in the lowest `fraction` of the signed 64-bit range."""
    return row_hash <= min(int(fraction * 2**64) - 2**63, 2**63 - 1)
