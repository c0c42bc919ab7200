"""Two-stage aggregation of mergeable sketches.

A plain aggregation would shuffle every task's sketch to a single reducer per group.
Grouping by `merge_bucket` first and then merging the buckets distributes that work.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

from flowwarden.functions.values import array_sql, double_sql

MERGE_BUCKETS = 256

# A KLL sketch of this size is exact up to this many values. Beyond that, its rank error is below
# 0.03% of the count with 99% confidence, and results vary within that bound between runs.
QUANTILE_SKETCH_SIZE = 12_000


def merge_bucket() -> Column:
    """Return a grouping key that is constant within a partition."""
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")


def quantile_sketch_sql(value: str) -> str:
    """Return a SQL aggregate that builds a KLL sketch from the non-null values of a double expression."""
    return f"kll_sketch_agg_double({value}, {QUANTILE_SKETCH_SIZE})"


def sketch_count_sql(sketch: str) -> str:
    """Return a SQL aggregate for the exact number of values across quantile sketches."""
    return f"zeroifnull(sum(kll_sketch_get_n_double({sketch})))"


def sketch_quantiles_sql(sketch: str, probabilities: Iterable[float]) -> str:
    """Return a SQL aggregate that merges sketches into an array of quantiles, or null if they are empty."""
    merged = f"kll_merge_agg_double({sketch}, {QUANTILE_SKETCH_SIZE})"
    quantiles = f"kll_sketch_get_quantile_double({merged}, {array_sql(map(double_sql, probabilities))})"
    return f"IF({sketch_count_sql(sketch)} > 0, {quantiles}, NULL)"
