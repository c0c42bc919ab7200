"""Exact order statistics for a few very large groups, without sorting or shuffling their values.

Spark's exact `median` and `percentile` collect all distinct values of a group in one task. Here,
each pass builds a bounded-size histogram with map-side aggregation and selects the buckets that
contain a target rank. The next pass subdivides them, until each holds a single distinct value.
Only the selected buckets, at most one per target rank, are collected to the driver. A large input
is scanned twice; any further passes read only the remaining candidates.
"""

import math
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest

from flowwarden.features import FEATURES
from flowwarden.functions.values import array_sql, finite_sql
from flowwarden.session import materialize
from flowwarden.sources.tables import create_local_df

# The value range is unknown on the first pass, so each of a double's 2,100 powers of two gets this many buckets.
BUCKETS_PER_OCTAVE = 32

# Number of sub-buckets per selected bucket in later passes.
BUCKETS = 8_192

# With at least this many candidates, materializing them is cheaper than rescanning the input.
STORED_CANDIDATES = 500_000


class RankedValues(NamedTuple):
    """A group's value count, its target ranks, and the value at each rank (None if out of range)."""

    size: int
    ranks: list[int]
    values: list


def order_statistics(
    values: DataFrame, ranks_sql: str, *, only_with_nulls: bool = False
) -> dict[int, RankedValues]:
    """Return the non-null `value`s at the target ranks (1-based, ascending) for each integer `group`.

    `ranks_sql` computes the array of target ranks from `group` and `group_size`. With `only_with_nulls`,
    groups that have no nulls are dropped after the first pass.
    """
    values = values.select("group", "value")
    initial_ranges = values.selectExpr("*", "0L AS group_size", "0L AS below")
    target_buckets = _buckets_with_ranks(
        initial_ranges, _magnitude_bucket_sql(), ranks_sql
    )
    if only_with_nulls:
        target_buckets = target_buckets.filter("has_nulls")

    resolved: list[Row] = []
    while True:
        buckets = target_buckets.collect()
        resolved += [bucket for bucket in buckets if bucket.low == bucket.high]
        unresolved = [bucket for bucket in buckets if bucket.low < bucket.high]
        if not unresolved:
            return _collect_by_group(resolved)
        bounds = broadcast(
            create_local_df(values.sparkSession, unresolved, target_buckets.schema)
        )
        if (
            sum(bucket.size for bucket in unresolved if bucket.size > BUCKETS)
            >= STORED_CANDIDATES
        ):
            values = materialize(
                _filter_to_bounds(values, bounds).select("group", "value")
            )
        target_buckets = _buckets_with_ranks(
            _filter_to_bounds(values, bounds), _finer_bucket_sql(), ranks_sql
        )


def unpivot_features(
    rows: DataFrame, *kept: str, features: Collection[str] = FEATURES
) -> DataFrame:
    """Unpivot features into `group` (the feature index) and `value` (null unless finite)."""
    return rows.selectExpr(
        *kept, f"posexplode({array_sql(map(finite_sql, features))}) AS (group, value)"
    )


def feature_medians(
    rows: DataFrame,
    features: Collection[str] = FEATURES,
    *,
    only_with_gaps: bool = False,
) -> list[float | None]:
    """Return the exact median of each feature's finite values (None if it has none), in feature order.

    With `only_with_gaps`, features with no missing values are skipped after the first pass and also get None.
    """
    ranks_sql = "array((group_size + 1) DIV 2, group_size DIV 2 + 1)"
    group_stats = order_statistics(
        unpivot_features(rows, features=features),
        ranks_sql,
        only_with_nulls=only_with_gaps,
    )
    medians = {
        group: stats.values[0] / 2 + stats.values[1] / 2
        for group, stats in group_stats.items()
    }
    return [medians.get(index) for index in range(len(features))]


def _buckets_with_ranks(
    values: DataFrame, bucket_sql: str, ranks_sql: str
) -> DataFrame:
    """Split value ranges into buckets and return those that contain a target rank.

    Ranges and buckets are identified by `group` and `below`, the number of smaller values in the group.
    On the first pass each range is a whole group, which yields `group_size`. Nulls form a bucket of size 0.
    """
    # This window runs over aggregated data, with one row per bucket.
    range_window = Window.partitionBy("group", "below")
    return (
        values.groupBy("group", "group_size", "below", expr(bucket_sql))
        .agg(
            count("value").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            "group",
            greatest("group_size", F.sum("size").over(range_window)).alias(
                "group_size"
            ),
            (
                col("below")
                + F.sum("size").over(range_window.orderBy("low"))
                - col("size")
            ).alias("below"),
            "size",
            "low",
            "high",
            (F.min("size").over(range_window) == 0).alias("has_nulls"),
        )
        .withColumn("ranks", expr(ranks_sql))
        .filter("exists(ranks, rank -> rank > below AND rank <= below + size)")
    )


def _filter_to_bounds(values: DataFrame, bounds: DataFrame) -> DataFrame:
    return values.join(bounds, "group").filter("value BETWEEN low AND high")


def _magnitude_bucket_sql() -> str:
    """Return SQL for a signed log-scale bucket index. The smallest positive double is about exp(-745)."""
    log_index_sql = (
        f"floor((ln(abs(double(value))) + 750) * {BUCKETS_PER_OCTAVE / math.log(2)}D)"
    )
    return f"bigint(signum(value)) * zeroifnull({log_index_sql})"


def _finer_bucket_sql() -> str:
    """Return SQL for equal-width buckets, or one per value if the range has few values or is too narrow to split."""
    width_sql = "(double(high) - double(low))"
    index_sql = f"floor((double(value) - double(low)) / {width_sql} * {BUCKETS})"
    return f"IF(size <= {BUCKETS} OR {width_sql} = 0, value, {index_sql})"


def _collect_by_group(buckets: list[Row]) -> dict[int, RankedValues]:
    stats = {
        bucket.group: RankedValues(
            bucket.group_size, bucket.ranks, [None] * len(bucket.ranks)
        )
        for bucket in buckets
    }
    for bucket in buckets:
        for index, rank in enumerate(bucket.ranks):
            if bucket.below < rank <= bucket.below + bucket.size:
                stats[bucket.group].values[index] = bucket.low
    return stats
