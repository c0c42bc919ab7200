"""Row numbers, running totals and medians that never sort a whole table or group in one task.

Rows are range-partitioned into slices of similar size. Window functions run within each slice, and
one summary row per slice supplies the state from preceding slices. Slice boundaries are sampled from
the sort keys, so they adapt to skew: a group or tied score with a third of the rows gets a third of
the slices. The boundaries are fixed as literals up front, so a retried task assigns the same slices.

In all functions, `order_by` is ascending and, together with `groups`, must uniquely identify a row.
The input is read more than once, so it should be stored or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from flowwarden.functions.values import is_sampled

# Average rows per slice. Slices get larger once their number would reach MAX_SLICES.
SLICE_ROWS = 8_192
MAX_SLICES = 65_536


def with_row_numbers(
    rows: DataFrame, name: str, order_by: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Prepend column `name` with consecutive row numbers starting at 1 within each group."""
    sliced = _assign_slices(rows, order_by, groups)
    slice_sizes = sliced.groupBy("_slice").agg(F.count("*").alias("_rows"))
    preceding_rows = F.sum("_rows").over(_across_slices_window(groups)) - col("_rows")
    offsets = slice_sizes.select("_slice", preceding_rows.alias("_start"))
    row_number = col("_start") + F.row_number().over(_within_slice_window(order_by))
    return _with_summary(sliced, offsets).select(row_number.alias(name), *rows.columns)


def with_running_totals(
    rows: DataFrame,
    counts: Sequence[str],
    order_by: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total `c_upto` and the group total `c_total` for each column `c` in `counts`."""
    sliced = _assign_slices(rows, order_by, groups)
    running_window = _across_slices_window(groups)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .select(
            "_slice",
            *[
                (F.sum(c).over(running_window) - col(c)).alias(f"_{c}_start")
                for c in counts
            ],
            *[F.sum(c).over(group_window).alias(f"{c}_total") for c in counts],
        )
    )
    return _with_summary(sliced, offsets).select(
        *rows.columns,
        *[
            (col(f"_{c}_start") + F.sum(c).over(_within_slice_window(order_by))).alias(
                f"{c}_upto"
            )
            for c in counts
        ],
        *[f"{c}_total" for c in counts],
    )


def with_previous(
    rows: DataFrame, name: str, value: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the group's previous `value` in ascending order, or null for its first row."""
    sliced = _assign_slices(rows, [value], groups)
    slice_max = sliced.groupBy("_slice").agg(F.max(value).alias("_last"))
    previous_slice_max = slice_max.select(
        "_slice", lag("_last").over(_across_slices_window(groups)).alias("_carried")
    )
    previous = coalesce(
        lag(value).over(Window.partitionBy("_slice").orderBy(value)), "_carried"
    )
    return _with_summary(sliced, previous_slice_max).select(
        *rows.columns, previous.alias(name)
    )


def median_from_counts(value: str, count: str) -> Column:
    """Build an exact median aggregate over the output of `with_running_totals` for `count`, ordered by `value`."""
    doubled_rank = 2 * col(f"{count}_upto")
    total_count = col(f"{count}_total")
    lower = F.min(when(doubled_rank >= total_count, col(value)))
    upper = F.min(when(doubled_rank > total_count, col(value)))
    return (lower + upper) / 2


def _within_slice_window(order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _across_slices_window(groups: Sequence[str]) -> WindowSpec:
    """Return a window over a group's slice summaries (at most MAX_SLICES rows)."""
    return Window.partitionBy(
        *[f"_slice.{name}" for name in groups or ["_table"]]
    ).orderBy("_slice._position")


def _with_summary(sliced: DataFrame, summaries: DataFrame) -> DataFrame:
    # The downstream window also partitions by slice, so it reuses this join's shuffle.
    return sliced.join(summaries.hint("shuffle_hash"), "_slice")


def _assign_slices(
    rows: DataFrame, order_by: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Add `_slice`, a struct of the group columns and range index. The struct makes the join key null-safe."""
    keyed = rows.withColumns({"_key": struct(*groups, *order_by), "_position": lit(0)})
    bounds = _sample_boundaries(keyed.select("_key"))
    bounds_type = ArrayType(keyed.schema["_key"].dataType)

    # Binary search resolving one bit of the position per projection, so it runs as generated code.
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        midpoints = from_json(
            lit(f"[{','.join(bounds[step - 1 :: 2 * step])}]"), bounds_type
        )
        in_upper_half = get(midpoints, "_position") <= col("_key")
        keyed = keyed.withColumn(
            "_position", 2 * col("_position") + when(in_upper_half, 1).otherwise(0)
        )

    # The optimizer inlines a join key's full expression, which doubles in size with every step.
    # Passing the slice key through a generator acts as an optimization barrier.
    slice_key = struct(*groups or [lit(0).alias("_table")], "_position")
    return keyed.select(*rows.columns, explode(array(slice_key)).alias("_slice"))


def _sample_boundaries(keys: DataFrame) -> list[str]:
    """Sample fewer than MAX_SLICES keys and return them sorted, as JSON. They affect partitioning only."""
    sorted_keys = expr("transform(sort_array(collect_list(_key)), cut -> to_json(cut))")
    fraction = 1 / SLICE_ROWS
    while True:
        sampled_keys = keys.filter(is_sampled(xxhash64("_key"), fraction))
        bounds = sampled_keys.limit(MAX_SLICES).agg(sorted_keys).first()[0]
        if len(bounds) < MAX_SLICES:
            return bounds
        fraction *= MAX_SLICES / (2 * sampled_keys.count())
