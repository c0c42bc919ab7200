"""Joins that choose their strategy from the row count of one side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowwarden.llm.batches import temp_column_name

# Broadcast rows contain only a few numbers and digests, so a broadcast stays below 20 MB.
BROADCAST_ROWS = 100_000

# A key is salted once it has more than LEAST_HOT_ROWS rows and more than 1 / MAX_HOT_KEYS of all rows.
LEAST_HOT_ROWS = 65_536
MAX_HOT_KEYS = 65_536


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most BROADCAST_ROWS rows."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, key: str, spread: Column
) -> DataFrame:
    """Left-join `rows` to `groups` on `key`, handling skew by broadcasting or by salting hot keys.

    `groups` must be materialized, with one narrow row per key and the group size in `members`, which
    is dropped from the result. Hot keys get salt buckets in proportion to their size, and their rows
    are assigned to a bucket by the hash of `spread`.
    """
    num_groups, total_members = groups.agg(count("*"), F.sum("members")).first()
    if num_groups <= BROADCAST_ROWS:
        return rows.join(broadcast(groups.drop("members")), key, "left")

    num_salts_col = temp_column_name()
    salt_col = temp_column_name()
    sized_groups = groups.withColumn(
        num_salts_col,
        ceil(col("members") / max(LEAST_HOT_ROWS, total_members / MAX_HOT_KEYS)),
    )
    hot_keys = broadcast(
        sized_groups.filter(col(num_salts_col) > 1).select(key, num_salts_col)
    )
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(xxhash64(spread), coalesce(num_salts_col, lit(1)))
    )
    salted_groups = sized_groups.withColumn(
        salt_col, explode(sequence(lit(0), col(num_salts_col) - 1))
    ).drop(num_salts_col, "members")
    return salted_rows.join(salted_groups, [key, salt_col], "left").drop(
        num_salts_col, salt_col
    )
