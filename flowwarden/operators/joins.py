"""Lookup join for large tables with potentially skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Lookup rows take less than a kilobyte each, so a broadcast stays below 100 MB.
BROADCAST_ROWS = 100_000

# Maximum rows per salted join key when the lookup is too large to broadcast.
RUN_ROWS = 65_536


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], position: str
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, handling key skew.

    `lookup` is counted, so it should be stored or materialized. A small lookup is broadcast to avoid
    shuffling `rows`. Otherwise the join key is salted by bucketing `position`, a numeric column that
    is unique within each key, and the lookup row is replicated once per salt value.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), join_keys)
    salted_rows = rows.withColumn("_run", expr(f"{position} DIV {RUN_ROWS}"))
    salted_lookup = (
        salted_rows.select(*join_keys, "_run").distinct().join(lookup, join_keys)
    )
    return salted_rows.join(salted_lookup, [*join_keys, "_run"]).drop("_run")
