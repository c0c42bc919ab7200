"""Parquet tables written in atomically committed batches, numbered from 0.

Each batch is a `batch=N` partition that becomes visible once its commit marker exists. A failed
write leaves no marker, so the retry reuses the batch ID. When a stream supplies the batch ID,
a replayed micro-batch overwrites its own output, which makes the sink exactly-once.
Batch IDs are contiguous, so the latest is found by binary search, without listing the table.
Each table supports only one writer at a time.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from flowwarden.sources import files
from flowwarden.sources.tables import create_local_df

_COMMIT_MARKER = "_COMMITTED"

# A keyed table writes a full snapshot whenever the batch ID is a multiple of this.
SNAPSHOT_EVERY = 32

# A ledger writes a compacted copy of each range of this many batches, which readers use instead.
ROLLUP_EVERY = 512


class _BatchedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def has(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch)}/{_COMMIT_MARKER}")

    def next_batch(self) -> int:
        """Return the first uncommitted batch ID."""
        bound = 1
        while self.has(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound - 1), True, lo=bound // 2, key=lambda batch: not self.has(batch)
        )

    def _or_next(self, batch: int | None) -> int:
        return self.next_batch() if batch is None else batch

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _scan(self, batches: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batches:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batches))
        )

    def _commit(self, rows: DataFrame, batch: int) -> None:
        if files.exists(self.spark, self._folder(batch + 1)):
            raise RuntimeError(
                f"{self.path} is already past batch {batch}; has its stream lost its checkpoint?"
            )
        rows.select(*self.columns).write.mode("overwrite").parquet(self._folder(batch))
        files.write_text(self.spark, f"{self._folder(batch)}/{_COMMIT_MARKER}", "")


class Ledger(_BatchedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Commit `rows` as one batch (the next one by default) and return the written rows."""
        batch = self._or_next(batch)
        if batch and batch % ROLLUP_EVERY == 0 and not self.has(batch):
            rollup_df = self._scan(range(batch - ROLLUP_EVERY, batch)).drop("batch")
            rollup_df.write.mode("overwrite").parquet(
                self._rollup(batch - ROLLUP_EVERY)
            )
        self._commit(rows, batch)
        return self.read(since=batch, before=batch + 1)

    def append_once(self, rows: DataFrame, batch: int) -> DataFrame:
        """Append idempotently: if the batch is already committed, return it without evaluating `rows`."""
        return (
            self.read(since=batch, before=batch + 1)
            if self.has(batch)
            else self.append(rows, batch)
        )

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` as batch 0, unless that batch is already committed."""
        if not self.has(0):
            self._commit(rows, 0)

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the batches in `[since, before)`, or all committed batches by default."""
        before = self._or_next(before)
        # Each range of batches is compacted before the following batch is committed.
        rollups = range(
            since + -since % ROLLUP_EVERY, before - ROLLUP_EVERY, ROLLUP_EVERY
        )
        if not rollups:
            return self._scan(range(since, before)).drop("batch")
        remaining_df = self._scan(
            [*range(since, rollups[0]), *range(rollups[-1] + ROLLUP_EVERY, before)]
        ).drop("batch")
        return (
            self.spark.read.schema(self.schema)
            .parquet(*map(self._rollup, rollups))
            .union(remaining_df)
        )

    def _rollup(self, first_batch: int) -> str:
        return f"{self.path}/_rollups/from-{first_batch}"


class KeyedTable(_BatchedTable):
    """A merge-on-read table. Batches store upserts and deletes; reads return the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path, f"{schema}, removed boolean")
        self.key = key

    def upsert(self, changes_df: DataFrame, batch: int | None = None) -> None:
        """Upsert rows by key, deleting those whose optional `removed` column is true.

        `changes_df` must contain at most one row per key and is evaluated once.
        """
        batch = self._or_next(batch)
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", lit(False))
        if batch % SNAPSHOT_EVERY == 0:
            changes_df = self._snapshot(changes_df, batch)
        self._commit(changes_df, batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given batch."""
        batches = _batches_since_snapshot(self._or_next(before))
        versions_df = self._scan(batches)
        latest_df = self._latest(versions_df) if len(batches) > 1 else versions_df
        return latest_df.select(*self.columns).filter("NOT removed").drop("removed")

    def _snapshot(self, changes_df: DataFrame, batch: int) -> DataFrame:
        if previous_batches := _batches_since_snapshot(batch):
            incoming_df = changes_df.select(*self.columns, lit(batch).alias("batch"))
            changes_df = self._latest(
                self._scan(previous_batches).unionByName(incoming_df)
            )
        return changes_df.filter("NOT removed")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        # Each key has at most one row per batch, so no window partition exceeds SNAPSHOT_EVERY + 1 rows.
        window = Window.partitionBy(self.key).orderBy(desc("batch"))
        return versions_df.withColumn("_age", row_number().over(window)).filter(
            "_age = 1"
        )


def _batches_since_snapshot(before: int) -> range:
    return range(max(before - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY, before)
