"""Helpers for running kernels on Arrow slices of bounded size.

The operators read the `doc_id` and `text` columns. Operators that add columns replace any existing
columns with the same names and preserve the rest.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A kernel needs roughly 20x its slice size in memory. A longer text gets its own slice.
SLICE_BYTES = 4 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")


class WorkerCached(Generic[T]):
    """Wraps an object so each Python worker reuses its first copy, including internal caches, across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        # Workers retain broadcast values between tasks, so this list acts as a per-worker cache.
        self._value = value
        self._kept = spark.sparkContext.broadcast([])

    def get(self) -> T:
        """Return this worker's cached copy."""
        if not self._kept.value:
            self._kept.value.append(self._value)
        return self._kept.value[0]


def sanitize_text(name: str = "text") -> Column:
    """Prepare a text column for the kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(fields: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(fields))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to `schema`."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into consecutive slices of about SLICE_BYTES of text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    if len(end_offsets):
        target_offsets = np.linspace(
            0, end_offsets[-1], max(1, round(end_offsets[-1] / SLICE_BYTES)) + 1
        )[1:-1]
        boundaries = sorted(
            {
                0,
                *np.searchsorted(end_offsets, target_offsets).tolist(),
                len(end_offsets),
            }
        )
        yield from map(slice, boundaries, boundaries[1:])


def annotate(
    rows: DataFrame,
    kernel: Callable[..., Sequence],
    fields: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in `fields` by applying `kernel` to slices of the text column and `extra_cols`.

    Only the input columns are sent to Python, and no shuffle is needed.
    """
    schema = arrow_schema(fields)

    @arrow_udf(StructType.fromDDL(fields))
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield record_batch(
                    kernel(*batch[row_slice].flatten()), schema
                ).to_struct_array()

    _limit_batch_bytes(rows)
    temp_col = temp_column_name()
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a filter and evaluate it twice.
    df = rows.withColumn(
        temp_col, run_kernel.asNondeterministic()(struct(sanitize_text(), *extra_cols))
    )
    return (
        df.drop(*schema.names)
        .withColumns({name: col(temp_col)[name] for name in schema.names})
        .drop(temp_col)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    fields: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields the columns for any number of output rows."""
    schema = arrow_schema(fields)
    _limit_batch_bytes(rows)
    return rows.mapInArrow(
        lambda batches: (record_batch(columns, schema) for columns in func(batches)),
        fields,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    fields: str,
) -> DataFrame:
    """Apply `func` to each group. It returns columns for any number of rows. The caller must bound group sizes."""
    schema = arrow_schema(fields)
    _limit_batch_bytes(rows)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(record_batch(func(group), schema)), fields
    )


def filter_documents(
    documents: DataFrame, annotator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a `condition` on the output of `annotator`, returning the original rows unchanged."""
    row_col = temp_column_name()
    return (
        annotator(documents.select("text", struct("*").alias(row_col)))
        .where(condition)
        .select(f"{row_col}.*")
    )


def _limit_batch_bytes(rows: DataFrame) -> None:
    """Limit Spark's Arrow batches to SLICE_BYTES unless the user has configured a size."""
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
