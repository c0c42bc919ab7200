"""Holdout folds and size-limited samples of labelled documents. Both are deterministic by document ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from flowwarden.llm.batches import sanitize_text
from flowwarden.session import materialize


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold_index`. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def stratified_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int
) -> DataFrame:
    """Sample at most `rows_per_class` documents from each class (0 and 1) of `label_col`.

    Returns `doc_id`, `label`, `weight` (the number of labelled documents a row represents) and `text`.
    Null or conflicting labels are ignored. Duplicate IDs keep the first text in sort order.
    The sampled IDs are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels = materialize(
        labels.filter(col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .withColumn("label", col("label").cast("int"))
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        weight = max(1.0, class_counts.get(label, 0) / rows_per_class)
        candidates = valid_labels.filter(
            (col("label") == label) & (uniform("doc_id") < 2 / weight)
        )
        return (
            candidates.orderBy(uniform("doc_id"), "doc_id")
            .limit(rows_per_class)
            .withColumn("weight", lit(weight))
        )

    sampled = documents.select("doc_id", "text").join(
        broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    return sampled.groupBy("doc_id", "label", "weight").agg(
        F.min(sanitize_text()).alias("text")
    )
