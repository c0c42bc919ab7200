"""Corpus tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`.

| Table       | Columns read                  |
|-------------|-------------------------------|
| `documents` | `doc_id`, `text`, `lang`      |
| `labels`    | `doc_id`, `quality`, `toxic`  |
| `benchmark` | `item_id`, `text`             |
| `pages`     | `page_id`, `url`, `html`      |
"""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.sources import files
from flowwarden.sources.tables import table_path

# A file smaller than a typical row group is read by a single task, regardless of the core count.
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning for parallelism only if it is a single small file."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if (
        files.is_file(spark, path)
        and _MIN_TASK_BYTES
        < (size := files.total_bytes(spark, path))
        < _ROW_GROUP_BYTES
    ):
        num_partitions = min(
            spark.sparkContext.defaultParallelism, 1 + size // _MIN_TASK_BYTES
        )
        return df.repartition(num_partitions, df[0])
    return df
