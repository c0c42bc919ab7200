"""Read CSV captures as numbered lines with columns `file_id`, `line_no` and `line`.

Spark's CSV reader assumes one column order for all files in a directory and does not expose line
numbers, so captures are read as text and `operators.parsing` parses each file using its own header.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from flowwarden.operators.joins import join_lookup
from flowwarden.session import materialize
from flowwarden.sources import files
from flowwarden.sources.tables import (
    ANY_FILE_AGE_OPTIONS,
    repartition_small_scan,
    create_local_df,
    read_table,
    stream_table,
    table_path,
)
from flowwarden.sources.workspace import Workspace

# Captures are uncompressed or use a codec that Spark supports. In-progress uploads with
# a different suffix are ignored.
_SUFFIXES = tuple(
    f".csv{codec}"
    for codec in ("", ".gz", ".gzip", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
)
_CASE_INSENSITIVE_SUFFIX_GLOB = "".join(
    f"[{char}{char.upper()}]" if char.isalpha() else char
    for char in ",".join(_SUFFIXES)
)

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_CAPTURE_READ_OPTIONS = _RECURSIVE_READ_OPTIONS | {
    "pathGlobFilter": f"*{{{_CASE_INSENSITIVE_SUFFIX_GLOB}}}"
}

_LINE_TABLE = "flow_csv_lines"


def read_capture_lines(location: str, workspace: Workspace) -> DataFrame:
    """Read the captures at `location` as numbered lines.

    `location` is a CSV file with any name, a directory of captures, or a data directory whose
    `flow_csv_lines` table holds captures already split into lines. For files, `file_id` is the file path.
    """
    spark = workspace.spark
    if _has_line_table(spark, location):
        return read_table(spark, location, _LINE_TABLE, spread=True)
    options = {} if files.is_file(spark, str(location)) else _CAPTURE_READ_OPTIONS
    return number_lines(
        _with_file_metadata(spark.read.options(**options).text(str(location))),
        workspace,
    )


def list_delivered_files(spark: SparkSession, location: str) -> DataFrame | None:
    """List all files at `location` as `file_id` and `is_capture`, or return None if it holds a line table.

    Scans return no rows for empty files, so paths come from Spark's input file listing to include them.
    """
    if _has_line_table(spark, location):
        return None
    is_single_file = files.is_file(spark, str(location))
    paths = (
        spark.read.options(**_RECURSIVE_READ_OPTIONS).text(str(location)).inputFiles()
    )
    file_rows = (
        (
            path.replace(":///", ":/", 1),
            is_single_file or path.lower().endswith(_SUFFIXES),
        )
        for path in paths
    )
    return create_local_df(spark, file_rows, "file_id string, is_capture boolean")


def list_nonempty_captures(spark: SparkSession, location: str) -> DataFrame:
    """Return the `file_id` of each non-empty capture in a directory without opening the files."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**_CAPTURE_READ_OPTIONS)
        .load(str(location))
    )
    return files_df.select(col("_metadata.file_path").alias("file_id"))


def stream_captures(
    spark: SparkSession, location: str, options: dict[str, str]
) -> DataFrame:
    """Stream captures from a directory or a line table. Pass each micro-batch to `number_lines`."""
    if _has_line_table(spark, location):
        # Ignore the options: a per-batch file limit could separate lines from their header.
        return stream_table(spark, location, _LINE_TABLE, {})
    return _with_file_metadata(
        spark.readStream.options(
            **options, **_CAPTURE_READ_OPTIONS, **ANY_FILE_AGE_OPTIONS
        ).text(str(location))
    )


def number_lines(text_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign 1-based line numbers per file without shuffling a whole file into one partition.

    Large files are read in blocks by multiple tasks. Each task assigns consecutive IDs to its lines,
    so only the per-block line counts need sorting. The text is written to storage first because
    `monotonically_increasing_id` is not stable across reads.
    """
    if "line_no" in text_df.columns:
        return text_df
    stored_df = workspace.write_table(
        "capture_text", text_df.withColumn("counter", monotonically_increasing_id())
    )
    block_keys = ["file_id", "block_start"]
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    ) - col("lines")
    offsets_df = (
        stored_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.min("counter").alias("first_counter"))
        .select(*block_keys, (lines_before + 1 - col("first_counter")).alias("shift"))
    )
    joined_df = join_lookup(
        stored_df, materialize(offsets_df), block_keys, position="counter"
    )
    lines_df = joined_df.selectExpr("file_id", "counter + shift AS line_no", "line")
    return repartition_small_scan(lines_df, workspace.table_path("capture_text"))


def _has_line_table(spark: SparkSession, location: str) -> bool:
    return not files.is_file(spark, str(location)) and files.exists(
        spark, table_path(location, _LINE_TABLE)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
