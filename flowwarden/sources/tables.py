"""Input table schemas, with batch and streaming readers.

Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`. Timestamps are timezone-naive UTC.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.features import FEATURES
from flowwarden.sources import files

DOUBLE_FEATURES = ", ".join(f"{name} double" for name in FEATURES)

NODES_TYPE = """array<struct<
    feature: string, threshold: double, left_child: int, right_child: int,
    cover: double, p_malicious: double>>"""

SCHEMAS = {
    "flows": """
        flow_id bigint, flow_ts timestamp_ntz, received_ts timestamp_ntz,
        destination_port int, flow_duration bigint,
        total_fwd_packets bigint, total_backward_packets bigint,
        total_length_of_fwd_packets bigint, total_length_of_bwd_packets bigint,
        flow_bytes_s double, flow_packets_s double,
        fwd_packet_length_mean double, bwd_packet_length_mean double, flow_iat_mean double,
        syn_flag_count int, ack_flag_count int, psh_flag_count int, average_packet_size double,
        init_win_bytes_forward int, init_win_bytes_backward int,
        active_mean double, idle_mean double, raw_label string""",
    "flow_csv_lines": "file_id bigint, line_no bigint, line string",
    "labeled_flows": f"sample_id bigint, {DOUBLE_FEATURES}, label int",
    "alerts": """
        alert_id bigint, alert_ts timestamp_ntz, received_ts timestamp_ntz, destination_port int,
        true_label int, predicted_label int, threat_score double, explanation string""",
    "analyst_verdicts": """
        verdict_id bigint, alert_id bigint, decided_ts timestamp_ntz, verdict string, note string""",
    "decision_history": """
        run_id bigint, decision_id bigint, logged_at_utc timestamp_ntz, threat_score double,
        predicted_label int, true_label int, explanation string, routing_decision string,
        model_version string""",
    "report_files": "report_id bigint, run_id bigint, kind string, written_at timestamp_ntz, body string",
    "model_registry": """
        model_id bigint, model_name string, trained_at timestamp_ntz, deployed_at timestamp_ntz,
        fill_values array<double>, artifact binary, feature_headers array<string>""",
    "forest_trees": f"tree_id bigint, model_id bigint, nodes {NODES_TYPE}",
}

# Row key columns across all tables. Hash partitioning on a table's keys distributes its rows evenly.
_ROW_IDS = {"flow_id", "sample_id", "report_id", "file_id", "line_no"}

# Typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20

# A few hundred flows; anything smaller is not worth the task overhead.
_MIN_TASK_BYTES = 32 * 2**10

# By default, the file stream source skips files over a week older than the newest file it has seen.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition the DataFrame read from `path` if the scan alone would leave cores idle.

    Parsing, scoring and explaining are CPU-intensive, so a small table is worth a shuffle.
    A table large enough for one row group per core is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = files.total_bytes(spark, path)
    if size_bytes >= cores * _ROW_GROUP_BYTES:
        return df
    # A streaming source directory may be small now but grow much larger.
    num_partitions = (
        cores if df.isStreaming else min(cores, 1 + size_bytes // _MIN_TASK_BYTES)
    )
    return df.repartition(
        num_partitions, *[name for name in df.columns if name in _ROW_IDS]
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table; `spread` repartitions it for expensive per-row work (see `repartition_small_scan`)."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: dict[str, str],
    *,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    path = table_path(data_dir, name)
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    source_path = (
        table_path(data_dir, f"{{{name}}}") if files.is_file(spark, path) else path
    )
    df = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options, **ANY_FILE_AGE_OPTIONS)
        .parquet(source_path)
    )
    return repartition_small_scan(df, path) if spread else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
