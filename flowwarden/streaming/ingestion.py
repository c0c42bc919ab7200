"""Streaming ingestion of CSV captures from a landing directory into the processed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowwarden.operators import parsing
from flowwarden.operators.cleaning import to_processed_rows
from flowwarden.session import run_concurrently, materialize
from flowwarden.sources import files
from flowwarden.sources.captures import (
    list_delivered_files,
    list_nonempty_captures,
    number_lines,
    stream_captures,
)
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import DOUBLE_FEATURES, ANY_FILE_AGE_OPTIONS
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.ingest import log_rejected_files
from flowwarden.streaming.runner import (
    CATCH_UP,
    Pace,
    foreach_batch_writer,
    deduplicate_stream,
    run_streams,
)

PROCESSED_SCHEMA = f"{DOUBLE_FEATURES}, label int"
QUARANTINE_SCHEMA = "file_id string, line_no bigint, reason string, line string"
REJECTION_SCHEMA = "file_id string, missing_columns array<string>, reason string"


def stream_ingest_flow_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captures_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally ingest CSV captures from `captures_dir` (default: `data_dir`) into the processed table.

    Missing features are imputed with the current model's fill values, since a stream has no final median.
    Matching a file to its header is a batch operation, so one query parses each micro-batch and
    a second, stateful query deduplicates the rows. This also removes duplicates written when the
    first query replays an interrupted batch. Files skipped for being empty or having an unsupported
    extension are listed in `live_unread_files`.
    """
    workspace = Workspace(spark, output_dir)
    source_dir = captures_dir or data_dir
    fill_values = ModelStore(spark, data_dir).current().fills
    processed_table = workspace.ledger("live_processed_flows", PROCESSED_SCHEMA)
    quarantine_table = workspace.ledger("live_quarantined_lines", QUARANTINE_SCHEMA)
    rejected_table = workspace.ledger("live_rejected_files", REJECTION_SCHEMA)
    staging_path = workspace.table_path("live_parsed_flows")
    files.make_folder(spark, staging_path)

    def write_skipped_files() -> None:
        if (files_df := list_delivered_files(spark, source_dir)) is not None:
            skipped_df = files_df.join(
                list_nonempty_captures(spark, source_dir), "file_id", "left_anti"
            )
            reasons_df = skipped_df.select(
                "file_id", parsing.unread_file_reason().alias("reason")
            )
            log_rejected_files(workspace.write_table("live_unread_files", reasons_df))

    def parse_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pace.interval:
            write_skipped_files()
        lines_df = number_lines(batch_df, workspace)
        headers_df = materialize(parsing.bind_headers(parsing.parse_headers(lines_df)))
        parsed_df = workspace.write_table(
            "live_parsed_lines", parsing.parse_lines(lines_df, headers_df)
        )
        flows_df = to_processed_rows(
            parsing.accepted_flows(parsed_df), fill_values
        ).distinct()
        casts = {"file_id": col("file_id").cast("string")}
        run_concurrently(
            spark,
            lambda: flows_df.write.mode("append").parquet(staging_path),
            lambda: quarantine_table.append(
                parsing.quarantined_lines(parsed_df).withColumns(casts), batch_id
            ),
            lambda: log_rejected_files(
                rejected_table.append(
                    parsing.rejected_files(headers_df).withColumns(casts), batch_id
                )
            ),
        )

    write_skipped_files()
    raw_df = stream_captures(spark, source_dir, pace.source_options())
    deduped_df = deduplicate_stream(
        spark.readStream.schema(PROCESSED_SCHEMA)
        .options(**ANY_FILE_AGE_OPTIONS)
        .parquet(staging_path)
    )
    run_streams(
        workspace,
        pace,
        parse_captures=foreach_batch_writer(raw_df, parse_batch),
        add_unseen_flows=foreach_batch_writer(deduped_df, processed_table.append),
    )
    return processed_table.read()
