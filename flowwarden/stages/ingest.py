"""Stage 1: ingest raw CSV captures into the processed table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowwarden.features import HEADER_NAMES, Features
from flowwarden.operators import cleaning, parsing
from flowwarden.operators.profiling import label_breakdown
from flowwarden.operators.sampling import cap_classes
from flowwarden.policy import SEED
from flowwarden.session import run_concurrently, materialize
from flowwarden.sources.captures import list_delivered_files, read_capture_lines
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records

log = logging.getLogger(__name__)

LINE_KEY = ("file_id", "line_no")

# Maximum number of rejected files to log. The `rejected_files` table has the full list.
_MAX_FILES_LOGGED = 20

_REJECTION_MESSAGES = {
    parsing.EMPTY_FILE: "it is empty",
    parsing.OTHER_SUFFIX: "its suffix is not that of a CSV file",
}


def open_captures(
    captures_path: str, workspace: Workspace, features: Features = HEADER_NAMES
) -> tuple[DataFrame, DataFrame]:
    """Return the capture lines and one `parsing.bind_headers` row per file, including skipped files."""
    lines_df = read_capture_lines(captures_path, workspace)
    headers_df = parsing.parse_headers(
        lines_df, list_delivered_files(workspace.spark, captures_path)
    )
    return lines_df, materialize(parsing.bind_headers(headers_df, features))


def scan_captures(
    captures_path: str, workspace: Workspace, features: Features = HEADER_NAMES
) -> DataFrame:
    """Parse the lines once, write `rejected_files` and `quarantined_lines`, and return the valid flows."""
    lines_df, headers_df = open_captures(captures_path, workspace, features)

    def write_parsed_lines() -> DataFrame:
        parsed_df = workspace.write_table(
            "parsed_lines", parsing.parse_lines(lines_df, headers_df, features)
        )
        workspace.write_table("quarantined_lines", parsing.quarantined_lines(parsed_df))
        return parsed_df

    def write_rejected_files() -> None:
        log_rejected_files(
            workspace.write_table("rejected_files", parsing.rejected_files(headers_df))
        )

    parsed_df, _ = run_concurrently(
        workspace.spark, write_parsed_lines, write_rejected_files
    )
    return parsing.accepted_flows(parsed_df)


def log_rejected_files(rejected_df: DataFrame) -> None:
    """Log warnings for files that lack a required column, are empty or have an unsupported extension."""
    for row in rejected_df.take(_MAX_FILES_LOGGED):
        message = (
            _REJECTION_MESSAGES.get(row.reason)
            or f"it lacks {', '.join(row.missing_columns)}"
        )
        log.warning("rejected capture %s: %s", row.file_id, message)


def write_cleaned_flows(
    labeled_df: DataFrame,
    key_cols: Sequence[str],
    workspace: Workspace,
    table: str,
    features: Features = HEADER_NAMES,
) -> DataFrame:
    """Clean the labeled flows, write them to `table`, and record the change counts in the `cleaning` report."""
    cleaned_df = workspace.write_table(
        table, cleaning.clean(labeled_df, key_cols, features)
    )
    workspace.write_report("cleaning", records(cleaning.cleaning_counts(cleaned_df))[0])
    return cleaned_df


def ingest(
    captures_path: str,
    workspace: Workspace,
    cap: int | None = None,
    seed: int = SEED,
    features: Features = HEADER_NAMES,
) -> DataFrame:
    """Parse, label, optionally downsample each class to `cap`, impute and deduplicate; write `processed_flows`."""
    flows_df = scan_captures(captures_path, workspace, features)
    labeled_df = cleaning.with_label(flows_df)
    if cap is not None:
        labeled_df = cap_classes(labeled_df, LINE_KEY, cap, seed).filter("kept")
    processed_df, _ = run_concurrently(
        workspace.spark,
        lambda: write_cleaned_flows(
            labeled_df, LINE_KEY, workspace, "processed_flows", features
        ),
        lambda: workspace.write_table("raw_label_counts", label_breakdown(flows_df)),
    )
    return processed_df.select(*LINE_KEY, *features, "label")
