"""Jobs that load, validate, clean and profile raw flows.

For jobs that read CSV captures, `data_dir` may also be a CSV file or a directory of CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import cleaning, parsing, profiling, screening
from flowwarden.policy import SEED
from flowwarden.session import materialize
from flowwarden.sources.captures import list_delivered_files, read_capture_lines
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import SCHEMAS, read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.ingest import (
    ingest,
    log_rejected_files,
    open_captures,
    scan_captures,
    write_cleaned_flows,
)


def scan_flow_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse wide CSV captures into typed flows by column name, quarantining invalid input."""
    return scan_captures(data_dir, Workspace(spark, output_dir))


def validate_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns and invalid lines for each capture before loading.

    Empty files and files that do not match the capture naming pattern are reported as missing every column.
    """
    lines, headers = open_captures(data_dir, Workspace(spark))
    return parsing.build_file_report(parsing.parse_lines(lines, headers), headers)


def screen_capture_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each capture column on coverage and class separation for feature selection.

    Files without a label column are rejected and listed in `unlabeled_files`.
    """
    workspace = Workspace(spark, output_dir)
    lines = read_capture_lines(data_dir, workspace)
    headers = materialize(
        parsing.parse_headers(lines, list_delivered_files(spark, data_dir))
    )
    unlabeled = parsing.rejected_files(parsing.bind_headers(headers, features={}))
    log_rejected_files(workspace.write_table("unlabeled_files", unlabeled))
    return screening.screen_columns(lines, headers)


def ingest_flow_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Ingest CSV captures into a labeled, imputed and deduplicated training table.

    If `cap` is set, at most that many flows per class are randomly sampled before imputation.
    """
    return ingest(data_dir, Workspace(spark, output_dir), cap, seed)


def clean_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the collector's flows: add a binary label, impute missing values with medians and deduplicate."""
    labeled = cleaning.with_label(read_table(spark, data_dir, "flows"))
    cleaned = write_cleaned_flows(
        labeled, ["flow_id"], Workspace(spark, output_dir), "cleaned_flows"
    )
    return cleaned.select("flow_id", *cleaning.CONTENT_COLUMNS, "copies")


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaning statistics: values imputed, duplicates removed and the resulting class balance."""
    labeled = cleaning.with_label(read_table(spark, data_dir, "flows"))
    return cleaning.cleaning_counts(cleaning.clean(labeled, ["flow_id"]))


def merge_new_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the collector's flows into the labeled table, skipping rows that already exist.

    The target table is a ledger initialized from `labeled_flows`; each merge appends only new rows.
    """
    ledger = Workspace(spark, output_dir).ledger(
        "merged_flows", SCHEMAS["labeled_flows"]
    )
    ledger.start_from(read_table(spark, data_dir, "labeled_flows"))
    existing = ledger.read()
    incoming = read_table(spark, data_dir, "flows")
    matches = materialize(
        cleaning.match_new_flows(
            incoming, existing, ModelStore(spark, data_dir).current().fills
        )
    )
    ledger.append(cleaning.rows_to_insert(matches, existing))
    return matches.select(
        "flow_id", "label", "copies", "matched_sample_id", "merge_action"
    )


def label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows per raw label and show the binary class that each label maps to."""
    return profiling.label_breakdown(read_table(spark, data_dir, "flows"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feature: missing values, range and the median used for imputation."""
    return profiling.feature_profile(read_table(spark, data_dir, "flows"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of all features in a single pass."""
    return profiling.approx_feature_quantiles(read_table(spark, data_dir, "flows"))


def approx_distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct flow count per week to monitor duplication without cleaning the data."""
    return profiling.approx_distinct_flows(read_table(spark, data_dir, "flows"))
