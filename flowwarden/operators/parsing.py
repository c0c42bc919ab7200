"""Parse lines of CSV captures into typed flows using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from flowwarden.features import HEADER_NAMES, LABEL_HEADER, Features
from flowwarden.operators.joins import join_lookup

# File rejection reasons.
MISSING_COLUMNS = "missing_columns"
EMPTY_FILE = "empty_file"
OTHER_SUFFIX = "other_suffix"

# Data line statuses, in order of precedence.
REJECTED_FILE = "rejected_file"
BLANK = "blank"
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"

# A valid feature field is empty, a decimal number, NaN or an infinity. Possessive quantifiers keep
# matching time linear in the length of the line.
_NUMBER = r"(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)|nan)?+"
_ALL_NUMBERS = rf"(?i)\A{_NUMBER}(?:,{_NUMBER})*+\z"


def is_number(field: Column) -> Column:
    """Check whether a field is a valid feature value."""
    return field.rlike(_ALL_NUMBERS)


def parse_headers(
    lines: DataFrame, delivered_files: DataFrame | None = None
) -> DataFrame:
    """Parse each file's first line into its line number (`header_no`) and column `names`.

    `reason` is the rejection reason to report if required columns are missing. Files in
    `delivered_files` that produced no lines are included with empty `names`.
    """
    # Files usually start at the same line number, so this bound avoids sorting their remaining lines.
    max_header_no = (
        lines.groupBy("file_id")
        .agg(F.min("line_no").alias("first"))
        .agg(F.max("first"))
        .scalar()
    )
    headers = (
        lines.filter(col("line_no") <= max_header_no)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            split(min_by("line", "line_no"), ",").alias("names"),
        )
        .withColumn("reason", lit(MISSING_COLUMNS))
    )
    if delivered_files is None:
        return headers
    return delivered_files.join(headers, "file_id", "full").select(
        "file_id",
        "header_no",
        coalesce("names", array()).alias("names"),
        coalesce("reason", unread_file_reason()).alias("reason"),
    )


def bind_headers(headers: DataFrame, features: Features = HEADER_NAMES) -> DataFrame:
    """Replace `names` in the output of `parse_headers` with `width`, `missing_columns` and `positions`.

    `positions` holds the 1-based index of each required column's first occurrence, or 0 if it is missing.
    """
    required_cols = lit([*features.values(), LABEL_HEADER])
    return headers.select(
        "file_id",
        "header_no",
        size("names").alias("width"),
        array_except(required_cols, "names").alias("missing_columns"),
        transform(
            required_cols, lambda name: array_position("names", name).cast("int")
        ).alias("positions"),
        "reason",
    )


def unread_file_reason() -> Column:
    """Return the rejection reason for a delivered file that produced no lines."""
    return when(col("is_capture"), EMPTY_FILE).otherwise(OTHER_SUFFIX)


def parse_lines(
    lines: DataFrame, headers: DataFrame, features: Features = HEADER_NAMES
) -> DataFrame:
    """Parse each data line and assign a `status`, using the stored output of `bind_headers`.

    Accepted lines have the features and `raw_label`; all others keep their raw text in `line`.
    """
    tokenized = (
        join_lookup(lines, headers, ["file_id"], position="line_no")
        .filter("line_no > header_no")
        .withColumn("fields", split("line", ","))
        .selectExpr(
            "*",
            f"transform(slice(positions, 1, {len(features)}), position -> get(fields, position - 1)) AS numbers",
            f"nullif(get(fields, positions[{len(features)}] - 1), '') AS raw_label",
        )
    )
    status = (
        when(size("missing_columns") > 0, REJECTED_FILE)
        .when(col("line") == "", BLANK)
        .when(size("fields") != col("width"), WRONG_WIDTH)
        .when(~array_join("numbers", ",").rlike(_ALL_NUMBERS), BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    values_sql = f"IF(status = '{ACCEPTED}', transform(numbers, number -> double(nullif(number, ''))), NULL)"
    return (
        tokenized.withColumn("status", status)
        .withColumn("values", expr(values_sql))
        .selectExpr(
            "file_id",
            "line_no",
            *[
                f"values[{position}] AS {name}"
                for position, name in enumerate(features)
            ],
            "raw_label",
            "status",
            f"IF(status = '{ACCEPTED}', NULL, line) AS line",
        )
    )


def accepted_flows(parsed: DataFrame) -> DataFrame:
    """Return accepted lines as flows with `file_id`, `line_no`, the features and `raw_label`."""
    return parsed.filter(col("status") == ACCEPTED).drop("status", "line")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their file ID, line number, rejection reason and raw text."""
    return parsed.filter(col("status") != ACCEPTED).selectExpr(
        "file_id", "line_no", "status AS reason", "line"
    )


def rejected_files(headers: DataFrame) -> DataFrame:
    """Return files that lack required columns, with the missing column names and rejection reason."""
    return headers.filter(size("missing_columns") > 0).select(
        "file_id", "missing_columns", "reason"
    )


def build_file_report(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Report whether each file was accepted and, if so, its line counts by status."""
    statuses = (BLANK, WRONG_WIDTH, BAD_NUMBER, ACCEPTED)
    counts = parsed.groupBy("file_id").agg(
        count("*").alias("data_lines"),
        *[
            count_if(col("status") == status).alias(f"{status}_lines")
            for status in statuses
        ],
    )
    is_accepted = size("missing_columns") == 0
    return headers.join(counts, "file_id", "left").select(
        "file_id",
        is_accepted.alias("accepted"),
        "missing_columns",
        zeroifnull("data_lines").alias("data_lines"),
        *[
            when(is_accepted, zeroifnull(f"{status}_lines")).alias(f"{status}_lines")
            for status in statuses
        ],
    )
