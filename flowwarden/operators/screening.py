"""Evaluate every column of wide capture files for feature selection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    split,
    zeroifnull,
)

from flowwarden.features import LABEL_HEADER
from flowwarden.functions.values import binary_label, finite_sql
from flowwarden.operators.evaluation import evaluate
from flowwarden.operators.joins import join_lookup
from flowwarden.operators.parsing import is_number

# The column name for each header field: null for the label and for repeats of an earlier name.
_BOUND_NAMES = f"""
    transform(names, (name, place) ->
        IF(name != '{LABEL_HEADER}' AND array_position(names, name) = place + 1, name, NULL))"""


def screen_columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the file count, finite/missing/invalid counts and exact ROC-AUC for each column of the labeled files.

    `headers` is the materialized output of `parsing.parse_headers`. Repeated headers and lines with the
    wrong field count are skipped; an invalid field doesn't affect the rest of its line. ROC-AUC uses
    only finite values. To avoid skew, values are counted before the shuffle and ranked in slices, so
    neither a column nor a frequent value ends up in a single task.
    """
    labeled_headers = headers.filter(array_contains("names", LABEL_HEADER)).withColumn(
        "bound", expr(_BOUND_NAMES)
    )
    fields = (
        join_lookup(lines, labeled_headers, ["file_id"], position="line_no")
        .withColumn("fields", split("line", ","))
        .filter("size(fields) = size(names) AND fields != names")
        .withColumn(
            "raw_label", get("fields", array_position("names", LABEL_HEADER) - 1)
        )
        .select(
            binary_label().alias("true_label"), inline(arrays_zip("bound", "fields"))
        )
        .toDF("true_label", "column_name", "field")
        .filter("column_name IS NOT NULL")
        .withColumn("is_valid", is_number(col("field")))
        .withColumn("number", expr("IF(is_valid, double(nullif(field, '')), NULL)"))
    )
    # Evaluate each column by treating its value as a model score.
    scored = fields.withColumns(
        {
            "threat_score": expr(finite_sql("number")),
            "predicted_label": expr("int(NULL)"),
        }
    )
    count_conditions = {
        "missing_values": expr("is_valid AND threat_score IS NULL"),
        "invalid_values": ~col("is_valid"),
    }
    column_metrics = evaluate(
        scored, ["column_name"], count_conditions
    ).withColumnRenamed("scored_rows", "finite_values")
    return (
        labeled_headers.select(explode(array_compact("bound")).alias("column_name"))
        .groupBy("column_name")
        .agg(count("*").alias("file_count"))
        .join(column_metrics, "column_name", "left")
        .select(
            "column_name",
            "file_count",
            *[
                zeroifnull(count_col).alias(count_col)
                for count_col in ("finite_values", *count_conditions)
            ],
            "roc_auc",
        )
    )
