"""Raw flow cleaning: binary labeling, missing value imputation and deduplication."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when, zeroifnull

from flowwarden.features import FEATURES
from flowwarden.functions.metrics import total
from flowwarden.functions.values import binary_label, double_sql, finite_sql
from flowwarden.operators.ordering import with_row_numbers
from flowwarden.operators.quantiles import feature_medians

# Deduplication key: flows that match on all of these columns are duplicates.
CONTENT_COLUMNS = [*FEATURES, "label"]

_REPAIR_COUNTS = ("infinite_values", "missing_values", "rows_with_missing")


def with_label(flows: DataFrame, output_col: str = "label") -> DataFrame:
    """Add the binary label derived from `raw_label`."""
    return flows.withColumn(output_col, binary_label())


def count_missing_features(features: Collection[str] = FEATURES) -> Column:
    """Count the features in each row that are null, NaN or infinite."""
    return F.expr(" + ".join(f"int({finite_sql(name)} IS NULL)" for name in features))


def fill_missing(flows: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Cast the features in `fills` to double and replace missing values with their fill values."""
    fill_exprs = {
        name: f"coalesce({finite_sql(name)}, {double_sql(value)}) AS {name}"
        for name, value in fills.items()
    }
    return flows.selectExpr(
        *[fill_exprs.get(column, f"`{column}`") for column in flows.columns]
    )


def to_processed_rows(
    flows: DataFrame, fills: Mapping[str, float], *passthrough_cols: str
) -> DataFrame:
    """Convert raw flows to the labeled table's schema. `fills` must cover every feature in FEATURES."""
    if missing_fills := [name for name in FEATURES if name not in fills]:
        raise ValueError(f"the model has no fill values for {', '.join(missing_fills)}")
    return fill_missing(with_label(flows), fills).select(
        *passthrough_cols, *CONTENT_COLUMNS
    )


def clean(
    labeled: DataFrame, key_cols: Sequence[str], features: Collection[str] = FEATURES
) -> DataFrame:
    """Impute missing features with their exact medians, then deduplicate.

    Each duplicate group keeps its smallest key (`key_cols`), its row count (`copies`) and its imputation
    counts, so that `cleaning_counts` needs no second pass over the raw flows.
    """
    inf_count_sql = " + ".join(
        f"int(abs(double({name})) <=> double('inf'))" for name in features
    )
    counted = labeled.withColumns(
        {
            "_missing": count_missing_features(features),
            "_infinite": F.expr(inf_count_sql),
        }
    )
    # A struct would force a sort-based aggregation, so a single key column is aggregated directly.
    min_key = (
        [F.min(key_cols[0])]
        if len(key_cols) == 1
        else [F.min(struct(*key_cols))[name] for name in key_cols]
    )
    medians = feature_medians(labeled, features, only_with_gaps=True)
    return (
        fill_missing(counted, dict(zip(features, medians, strict=True)))
        .groupBy(*features, "label")
        .agg(
            *[expr.alias(name) for expr, name in zip(min_key, key_cols, strict=True)],
            count("*").alias("copies"),
            F.sum("_infinite").alias("infinite_values"),
            F.sum("_missing").alias("missing_values"),
            count_if(col("_missing") > 0).alias("rows_with_missing"),
        )
        .select(*key_cols, *features, "label", "copies", *_REPAIR_COUNTS)
    )


def cleaning_counts(cleaned: DataFrame) -> DataFrame:
    """Summarize the output of `clean` as one row of imputation, deduplication and label counts."""
    return cleaned.agg(
        total("copies").alias("rows_read"),
        *[total(column).alias(column) for column in _REPAIR_COUNTS],
        (total("copies") - count("*")).alias("duplicates_removed"),
        count("*").alias("rows_kept"),
        count_if(col("label") == 0).alias("benign_kept"),
        count_if(col("label") == 1).alias("malicious_kept"),
    )


def match_new_flows(
    flows: DataFrame, processed: DataFrame, fills: Mapping[str, float]
) -> DataFrame:
    """Deduplicate new flows and match each to an identical processed row, if one exists.

    Both tables go through a single aggregation, which needs one shuffle and no join.
    """
    incoming = to_processed_rows(flows, fills, "flow_id")
    return (
        incoming.unionByName(
            processed.select("sample_id", *CONTENT_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            F.min("flow_id").alias("flow_id"),
            count("flow_id").alias("copies"),
            F.min("sample_id").alias("matched_sample_id"),
        )
        .filter("copies > 0")
        .withColumn(
            "merge_action",
            when(isnull("matched_sample_id"), "insert").otherwise("skip"),
        )
    )


def rows_to_insert(matches: DataFrame, processed: DataFrame) -> DataFrame:
    """Convert the unmatched flows from `match_new_flows` to processed rows with the next available sample ids."""
    max_sample_id = processed.agg(zeroifnull(F.max("sample_id"))).scalar()
    inserts = with_row_numbers(
        matches.filter("merge_action = 'insert'"), "position", ["flow_id"]
    )
    return inserts.select(
        (col("position") + max_sample_id).alias("sample_id"), *CONTENT_COLUMNS
    )
