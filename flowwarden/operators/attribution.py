"""Feature attribution for flow scores: Shapley contributions, text explanations, and summaries of both."""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    split,
    stddev_pop,
    substring_index,
    transform,
)

from flowwarden.forest.batches import REASON_SEPARATOR
from flowwarden.forest.shapley import base_value
from flowwarden.functions.decisions import routed_to, review_sort_key
from flowwarden.functions.values import (
    array_sql,
    is_sampled,
    feature_name,
    feature_names,
    seeded_hash,
)
from flowwarden.operators.scoring import apply_to_features
from flowwarden.policy import DEFAULT_POLICY, HUMAN_REVIEW, SEED
from flowwarden.session import materialize
from flowwarden.sources.models import StoredModel

# Rows per task: enough to amortize the lookup tables, but no more than about 30 seconds of work.
_MIN_EXPLAINED_ROWS = 1_000
_MAX_EXPLAINED_ROWS = 1_000_000

# An estimated mean contribution is accepted once _STANDARD_ERRORS standard errors are within the tolerance.
ESTIMATE_TOLERANCE = 0.005
_STANDARD_ERRORS = 5
_FIRST_SAMPLE_ROWS = 16_000

_REASON_PATTERN = r"\A[^=]+=-?\d+\.\d (?:in|de)creased risk\z"


def contributions(model: StoredModel) -> Column:
    """Return the exact Shapley contribution of each feature to the row's score, in feature order."""
    return apply_to_features(
        model.batches().contributions, model.features, "array<double>"
    )


def explanation(model: StoredModel, reasons: int = DEFAULT_POLICY.reasons) -> Column:
    """The strongest contributions in words, such as `Idle Mean=0.0 decreased risk | ...`."""
    return apply_to_features(
        model.batches().explanations, model.features, "string", reasons
    )


def split_reasons(column: str = "explanation") -> Column:
    """Split an explanation into an array of reasons."""
    return split(column, re.escape(REASON_SEPARATOR))


def explain_review_queue(
    routed: DataFrame, model: StoredModel, reasons: int = DEFAULT_POLICY.reasons
) -> DataFrame:
    """Explain the stored flows routed to review, highest score first. Filtering and sorting precede explanation."""
    queue = routed.filter(routed_to(HUMAN_REVIEW))
    row_count = queue.count()
    cores = routed.sparkSession.sparkContext.defaultParallelism
    # An explicit partition count stops Spark from coalescing a queue that is small in bytes but costly to explain.
    num_partitions = max(
        min(cores, 1 + row_count // _MIN_EXPLAINED_ROWS),
        math.ceil(row_count / _MAX_EXPLAINED_ROWS),
    )
    sort_keys = [review_sort_key(), "flow_id"]
    return (
        queue.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "flow_id",
            "flow_ts",
            "threat_score",
            explanation(model, reasons).alias("explanation"),
        )
    )


def shapley_contributions(samples: DataFrame, model: StoredModel) -> DataFrame:
    """Return one row per sample and feature. A sample's contributions plus `base_value` sum to its score."""
    return (
        samples.select(
            "sample_id",
            expr(array_sql(model.features)).alias("values"),
            contributions(model).alias("contributions"),
        )
        .select(
            "sample_id",
            "values",
            posexplode("contributions").alias("feature_no", "contribution"),
        )
        .select(
            "sample_id",
            feature_name(features=model.features),
            col("values")[col("feature_no")].alias("feature_value"),
            "contribution",
            lit(base_value(model.forest)).alias("base_value"),
        )
    )


def aggregate_attribution(
    rows: DataFrame, model: StoredModel, *groups: str
) -> DataFrame:
    """Compute the mean signed and absolute contribution and the top-reason count per group and feature."""
    magnitudes = transform("contributions", lambda contribution: F.abs(contribution))
    return (
        rows.select(*groups, contributions(model).alias("contributions"))
        .withColumn("leader", array_position(magnitudes, array_max(magnitudes)) - 1)
        .select(
            *groups,
            "leader",
            posexplode("contributions").alias("feature_no", "contribution"),
        )
        .groupBy(*groups, "feature_no")
        .agg(
            feature_name(features=model.features),
            avg("contribution").alias("mean_contribution"),
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
            count_if(col("leader") == col("feature_no")).alias("top_reason_rows"),
        )
        .drop("feature_no")
    )


def estimate_attribution(
    flows: DataFrame,
    model: StoredModel,
    tolerance: float = ESTIMATE_TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each feature's mean absolute contribution over all flows, to within `tolerance`.

    Uses a seeded uniform sample. The sampling fraction is increased until the sample is large enough
    for the observed standard deviation, so the cost of explaining doesn't grow with the table.
    """
    flow_count = flows.count()
    sample_hash = seeded_hash("attribution", seed, "flow_id")
    sample_size = _FIRST_SAMPLE_ROWS
    while True:
        sample = flows.filter(is_sampled(sample_hash, sample_size / max(flow_count, 1)))
        estimates = materialize(_contribution_magnitudes(sample, model))
        max_stddev = estimates.agg(F.max("spread")).first()[0] or 0.0
        required_size = math.ceil((_STANDARD_ERRORS * max_stddev / tolerance) ** 2)
        if sample_size >= min(required_size, flow_count):
            break
        sample_size = 2 * required_size

    names = posexplode(feature_names(model.features)).alias("feature_no", "feature")
    features = flows.sparkSession.range(1).select(names)
    return features.join(estimates, "feature_no", "left").select(
        "feature",
        lit(flow_count).cast("bigint").alias("flow_count"),
        "mean_abs_contribution",
    )


def reason_frequency(routed: DataFrame) -> DataFrame:
    """Count each well-formed reason per route, and average the feature value it reports."""
    value_tokens = split(substring_index("piece", "=", -1), " ")
    return (
        routed.select(
            "routing_decision", posexplode(split_reasons()).alias("position", "piece")
        )
        .filter(col("piece").rlike(_REASON_PATTERN))
        .groupBy(
            "routing_decision",
            substring_index("piece", "=", 1).alias("reason"),
            value_tokens[1].alias("direction"),
        )
        .agg(
            count("*").alias("mentions"),
            count_if(col("position") == 0).alias("first_mentions"),
            avg(value_tokens[0].cast("double")).alias("mean_value"),
        )
    )


def _contribution_magnitudes(flows: DataFrame, model: StoredModel) -> DataFrame:
    # Decimal sums are order-independent, which keeps the estimate deterministic.
    exact_sum = F.sum(F.abs("contribution").cast("decimal(16, 14)")).cast("double")
    return (
        flows.select(contributions(model).alias("contributions"))
        .select(posexplode("contributions").alias("feature_no", "contribution"))
        .groupBy("feature_no")
        .agg(
            (exact_sum / count("*")).alias("mean_abs_contribution"),
            F.round(stddev_pop(F.abs("contribution")), 4).alias("spread"),
        )
    )
