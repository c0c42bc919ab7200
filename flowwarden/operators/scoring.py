"""Score rows with a stored random forest. The model is broadcast, so no shuffle is needed."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, make_dt_interval

from flowwarden.functions.decisions import routing_decision
from flowwarden.functions.values import binary_label, predicted_label
from flowwarden.policy import DEFAULT_THRESHOLDS, Thresholds
from flowwarden.sources.models import StoredModel

ROLLBACK_HOURS = 24

# Flows explained together share lookups, so Arrow batches are concatenated until they reach this many rows.
BATCH_ROWS = 40_000


def feature_struct(columns: Iterable[str]) -> Column:
    """Pack the feature columns into the struct that the forest takes as input."""
    return expr(f"struct({', '.join(columns)})")


def apply_to_features(
    method: Callable[..., pa.Array],
    columns: Iterable[str],
    return_type: str,
    *args,
    joined: bool = False,
) -> Column:
    """Apply a `ForestBatchScorer` method to the feature columns as an Arrow UDF.

    With `joined`, input batches are concatenated until they reach `BATCH_ROWS`, but the UDF can't
    share its Python evaluation pass with another such column.
    """

    def apply_forest(features: pa.Array) -> pa.Array:
        return method(features, *args)

    def buffer_and_apply_forest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer = []
        for features in batches:
            buffer.append(features)
            if sum(map(len, buffer)) >= BATCH_ROWS:
                yield method(pa.concat_arrays(buffer), *args)
                buffer = []
        if buffer:
            yield method(pa.concat_arrays(buffer), *args)

    # The result is deterministic, but marking the UDF nondeterministic stops the optimizer from inlining
    # it into every filter on its output, which would run the forest twice per row.
    return arrow_udf(
        buffer_and_apply_forest if joined else apply_forest, return_type
    ).asNondeterministic()(feature_struct(columns))


def threat_score(model: StoredModel) -> Column:
    """Return the model's score as a column, imputing missing features with the model's fill values."""
    return apply_to_features(model.batches().scores, model.features, "double")


def score(rows: DataFrame, model: StoredModel, num_reasons: int = 0) -> DataFrame:
    """Add `threat_score` and `predicted_label`, plus `explanation` if `num_reasons` is nonzero."""
    if not num_reasons:
        return rows.withColumn("threat_score", threat_score(model)).withColumn(
            "predicted_label", predicted_label()
        )
    schema = "threat_score double, explanation string"
    prediction = apply_to_features(
        model.batches().explained_scores,
        model.features,
        schema,
        num_reasons,
        joined=True,
    )
    output_cols = {
        "threat_score": col("_found.threat_score"),
        "predicted_label": predicted_label("_found.threat_score"),
        "explanation": col("_found.explanation"),
    }
    return rows.withColumn("_found", prediction).withColumns(output_cols).drop("_found")


def score_raw_flows(
    flows: DataFrame, model: StoredModel, num_reasons: int = 0
) -> DataFrame:
    """Add the score, the prediction and the `true_label` derived from the raw label."""
    return score(flows.withColumn("true_label", binary_label()), model, num_reasons)


def decide(
    flows: DataFrame,
    model: StoredModel,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    num_reasons: int = 0,
) -> DataFrame:
    """Score and route raw flows, and record the `model_version` used."""
    return score_raw_flows(flows, model, num_reasons).withColumns(
        {
            "routing_decision": routing_decision(thresholds=thresholds),
            "model_version": lit(model.version),
        }
    )


def reroute_recent(
    flows: DataFrame,
    current_model: StoredModel,
    previous_model: StoredModel,
    lookback_hours: int = ROLLBACK_HOURS,
) -> DataFrame:
    """Compare both models' routing decisions for flows within `lookback_hours` of the latest `flow_ts`."""
    cutoff_ts = flows.agg(
        F.max("flow_ts") - make_dt_interval(hours=lit(lookback_hours))
    ).scalar()
    return (
        flows.filter(col("flow_ts") > cutoff_ts)
        .select(
            "flow_id",
            threat_score(current_model).alias("current_score"),
            threat_score(previous_model).alias("rollback_score"),
        )
        .withColumns(
            {
                "current_decision": routing_decision("current_score"),
                "rollback_decision": routing_decision("rollback_score"),
            }
        )
        .withColumns(
            {
                "changed": col("current_decision") != col("rollback_decision"),
                "model_version": lit(previous_model.version),
            }
        )
    )
