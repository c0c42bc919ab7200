"""Jobs that score raw flows with registered models or inspect those models."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, struct

from flowwarden.features import FEATURES
from flowwarden.functions.decisions import routing_decision
from flowwarden.operators import cleaning, scoring, trees
from flowwarden.policy import DEFAULT_POLICY, ROUTES, Policy
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import records


def score_flows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Score raw flows with the given or current model and write them with their imputed features."""
    model = ModelStore(spark, data_dir).model(model_version)
    raw_df = read_table(spark, data_dir, "flows", spread=True)
    flows_df = raw_df.withColumn(
        "filled_features", cleaning.count_missing_features(model.features)
    )
    scored_df = scoring.score_raw_flows(
        cleaning.fill_missing(flows_df, model.fills), model
    )
    stored_df = Workspace(spark, output_dir).write_table("scored_flows", scored_df)
    return stored_df.select(
        "flow_id", "true_label", "predicted_label", "threat_score", "filled_features"
    )


def rollback_reroute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hours: int = scoring.ROLLBACK_HOURS,
) -> DataFrame:
    """Reroute the last `hours` hours of traffic with the previous model and report changed decisions."""
    workspace = Workspace(spark, output_dir)
    current, previous = ModelStore(spark, data_dir).latest(2)
    rerouted_df = workspace.write_table(
        "rollback_decisions",
        scoring.reroute_recent(
            read_table(spark, data_dir, "flows"), current, previous, hours
        ),
    )
    decision_counts = [
        struct(
            *[count_if(col(column) == route).alias(route) for route in ROUTES]
        ).alias(name)
        for name, column in (
            ("before", "current_decision"),
            ("after", "rollback_decision"),
        )
    ]
    [counts] = records(
        rerouted_df.agg(*decision_counts, count_if("changed").alias("changed"))
    )
    workspace.write_report(
        "rollback",
        {"from_version": current.version, "to_version": previous.version, **counts},
    )
    return rerouted_df


def feature_importance(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each stored model's features by importance and flag those targeted by stress tests."""
    df = read_table(spark, data_dir, "forest_trees")
    ids_by_features = defaultdict(list)
    for model in ModelStore(spark, data_dir).models():
        if tuple(model.features) != FEATURES:
            ids_by_features[tuple(model.features)].append(model.model_id)
    trees_by_features = {
        features: df.filter(col("model_id").isin(ids))
        for features, ids in ids_by_features.items()
    }
    trees_by_features[FEATURES] = df.filter(
        ~col("model_id").isin(sum(ids_by_features.values(), []))
    )
    dfs = (
        trees.feature_importance(group, names, policy.target_count)
        for names, group in trees_by_features.items()
    )
    return reduce(DataFrame.union, dfs)


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored forests as human-readable interval rules for auditing."""
    return trees.forest_rules(read_table(spark, data_dir, "forest_trees"))


def score_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw flows using only the exported rules and check that the routing matches the model's."""
    model = ModelStore(spark, data_dir).current()
    scores_df = read_table(spark, data_dir, "flows", spread=True).select(
        "flow_id",
        trees.rule_score(trees.forest_rules(model.trees), model.fills).alias(
            "rule_score"
        ),
        scoring.threat_score(model).alias("threat_score"),
    )
    return scores_df.withColumn(
        "same_route", routing_decision("rule_score") == routing_decision()
    )


def leaf_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live traffic and the observed attack rate per leaf of the current model."""
    return trees.leaf_traffic(
        read_table(spark, data_dir, "flows", spread=True),
        ModelStore(spark, data_dir).current(),
    )
