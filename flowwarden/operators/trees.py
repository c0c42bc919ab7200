"""Inspection of stored forests: feature importance, decision rules and flow counts per leaf."""

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    avg,
    col,
    expr,
    inline_outer,
    lit,
    posexplode,
    raise_error,
    row_number,
    size,
    try_divide,
    when,
    zeroifnull,
)

from flowwarden.features import FEATURES
from flowwarden.forest.arrays import MAX_DEPTH
from flowwarden.forest.batches import RuleBatchScorer
from flowwarden.functions.metrics import total
from flowwarden.functions.values import array_sql, binary_label, feature_names
from flowwarden.operators.scoring import apply_to_features, feature_struct
from flowwarden.policy import DEFAULT_POLICY
from flowwarden.session import fetch
from flowwarden.sources.models import MAX_TREES, StoredModel

# Importances are rounded to this precision for ranking; further digits depend on summation order.
_IMPORTANCE_DECIMALS = 12

# Gain is the parent's impurity, cover*p*(1-p), minus that of its children. Using only the children's
# probabilities gives exactly 0 for an uninformative split instead of floating-point noise.
_SPLIT_GAINS = """
    transform(
        filter(nodes, node -> node.feature IS NOT NULL),
        node -> named_struct(
            'feature', node.feature,
            'gain', nodes[node.left_child].cover * nodes[node.right_child].cover / node.cover
                * pow(nodes[node.left_child].p_malicious - nodes[node.right_child].p_malicious, 2)))"""


def feature_importance(
    trees: DataFrame,
    features: Iterable[str] = FEATURES,
    target_count: int = DEFAULT_POLICY.target_count,
) -> DataFrame:
    """Rank each model's features by their normalized impurity gain, averaged across trees."""

    def sum_gains(splits: Column) -> Column:
        return aggregate(splits["gain"], lit(0.0), lambda acc, gain: acc + gain)

    feature_splits = F.filter(
        "splits", lambda split: split["feature"] == col("feature")
    )
    rank_window = Window.partitionBy("model_id").orderBy(
        F.round("importance", _IMPORTANCE_DECIMALS).desc(), "feature_no"
    )
    return (
        trees.select("model_id", expr(_SPLIT_GAINS).alias("splits"))
        .withColumn("tree_gain", sum_gains(col("splits")))
        .select("*", posexplode(feature_names(features)).alias("feature_no", "feature"))
        .select(
            "model_id",
            "feature_no",
            "feature",
            try_divide(sum_gains(feature_splits), "tree_gain").alias("share"),
        )
        .groupBy("model_id", "feature_no", "feature")
        .agg(zeroifnull(avg("share")).alias("importance"))
        .select(
            "model_id",
            "feature",
            "importance",
            row_number().over(rank_window).alias("importance_rank"),
        )
        .withColumn("is_target", col("importance_rank") <= target_count)
    )


def ranked_features(model: StoredModel) -> dict[str, float]:
    """Return a mapping of feature name to importance, in descending order of importance."""
    ranking = sorted(
        feature_importance(model.trees, model.features).collect(),
        key=lambda row: row.importance_rank,
    )
    return {row.feature: row.importance for row in ranking}


def forest_rules(trees: DataFrame) -> DataFrame:
    """Extract each leaf's rule as one interval `lower_bound < value <= upper_bound` per feature on its path."""
    # Node indices from the leaf up to the root, padded with -1.
    path_sql = f"""
        aggregate(sequence(1, {MAX_DEPTH}), array(leaf_no), (path, step) -> array_append(path, int(
            greatest(array_position(lefts, path[step - 1]), array_position(rights, path[step - 1])) - 1)))"""
    conditions_sql = """
        transform(filter(slice(path, 2, size(path)), parent -> parent >= 0), (parent, step) -> named_struct(
            'feature', nodes[parent].feature,
            'threshold', nodes[parent].threshold,
            'goes_left', lefts[parent] = path[step]))"""
    depth_error = raise_error(f"rules need trees of depth {MAX_DEPTH} at most")
    return (
        _leaves(
            trees.selectExpr(
                "*", "nodes.left_child AS lefts", "nodes.right_child AS rights"
            )
        )
        .withColumn("path", expr(path_sql))
        .withColumn(
            "path", when(array_contains("path", 0), col("path")).otherwise(depth_error)
        )
        .select(
            "model_id",
            "tree_id",
            "leaf_no",
            "p_malicious",
            inline_outer(expr(conditions_sql)),
            "path",
        )
        .withColumn("depth", size(array_remove("path", -1)) - 1)
        .groupBy("model_id", "tree_id", "leaf_no", "feature")
        .agg(
            F.max(when(~col("goes_left"), col("threshold"))).alias("lower_bound"),
            F.min(when(col("goes_left"), col("threshold"))).alias("upper_bound"),
            F.max("depth").alias("depth"),
            F.max("p_malicious").alias("p_malicious"),
        )
    )


def rule_score(rules: DataFrame, fills: Mapping[str, float]) -> Column:
    """Build a score column from one model's `forest_rules` output, without using its trees."""

    def aggregate_bounds(bound: str, default: str) -> Column:
        exprs = (
            f"coalesce(max(IF(feature = '{name}', {bound}, NULL)), double('{default}'))"
            for name in fills
        )
        return expr(array_sql(exprs)).alias(bound)

    leaves = rules.groupBy("tree_id", "leaf_no", "p_malicious").agg(
        aggregate_bounds("lower_bound", "-inf"), aggregate_bounds("upper_bound", "inf")
    )
    table = fetch(leaves, MAX_TREES * 2**MAX_DEPTH, "leaves")
    table = table.sort_by([("tree_id", "ascending"), ("leaf_no", "ascending")])
    rule_arrays = [table[field].to_numpy() for field in ("tree_id", "p_malicious")]
    rule_arrays += [
        np.stack(table[bound].to_numpy()) for bound in ("lower_bound", "upper_bound")
    ]
    broadcast_rules = rules.sparkSession.sparkContext.broadcast(rule_arrays)
    return apply_to_features(
        RuleBatchScorer(broadcast_rules, list(fills.values())).scores, fills, "double"
    )


def leaf_traffic(flows: DataFrame, model: StoredModel) -> DataFrame:
    """Return the flow count and observed attack rate for every leaf of the model.

    Counts are pre-aggregated within each task to avoid producing one row per (flow, tree) pair.
    """
    counts = flows.select(
        feature_struct(model.features).alias("features"), binary_label().alias("label")
    ).mapInArrow(
        model.batches().leaf_visits,
        "tree_id bigint, leaf_no int, flow_count bigint, malicious_flows bigint",
    )
    return (
        _leaves(model.trees)
        .select("tree_id", "leaf_no", "p_malicious")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("tree_id", "leaf_no")
        .agg(
            F.max("p_malicious").alias("p_malicious"),
            total("flow_count").alias("flow_count"),
            total("malicious_flows").alias("malicious_flows"),
        )
        .withColumn("observed_share", try_divide("malicious_flows", "flow_count"))
    )


def _leaves(trees: DataFrame) -> DataFrame:
    return (
        trees.select("*", posexplode("nodes").alias("leaf_no", "leaf"))
        .filter("leaf.feature IS NULL")
        .withColumn("p_malicious", col("leaf.p_malicious"))
    )
