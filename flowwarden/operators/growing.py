"""Distributed random forest training that caches about 32 bytes per row, regardless of the number of trees.

The algorithm follows MLlib: binned features, a bootstrap sample of all rows per tree, a random
subset of sqrt(n) features per node, and one pass per tree level. In each pass the partitions build
histograms, the histograms are shuffled by tree, and only the best splits are collected to the driver.
When it is faster, a pass builds histograms only for the smaller child of each split (see `forest.siblings`).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowwarden.forest.arrays import LEAF
from flowwarden.forest.histograms import (
    BLOCK_ROWS,
    TreeLevel,
    binned_pieces,
    weighted_quantile_thresholds,
    row_blocks,
)
from flowwarden.forest.siblings import SIBLING_BLOCK_ROWS, SiblingSubtractionLevel
from flowwarden.functions.values import seeded_hash
from flowwarden.session import fetch, materialize
from flowwarden.sources.tables import NODES_TYPE

# Approximate sample size per class for computing candidate thresholds. Splits and leaves use all rows.
THRESHOLD_ROWS = 10_000

# Each task emits a histogram per tree, so it needs at least a batch of rows to justify the overhead.
_LEAST_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000

# Above this, histograms of all features in the smaller children cost more than those of the candidates in all nodes.
_MOST_SIBLING_FEATURES = 32

# Limit on trees * features * bins. Each bin costs a task up to 1 kB when histograms cover all features.
_MAX_SIBLING_BINS = 250_000

# Histograms of all features are only worthwhile at depths where a task has at least this many rows per node.
_SIBLING_ROWS_PER_NODE = 1_000

# Number of per-node histograms that justifies a separate split selection task.
_MIN_TASK_NODES = 12_000

_BLOCK_SCHEMA = "draw binary, label binary, bins binary"
_TASK_BLOCK_SCHEMA = f"task int, {_BLOCK_SCHEMA}"
_HISTOGRAM_SCHEMA = "tree bigint, cells array<int>, counts array<bigint>"
_SIBLING_HISTOGRAM_SCHEMA = "tree bigint, of_parents boolean, counts binary"
_BEST_SPLIT_SCHEMA = (
    "tree bigint, node bigint, feature int, last_bin int, sides array<bigint>"
)
_TREE_SCHEMA = f"tree_id bigint, nodes {NODES_TYPE}"


class _Splits(NamedTuple):
    """Splits of one level, indexed by tree and node. `sides` holds the sampled row counts per child and label."""

    feature: np.ndarray
    last_bin: np.ndarray
    sides: np.ndarray


class _LevelPass(NamedTuple):
    """A level to train, with the materialized parent histograms if it uses sibling subtraction."""

    level: TreeLevel
    parents: DataFrame | None


def grow_trees(
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    class_rows: Mapping[int, int],
    class_weights: Mapping[int, float],
    *,
    trees: int,
    depth: int,
    min_leaf_rows: int,
    bins: int,
    seed: int,
) -> pa.Table:
    """Train a random forest and return a table of `tree_id` and `nodes`.

    The input must have a unique `key`, finite features and a 0/1 `label`. Sampling is based on a hash
    of each row's content, so the same rows produce the same trees regardless of order or partitioning.
    """
    size = sum(class_rows.values())
    num_tasks = _task_count(rows, size)
    max_sibling_nodes = 0
    if (
        len(features) <= _MOST_SIBLING_FEATURES
        and trees * len(features) * bins <= _MAX_SIBLING_BINS
    ):
        max_sibling_nodes = min(
            2**depth // 2, size // (num_tasks * _SIBLING_ROWS_PER_NODE)
        )
    block_rows = SIBLING_BLOCK_ROWS if max_sibling_nodes else BLOCK_ROWS

    hashed = rows.select(
        seeded_hash("forest", seed, *key, *features).alias("draw"), "label", *features
    )
    thresholds = _candidate_thresholds(hashed, features, class_rows, bins)
    # Pack the rows once to avoid conversion overhead in the shuffle and in each pass.
    packed = hashed.mapInArrow(
        partial(binned_pieces, thresholds=thresholds, bins=bins, tasks=num_tasks),
        _TASK_BLOCK_SCHEMA,
    )
    binned = (
        packed.repartitionById(num_tasks, "task")
        .mapInArrow(partial(row_blocks, size=block_rows), _BLOCK_SCHEMA)
        .persist()
    )

    rng = np.random.default_rng(seed % 2**64)
    multipliers = rng.integers(2**64, size=trees, dtype=np.uint64) | np.uint64(1)
    weights = np.array([class_weights.get(label, 0.0) for label in (0, 1)])
    used_bins = [len(feature_thresholds) + 1 for feature_thresholds in thresholds]
    splits_by_level: list[_Splits] = []
    parent_histograms = None
    right_is_smaller = np.zeros((trees, 1), dtype=bool)
    try:
        # Trees of depth 0 still need one pass to compute their root weights.
        for num_nodes in 2 ** np.arange(max(depth, 1)):
            permutations = rng.permuted(
                np.tile(
                    np.arange(len(features), dtype=np.int16), (trees, num_nodes, 1)
                ),
                axis=2,
            )
            candidates = (
                permutations[:, :, : math.ceil(math.sqrt(len(features)))]
                .transpose(0, 2, 1)
                .copy()
            )
            ancestor_splits = [
                (splits.feature, splits.last_bin) for splits in splits_by_level
            ]
            level_args = (
                ancestor_splits,
                candidates,
                multipliers,
                weights,
                bins,
                min_leaf_rows,
            )
            if num_nodes <= max_sibling_nodes:
                level = SiblingSubtractionLevel(
                    *level_args,
                    right_is_smaller,
                    used_bins,
                    is_last=2 * num_nodes > max_sibling_nodes,
                )
            else:
                level = TreeLevel(*level_args)
            best_splits, parent_histograms = _best_splits(
                binned, _LevelPass(level, parent_histograms)
            )
            splits_by_level.append(best_splits)
            right_is_smaller = best_splits.sides.sum(axis=3).argmin(axis=2) == 1
            if (best_splits.feature == LEAF).all():
                break
    finally:
        binned.unpersist()
    weighted_splits = [
        splits._replace(sides=splits.sides * weights) for splits in splits_by_level
    ]
    serialized = [
        _serialize_tree(tree, weighted_splits, depth, features, thresholds)
        for tree in range(trees)
    ]
    return pa.table(
        {"tree_id": range(trees), "nodes": serialized},
        schema=to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA)),
    )


def _candidate_thresholds(
    hashed: DataFrame, features: Sequence[str], class_rows: Mapping[int, int], bins: int
) -> list[np.ndarray]:
    """Each feature's candidate thresholds: quantiles in which both classes weigh the same."""
    samples_per_class = max(THRESHOLD_ROWS, bins**2)
    class_size = when(col("label") == 1, class_rows.get(1)).otherwise(class_rows.get(0))
    sampled_rows = hashed.where(pmod("draw", class_size) < samples_per_class).distinct()
    sample = fetch(
        sampled_rows, 4 * samples_per_class, "rows to place thresholds by"
    ).sort_by("label")
    labels = sample["label"].to_numpy().astype(np.intp)
    weights = 1 / np.bincount(labels)[labels]
    return [
        weighted_quantile_thresholds(sample[name].to_numpy(), weights, bins)
        for name in features
    ]


def _task_count(rows: DataFrame, size: int) -> int:
    """Return a task count that is a multiple of the core count, unless there are too few rows."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        num_cores * math.ceil(size / (num_cores * _MAX_TASK_ROWS)),
        math.ceil(size / _LEAST_TASK_ROWS),
    )


def _best_splits(
    binned: DataFrame, step: _LevelPass
) -> tuple[_Splits, DataFrame | None]:
    """Return the best splits of one level, plus its histograms if the next level needs them for subtraction."""
    level, parent_histograms = step

    # Wrap the method: Spark would count `self` as a parameter and also pass the grouping key.
    def choose_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return level.choose(batches)

    trees, _, num_nodes = level.candidates.shape
    num_cores = binned.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        trees, num_cores, math.ceil(num_cores * trees * num_nodes / _MIN_TASK_NODES)
    )
    use_subtraction = isinstance(level, SiblingSubtractionLevel)
    counts = binned.mapInArrow(
        level.count, _SIBLING_HISTOGRAM_SCHEMA if use_subtraction else _HISTOGRAM_SCHEMA
    )
    by_tree = (
        (counts if parent_histograms is None else counts.unionByName(parent_histograms))
        .repartition(num_tasks, "tree")
        .groupBy("tree")
    )
    split_rows = by_tree.applyInArrow(
        choose_splits,
        (
            f"{_BEST_SPLIT_SCHEMA}, counts binary"
            if use_subtraction
            else _BEST_SPLIT_SCHEMA
        ),
    )
    histograms = None
    if use_subtraction and not level.is_last:
        split_rows = materialize(split_rows)
        histograms = split_rows.where("counts IS NOT NULL").selectExpr(
            "tree", "true AS of_parents", "counts"
        )
    split_rows = (
        split_rows.drop("counts")
        .toArrow()
        .sort_by([("tree", "ascending"), ("node", "ascending")])
    )
    splits = _Splits(
        split_rows["feature"].to_numpy().reshape(trees, num_nodes),
        split_rows["last_bin"]
        .to_numpy()
        .reshape(trees, num_nodes)
        .astype(np.min_scalar_type(level.bins)),
        split_rows["sides"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(trees, num_nodes, 2, 2),
    )
    return splits, histograms


def _serialize_tree(
    tree: int,
    splits_by_level: Sequence[_Splits],
    max_depth: int,
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
) -> list[dict]:
    """Serialize one tree in the preorder layout of `forest_trees`: node, left subtree, right subtree."""
    nodes = []
    tree_splits = [
        list(zip(*(field[tree].tolist() for field in splits), strict=True))
        for splits in splits_by_level
    ]

    def add_subtree(depth: int, node: int, weights: Sequence[float]) -> int:
        position = len(nodes)
        cover = weights[0] + weights[1]
        nodes.append(
            {"cover": cover, "p_malicious": weights[1] / cover if cover else 0.0}
        )
        if depth < max_depth and splits_by_level[depth].feature[tree, node] != LEAF:
            feature, last_bin, (left, right) = tree_splits[depth][node]
            nodes[position] |= {
                "feature": features[feature],
                "threshold": thresholds[feature][last_bin],
                "left_child": add_subtree(depth + 1, node, left),
                "right_child": add_subtree(depth + 1, node + 2**depth, right),
            }
        return position

    add_subtree(0, 0, splits_by_level[0].sides[tree, 0].sum(axis=0))
    return nodes
