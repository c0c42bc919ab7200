"""Tests that compare the vectorized forest with reference tree traversal and the Shapley value definition."""

import random
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from flowwarden.features import FEATURES, HEADER_NAMES
from flowwarden.forest import batches, shapley
from flowwarden.forest.arrays import Forest
from flowwarden.forest.batches import ForestBatchScorer
from flowwarden.forest.leaves import Boxes, LeafIndex
from flowwarden.forest.shapley import ShapleyTables, base_value
from flowwarden.forest.walks import TraversalScorer
from flowwarden.operators.scoring import apply_to_features
from tests import builders
from tests.checks import ReferenceForest


def build_forest_and_reference(tmp_path, trees):
    tables = builders.model_tables(trees)
    trees_table = pa.Table.from_pylist(
        tables["forest_trees"], builders.arrow_schema("forest_trees")
    )
    forest = Forest.from_trees(trees_table, [1.0] * len(FEATURES), HEADER_NAMES)
    return forest, ReferenceForest(builders.write_tables(tmp_path, **tables))


def random_flows(rng, count):
    flows = [
        {name: rng.choice([-2, -1, 0, 0.5, 1, 2, 2.5, 3]) for name in FEATURES}
        for _ in range(count)
    ]
    return flows, np.array(
        [[flow[name] for flow in flows] for name in FEATURES], dtype=float
    )


def test_scores_match_reference_with_multiword_leaf_masks_and_multiple_blocks(tmp_path):
    rng = random.Random(3)
    trees = [
        builders.random_tree(rng, 8, stop_chance=rng.choice([0, 0, 0.2, 1]))
        for _ in range(130)
    ]
    forest, reference = build_forest_and_reference(tmp_path, trees)
    flows, matrix = random_flows(rng, 300)
    index = LeafIndex(Boxes.of_forest(forest))

    assert index.scores(matrix).tolist() == [reference.score(flow) for flow in flows]
    assert (
        np.bincount(forest.tree_of(forest.leaves()), index.visits(matrix)) == len(flows)
    ).all()
    assert index.scores(matrix[:, :0]).size == 0


def test_full_trees_with_shared_thresholds_are_scored_without_leaf_masks(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "LeafIndex", None)
    rng = random.Random(4)
    trees = [
        builders.random_tree(rng, 8, stop_chance=stop_prob)
        for stop_prob in [0] * 8 + [0.1, 0.2, 1]
    ]
    forest, reference = build_forest_and_reference(tmp_path, trees)
    flows, matrix = random_flows(rng, 301)
    batch = pa.StructArray.from_arrays(list(matrix), list(FEATURES))
    score_batch = ForestBatchScorer(SimpleNamespace(value=forest.arrays())).scores

    assert score_batch(batch).to_pylist() == [reference.score(flow) for flow in flows]
    assert len(score_batch(batch[:0])) == 0


@pytest.mark.parametrize("depth", [3, 9])
def test_traversal_scorer_is_not_used_for_small_or_very_deep_trees(tmp_path, depth):
    forest, _ = build_forest_and_reference(
        tmp_path, [builders.random_tree(random.Random(0), depth, stop_chance=0)] * 10
    )
    assert not TraversalScorer.suits(forest)


@pytest.mark.parametrize("seed", range(4))
def test_contributions_match_shapley_definition(tmp_path, seed):
    rng = random.Random(seed)
    names = rng.sample(FEATURES, 9)
    skewed_tree = builders.leaf(1.0)
    for name in names[:8]:
        skewed_tree = builders.split(
            name, 2, skewed_tree, builders.leaf(rng.random(), rng.randint(1, 5))
        )
    stump = builders.random_tree(rng, 1, names, stop_chance=0)
    trees = [
        skewed_tree,
        builders.leaf(0.5),
        stump,
        builders.random_tree(rng, 8, names, stop_chance=0.1),
    ]
    forest, reference = build_forest_and_reference(tmp_path, trees)
    flows, matrix = random_flows(rng, 6)

    assert base_value(forest) == pytest.approx(reference.value({}), abs=1e-14)
    for flow, actual in zip(
        flows, ShapleyTables(forest).contributions(matrix).T, strict=True
    ):
        expected = reference.contributions_by_definition(flow)
        assert dict(zip(FEATURES, actual, strict=True)) == pytest.approx(
            expected, abs=1e-14
        )
        assert reference.contributions(flow) == pytest.approx(expected, abs=1e-14)


def test_flows_with_same_subtree_decision_pattern_share_lookups(tmp_path, monkeypatch):
    rng = random.Random(5)
    trees = [
        builders.random_tree(rng, 8, rng.sample(FEATURES, 3), stop_chance=stop_prob)
        for stop_prob in (0, 0, 0.05)
    ]
    forest, reference = build_forest_and_reference(tmp_path, trees)
    flows, matrix = random_flows(rng, 3_000)
    add_branch = ShapleyTables._add_branch
    lookup_counts = []

    def add_branch_spy(tables, sums, end, case):
        lookup_counts.append(len(case))
        add_branch(tables, sums, end, case)

    monkeypatch.setattr(ShapleyTables, "_add_branch", add_branch_spy)
    tables = ShapleyTables(forest)
    contributions = tables.contributions(matrix)
    assert np.mean(lookup_counts) < len(flows) / 4
    assert dict(zip(FEATURES, contributions[:, 0], strict=True)) == pytest.approx(
        reference.contributions(flows[0]), abs=1e-14
    )
    for size in (0, 1, 70):
        assert np.array_equal(
            tables.contributions(matrix[:, :size]), contributions[:, :size]
        )

    monkeypatch.setattr(shapley, "_HASH_MULTIPLIER", np.uint64(0))
    assert np.array_equal(
        tables.contributions(matrix), contributions
    ), "patterns that share a slot are told apart"

    monkeypatch.setattr(shapley, "_LEAST_BRANCHES", np.inf)
    assert (
        np.abs(ShapleyTables(forest).contributions(matrix) - contributions).max()
        < 1e-14
    )


def test_concatenated_batches_keep_results_aligned_with_rows(spark):
    def with_batch_size(flows):
        return pa.StructArray.from_arrays(
            [flows.field("id"), np.full(len(flows), len(flows))], ["id", "size"]
        )

    result_col = apply_to_features(
        with_batch_size, ["id"], "id bigint, size bigint", joined=True
    )
    aligned_df = (
        spark.range(0, 95_000, numPartitions=1)
        .withColumn("found", result_col)
        .filter("id = found.id")
    )
    assert dict(aligned_df.groupBy("found.size").count().collect()) == {
        40_000: 80_000,
        15_000: 15_000,
    }


def test_single_leaf_trees_have_zero_contributions(tmp_path):
    forest, _ = build_forest_and_reference(
        tmp_path, [builders.leaf(0.25), builders.leaf(0.75)]
    )
    _, matrix = random_flows(random.Random(0), 3)
    assert base_value(forest) == 0.5
    assert not ShapleyTables(forest).contributions(matrix).any()


def test_shapley_tables_reject_trees_exceeding_max_depth(tmp_path):
    forest, _ = build_forest_and_reference(
        tmp_path, [builders.random_tree(random.Random(0), 9, stop_chance=0)]
    )
    with pytest.raises(ValueError, match="depth"):
        ShapleyTables(forest)


def test_task_scores_and_explains_without_library_installed(tmp_path):
    forest, _ = build_forest_and_reference(
        tmp_path, [builders.split("idle_mean", 1, builders.leaf(0), builders.leaf(1))]
    )
    task = ForestBatchScorer(SimpleNamespace(value=forest.arrays())), pa.array(
        [builders.features(2.0)]
    )
    worker_script = """
import pickle, sys
sys.modules["flowwarden"] = None
forest, flows = pickle.load(sys.stdin.buffer)
print(forest.scores(flows)[0], forest.explanations(flows, 1)[0])
"""
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=cloudpickle.dumps(task)
    )
    assert output.decode().strip() == "1.0 Idle Mean=2.0 increased risk"
