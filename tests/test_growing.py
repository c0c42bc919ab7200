"""Tests for forest training above the MLlib row limit, which uses the same algorithm with a compact cache."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, expr

from flowwarden.features import FEATURES, HEADER_NAMES
from flowwarden.forest import histograms, siblings
from flowwarden.operators import growing, training
from flowwarden.operators.scoring import score
from flowwarden.operators.training import ForestSettings, fit_forest, train_and_register
from flowwarden.plans.drift import retrain_on_trigger
from flowwarden.plans.governance import run_all_stages, run_on_chosen_features
from flowwarden.plans.robustness import adversarial_retraining, robustness_report
from flowwarden.plans.training import cross_validate_forest
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table
from flowwarden.streaming.retraining import stream_retrain_and_swap
from tests.checks import assert_same_rows, rows, read_stored_report, read_table_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=20)
TWO_FEATURES = {name: HEADER_NAMES[name] for name in ("flow_duration", "idle_mean")}


@pytest.fixture
def no_mllib(monkeypatch):
    monkeypatch.setattr(training, "RandomForestRegressor", None)


@pytest.fixture
def all_fits_large(monkeypatch, no_mllib):
    monkeypatch.setattr(training, "MLLIB_ROWS", 0)


def noisy_samples(spark, num_rows):
    """Generate synthetic flows with two features of 20 values each and a label that is a noisy function of both."""
    random_exprs = [
        f"double(pmod(xxhash64('{name}', id), 20)) AS {name}"
        for name in (*TWO_FEATURES, "noise")
    ]
    flows_df = spark.range(num_rows).selectExpr("id AS sample_id", *random_exprs)
    return flows_df.withColumn(
        "label", expr("int(flow_duration * idle_mean + 9 * noise > 220)")
    )


def test_large_fit_uses_all_rows_without_mllib_and_releases_cache(spark, no_mllib):
    settings = ForestSettings(
        trees=4, depth=2, feature_headers=tuple(TWO_FEATURES.values())
    )
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    trees = rows(fit_forest(noisy_samples(spark, 150_000), settings=settings).trees())
    roots = [tree["nodes"][0] for tree in trees]
    assert [root["cover"] for root in roots] == pytest.approx([150_000] * 4, rel=0.01)
    assert [root["p_malicious"] for root in roots] == pytest.approx([0.5] * 4, abs=0.01)
    assert (
        len({root["cover"] for root in roots}) == 4
    ), "each tree has its own bootstrap sample"
    assert set(get_cached_rdds()) <= cached_before


def test_tree_matches_mllib_without_random_sampling(spark, monkeypatch):
    monkeypatch.setattr(histograms, "_COPIES", np.ones(2**16, np.uint8))
    monkeypatch.setattr(growing, "_LEAST_TASK_ROWS", 3_000)
    samples_df = noisy_samples(spark, 9_000).withColumn(
        "weight", 0.75 + 0.875 * col("label")
    )
    sizes = dict(samples_df.groupBy("label").count().collect())
    params = {"depth": 8, "min_leaf_rows": 30, "bins": 32}
    model = growing.grow_trees(
        samples_df,
        ["sample_id"],
        list(TWO_FEATURES),
        sizes,
        {0: 0.75, 1: 1.625},
        trees=1,
        seed=1,
        **params,
    )
    vectors_df = VectorAssembler(
        inputCols=list(TWO_FEATURES), outputCol="features"
    ).transform(samples_df)
    tree = DecisionTreeRegressor(
        weightCol="weight", maxDepth=8, minInstancesPerNode=30
    ).fit(vectors_df)
    scored = rows(
        training.GrownForest(spark, model, TWO_FEATURES).score(
            tree.transform(vectors_df).drop("features")
        )
    )

    assert tree.depth == 8 and len(model["nodes"][0]) == tree.numNodes
    assert [row["threat_score"] for row in scored] == pytest.approx(
        [row["prediction"] for row in scored], abs=1e-12
    )


def test_large_fit_is_unchanged_by_storage_and_repartitioning(
    spark, traffic, tmp_path, all_fits_large, monkeypatch
):
    samples_df = read_table(spark, traffic, "labeled_flows")
    store = ModelStore(spark, str(tmp_path))
    settings = ForestSettings(trees=5, depth=4, bins=300)
    fill_values = [0.0] * len(FEATURES)
    fitted = fit_forest(samples_df, settings=settings)
    stored = store.register("test", fitted.trees(), fill_values)
    assert_same_rows(rows(score(samples_df, stored)), rows(fitted.score(samples_df)))

    monkeypatch.setattr(growing, "_LEAST_TASK_ROWS", 500)
    refitted = train_and_register(
        samples_df.repartition(13),
        store,
        "test",
        fill_values=fill_values,
        settings=settings,
    )
    assert refitted.version == stored.version


@pytest.mark.parametrize(
    "kept, depth",
    [("label = 1", 8), ("flow_duration = 9 AND idle_mean = 9", 8), ("true", 0)],
)
def test_trees_without_valid_splits_are_single_leaves(
    spark, all_fits_large, kept, depth
):
    settings = ForestSettings(
        trees=3, depth=depth, feature_headers=tuple(TWO_FEATURES.values())
    )
    trees = rows(
        fit_forest(noisy_samples(spark, 9_000).filter(kept), settings=settings).trees()
    )
    assert [len(tree["nodes"]) for tree in trees] == [1, 1, 1]


def test_bootstrap_counts_are_poisson_and_uncorrelated():
    rng = np.random.default_rng(0)
    draws = rng.integers(-(2**63), 2**63, 200_000)
    multipliers = rng.integers(2**64, size=8, dtype=np.uint64)
    counts = np.array(
        [
            histograms.bootstrap_counts(draws, multiplier | np.uint64(1))
            for multiplier in multipliers
        ]
    )
    assert (np.bincount(counts.ravel()) / counts.size)[:4] == pytest.approx(
        [0.368, 0.368, 0.184, 0.061], abs=0.002
    )
    assert np.corrcoef(counts) == pytest.approx(np.eye(8), abs=0.01)


@pytest.mark.parametrize("depth, bins", [(0, 32), (3, 2), (7, 32), (7, 300)])
def test_block_histograms_match_row_by_row_traversal(monkeypatch, depth, bins):
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 101)
    rng = np.random.default_rng(depth)
    dtype = np.min_scalar_type(bins)
    n_trees = 3
    n_features = 6
    draws = rng.integers(-(2**63), 2**63, 450)
    labels = rng.integers(2, size=450, dtype=np.int8)
    bin_indices = rng.integers(bins, size=(450, n_features), dtype=dtype)
    splits = [
        (
            rng.integers(n_features, size=(n_trees, 2**level)),
            rng.integers(bins, size=(n_trees, 2**level), dtype=dtype),
        )
        for level in range(depth)
    ]
    candidates = rng.integers(n_features, size=(n_trees, 2, 2**depth))
    multipliers = rng.integers(2**64, size=n_trees, dtype=np.uint64) | np.uint64(1)

    flows = pa.record_batch(
        {"draw": draws, "label": labels, "bins": [row.tobytes() for row in bin_indices]}
    )
    blocks = list(
        histograms.row_blocks(
            iter([flows[:0], flows[:60], flows[60:101], flows[101:420], flows[420:]])
        )
    )
    assert [len(block) for block in blocks] == [1] * 5
    assert not list(histograms.row_blocks(iter([flows[:0]])))

    actual = list(
        histograms.TreeLevel(
            splits, candidates, multipliers, np.ones(2), bins, 1
        ).count(iter(blocks))
    )
    for tree in range(n_trees):
        expected = np.zeros((2, 2**depth, 2, bins), np.int64)
        for row, label, count in zip(
            bin_indices, labels, histograms.bootstrap_counts(draws, multipliers[tree])
        ):
            node = 0
            for level, (feature, last_bin) in enumerate(splits):
                node += 2**level * (row[feature[tree, node]] > last_bin[tree, node])
            expected[[0, 1], node, label, row[candidates[tree, :, node]]] += count
        cells = np.flatnonzero(expected)
        assert actual[tree].to_pylist() == [
            {"tree": tree, "cells": list(cells), "counts": list(expected.take(cells))}
        ]


def test_large_fit_passes_read_blocks_instead_of_individual_rows(
    spark, all_fits_large, monkeypatch
):
    original_best_splits = growing._best_splits
    rows_read = []

    def spy_best_splits(binned_df, level):
        rows_read.append(binned_df.count())
        return original_best_splits(binned_df, level)

    monkeypatch.setattr(growing, "_best_splits", spy_best_splits)
    settings = ForestSettings(
        trees=2, depth=2, feature_headers=tuple(TWO_FEATURES.values())
    )
    fit_forest(noisy_samples(spark, 9_000), settings=settings)
    assert rows_read == [1, 1]


@pytest.mark.parametrize(
    "depth, min_leaf_rows, bins, node_rows",
    [(8, 5, 32, 1), (8, 50, 3, 200), (3, 1, 300, 1)],
)
def test_sibling_histogram_subtraction_produces_identical_trees(
    spark, traffic, all_fits_large, monkeypatch, depth, min_leaf_rows, bins, node_rows
):
    monkeypatch.setattr(growing, "_SIBLING_ROWS_PER_NODE", node_rows)
    monkeypatch.setattr(growing, "_LEAST_TASK_ROWS", 1_000)
    monkeypatch.setattr(growing, "SIBLING_BLOCK_ROWS", 701)
    monkeypatch.setattr(siblings, "_ROWS_PER_COMBINATION", 0.05)
    samples_df = read_table(spark, traffic, "labeled_flows")
    settings = ForestSettings(
        trees=7, depth=depth, min_leaf_rows=min_leaf_rows, bins=bins
    )
    model_with_subtraction = fit_forest(samples_df, settings=settings).model
    monkeypatch.setattr(growing, "_MOST_SIBLING_FEATURES", 0)
    assert model_with_subtraction.equals(
        fit_forest(samples_df, settings=settings).model
    )


def test_non_root_passes_count_at_most_half_of_rows(spark, all_fits_large, monkeypatch):
    original_best_splits = growing._best_splits
    row_counts = []

    def spy_best_splits(binned_df, step):
        [tree] = step.level.count(iter(binned_df.toArrow().to_batches()))
        row_counts.append(
            siblings.unpack_counts(tree["counts"][0].as_py(), step.level._shape())[
                0
            ].sum()
        )
        return original_best_splits(binned_df, step)

    monkeypatch.setattr(growing, "_best_splits", spy_best_splits)
    settings = ForestSettings(
        trees=1, depth=3, feature_headers=tuple(TWO_FEATURES.values())
    )
    fit_forest(noisy_samples(spark, 9_000), settings=settings)
    assert len(row_counts) == 3 and row_counts[0] == pytest.approx(9_000, rel=0.05)
    assert all(0 < count <= row_counts[0] / 2 for count in row_counts[1:])


@pytest.mark.parametrize("bins", [32, 300])
def test_chunked_shuffle_preserves_all_rows(bins):
    rng = np.random.default_rng(bins)
    thresholds = [np.arange(bins - 1) + 0.5] * 2
    draws = rng.integers(-(2**63), 2**63, 500)
    labels = rng.integers(2, size=500, dtype=np.int32)
    values = rng.integers(bins, size=(2, 500))
    flows = pa.record_batch(
        [draws, labels, *values.astype(float)], ["draw", "label", *TWO_FEATURES]
    )
    batches = iter([flows[:0], flows[:1], flows[1:]])
    chunks = pa.Table.from_batches(
        histograms.binned_pieces(batches, thresholds, bins, tasks=3)
    )
    assert len(chunks) == 1 + 3

    actual = []
    for task in range(3):
        blocks = histograms.row_blocks(
            iter(chunks.filter(chunks["task"].to_numpy() == task).to_batches()), size=70
        )
        for block_draws, block_labels, bin_indices in histograms.unpack_blocks(
            blocks, bins
        ):
            assert len(block_draws) <= 70 and (block_draws % 3 == task).all()
            actual += zip(block_draws, block_labels, *bin_indices, strict=True)
    assert sorted(actual) == sorted(zip(draws, labels, *values, strict=True))


def test_packed_counts_round_trip_small_and_large_values():
    counts = np.array([[0, 254, 255], [256, 2**40, 1]])
    assert (
        siblings.unpack_counts(siblings.pack_counts(counts), counts.shape).tolist()
        == counts.tolist()
    )


def test_frequent_value_does_not_reduce_threshold_count():
    values = np.array([0.0] * 900 + list(range(1, 101)))
    assert histograms.weighted_quantile_thresholds(
        values, np.ones(1_000), 4
    ).tolist() == [0.5, 1.5, 2.5]
    assert histograms.weighted_quantile_thresholds(
        values[900:], np.ones(100), 4
    ).tolist() == [25.5, 50.5, 75.5]


def test_streaming_model_swap_with_large_fit(spark, traffic, all_fits_large):
    decisions = rows(
        stream_retrain_and_swap(spark, traffic, forest=SMALL_FOREST_SETTINGS)
    )
    assert Counter(row["flow_id"] for row in decisions) == Counter(
        row["flow_id"] for row in read_table_rows(traffic, "flows")
    )
    assert len({row["model_version"] for row in decisions}) >= 2


def test_retraining_with_large_fit_restores_recall(spark, traffic, all_fits_large):
    weeks = rows(retrain_on_trigger(spark, traffic))
    assert weeks and all(
        week["new_recall"] > week["current_recall"] and week["new_precision"] >= 0.6
        for week in weeks
    )


def test_cross_validation_with_large_fits(spark, traffic, all_fits_large):
    folds = rows(cross_validate_forest(spark, traffic, forest=SMALL_FOREST_SETTINGS))
    assert sum(fold["test_rows"] for fold in folds) == len(
        read_table_rows(traffic, "labeled_flows")
    )
    assert len(folds) == 5 and min(fold["f1_malicious"] for fold in folds) >= 0.85


def test_all_stages_with_large_fits(spark, traffic, tmp_path, all_fits_large):
    [summary] = rows(
        run_all_stages(spark, traffic, tmp_path, forest=SMALL_FOREST_SETTINGS)
    )
    assert (
        summary["test_rows"]
        == summary["decisions_logged"]
        == summary["decisions_explained"]
    )
    assert summary["test_f1"] >= 0.75
    unpoisoned_metrics = read_stored_report(tmp_path, "robustness")["poisoning_attack"][
        0
    ]
    test_metrics = read_stored_report(tmp_path, "training")["test_metrics"]
    assert unpoisoned_metrics["accuracy"] == pytest.approx(
        test_metrics["accuracy"], abs=0.00051
    )


def test_large_fits_on_selected_features(spark, traffic, all_fits_large):
    result = rows(
        run_on_chosen_features(spark, traffic, forest=SMALL_FOREST_SETTINGS).filter(
            "split = 'test'"
        )
    )
    confusion = Counter(
        (row["true_label"], row["threat_score"] > 0.5) for row in result
    )
    assert (
        2
        * confusion[1, True]
        / (2 * confusion[1, True] + confusion[0, True] + confusion[1, False])
        >= 0.7
    )
    assert all(
        row["explanation"].count(" risk") == 5
        and "Destination Port" not in row["explanation"]
        for row in result
    )


def test_poisoning_with_large_fits(spark, traffic, all_fits_large):
    poisoned = rows(
        robustness_report(spark, traffic, forest=SMALL_FOREST_SETTINGS).filter(
            "attack = 'poisoning'"
        )
    )
    assert len(poisoned) == 4 and min(row["accuracy"] for row in poisoned) >= 0.85


def test_adversarial_retraining_with_large_fit(spark, traffic, all_fits_large):
    result = rows(adversarial_retraining(spark, traffic))
    assert len(result) == 5
    assert all(
        row["recall_malicious"] >= 0.7 and row["false_positive_rate"] <= 0.1
        for row in result
    )
