import hashlib
import math
import threading
import time
from collections import Counter

import pytest

from flowwarden.features import FEATURES
from flowwarden.operators import training
from flowwarden.operators.scoring import score
from flowwarden.operators.training import ForestSettings, fit_forest, train_and_register
from flowwarden.operators.trees import ranked_features
from flowwarden.plans.drift import retrain_on_trigger
from flowwarden.plans.training import cross_validate_forest, train_threat_model
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table
from tests import builders
from tests.checks import (
    ReferenceForest,
    assert_same_rows,
    rows,
    run_reference_sql,
    read_stored_report,
    stored_rows,
    read_table_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=20)


def test_trained_model_detects_held_out_attacks_and_is_saved(spark, traffic, tmp_path):
    result = rows(train_threat_model(spark, traffic, tmp_path))
    test_rows = [row for row in result if row["split"] == "test"]
    class_counts = Counter(
        row["label"] for row in read_table_rows(traffic, "labeled_flows")
    )
    assert len(result) == class_counts.total()
    assert Counter(row["true_label"] for row in test_rows) == {
        label: math.ceil(n / 5) for label, n in class_counts.items()
    }
    assert all(
        (row["threat_score"] is None) == (row["split"] == "train") for row in result
    )

    confusion = Counter(
        (row["true_label"], row["predicted_label"]) for row in test_rows
    )
    f1 = 2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    report = read_stored_report(tmp_path, "training")
    assert f1 >= 0.85
    assert report["test_metrics"]["f1_malicious"] == pytest.approx(f1)
    assert report["test_metrics"]["roc_auc"] > 0.95
    assert (report["train_rows"], report["test_rows"]) == (
        len(result) - len(test_rows),
        len(test_rows),
    )
    assert {
        (c["true_label"], c["predicted_label"]): c["alert_count"]
        for c in report["confusion_matrix"]
    } == confusion
    importances = list(report["feature_importances"].values())
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)

    saved_forest = ReferenceForest(f"{tmp_path}/models")
    assert len(saved_forest.trees) == 200
    assert saved_forest.value({}) == pytest.approx(
        0.5, abs=0.01
    ), "both classes weigh the same"
    for row in stored_rows(tmp_path, "predictions"):
        assert saved_forest.score(row) == pytest.approx(row["threat_score"], abs=1e-12)


def test_stored_forest_matches_mllib_model(spark, small_traffic, tmp_path):
    samples_df = read_table(spark, small_traffic, "labeled_flows")
    fitted = fit_forest(samples_df, settings=SMALL_FOREST_SETTINGS)
    ModelStore(spark, str(tmp_path)).register(
        "test", fitted.trees(), [0.0] * len(FEATURES)
    )
    stored = ModelStore(spark, str(tmp_path)).current()

    assert_same_rows(rows(score(samples_df, stored)), rows(fitted.score(samples_df)))
    assert ranked_features(stored) == pytest.approx(
        dict(zip(FEATURES, fitted.model.featureImportances, strict=True))
    )
    [entry] = read_table_rows(tmp_path, "model_registry")
    assert stored.version == hashlib.sha256(entry["artifact"]).hexdigest()[:16]


def test_model_version_is_independent_of_partitioning(spark, traffic, tmp_path):
    samples_df = read_table(spark, traffic, "labeled_flows")
    store = ModelStore(spark, str(tmp_path))
    partitioned_dfs = [
        samples_df.repartition(num_partitions) for num_partitions in (1, 13)
    ]
    versions = {
        train_and_register(df, store, "test", settings=SMALL_FOREST_SETTINGS).version
        for df in partitioned_dfs
    }
    assert len(versions) == len(store.models()) == 1


@pytest.mark.parametrize("labels", [[], [1], [0] * 12, [0, 1] * 4])
def test_training_handles_too_few_or_identical_rows(spark, tmp_path, labels):
    samples = [
        builders.features() | {"sample_id": i, "label": label}
        for i, label in enumerate(labels)
    ]
    data_dir = builders.write_tables(tmp_path, labeled_flows=samples)
    result = rows(train_threat_model(spark, data_dir, forest=SMALL_FOREST_SETTINGS))
    assert len(result) == len(labels)
    assert all(
        0 <= row["threat_score"] <= 1 for row in result if row["split"] == "test"
    )


def test_empty_input_keeps_current_model(spark, small_traffic, empty, tmp_path):
    train_threat_model(spark, small_traffic, tmp_path, ForestSettings(trees=3))
    [deployed] = read_table_rows(f"{tmp_path}/models", "model_registry")
    assert rows(train_threat_model(spark, empty, tmp_path)) == []
    assert read_table_rows(f"{tmp_path}/models", "model_registry") == [deployed]


def test_downsampled_training_respects_row_limit_and_scores_all_test_rows(
    spark, traffic, tmp_path
):
    result = rows(
        train_threat_model(
            spark, traffic, tmp_path, ForestSettings(trees=10, rows_per_class=100)
        )
    )
    class_counts = Counter(
        row["label"] for row in read_table_rows(traffic, "labeled_flows")
    )
    scored = Counter(
        row["true_label"] for row in result if row["threat_score"] is not None
    )
    assert (len(result), scored) == (
        class_counts.total(),
        {label: math.ceil(n / 5) for label, n in class_counts.items()},
    )
    root_covers = [
        nodes[0]["cover"] for nodes in ReferenceForest(f"{tmp_path}/models").trees
    ]
    assert sum(root_covers) / len(root_covers) == pytest.approx(200, rel=0.1)


def test_large_fits_have_limited_concurrency(spark, small_traffic, monkeypatch):
    active_fits, observed_concurrency = [], []

    def tracking_fit(train, settings):
        active_fits.append(train)
        time.sleep(0.1)
        observed_concurrency.append(len(active_fits))
        active_fits.pop()
        return training.FittedForest(spark, None, settings.features)

    monkeypatch.setattr(training, "fit_forest", tracking_fit)
    monkeypatch.setattr(
        training,
        "CONCURRENT_ROWS",
        2 * len(read_table_rows(small_traffic, "labeled_flows")),
    )
    cross_validate_forest(spark, small_traffic)
    assert len(observed_concurrency) == 5 and max(observed_concurrency) <= 2


def test_fits_with_small_per_row_cache_run_concurrently(spark, monkeypatch):
    all_started = threading.Barrier(5, timeout=30)

    def blocking_fit(train, settings):
        all_started.wait()
        return training.FittedForest(spark, None, settings.features)

    monkeypatch.setattr(training, "fit_forest", blocking_fit)
    samples_df = spark.range(600_000).selectExpr(
        "id AS sample_id", "int(id % 2) AS label"
    )
    assert [
        fold["test_rows"] for fold in rows(training.cross_validate(samples_df))
    ] == [120_000] * 5


def test_cross_validation_tests_every_row_once(spark, traffic):
    folds = rows(cross_validate_forest(spark, traffic).orderBy("fold"))
    labels = [row["label"] for row in read_table_rows(traffic, "labeled_flows")]
    assert [fold["fold"] for fold in folds] == [1, 2, 3, 4, 5]
    assert sum(fold["test_rows"] for fold in folds) == len(labels)
    assert sum(fold["malicious_rows"] for fold in folds) == sum(labels)
    assert min(fold["f1_malicious"] for fold in folds) >= 0.85


def test_cross_validation_keeps_empty_folds(spark, tmp_path):
    samples = [
        builders.features(label) | {"sample_id": label, "label": label}
        for label in (0, 1)
    ]
    folds_df = cross_validate_forest(
        spark,
        builders.write_tables(tmp_path, labeled_flows=samples),
        forest=SMALL_FOREST_SETTINGS,
    )
    assert [row["test_rows"] for row in rows(folds_df.orderBy("fold"))] == [
        2,
        0,
        0,
        0,
        0,
    ]


def test_retraining_restores_recall_and_keeps_previous_models(spark, traffic, tmp_path):
    weeks = {
        week["week_start"]: week
        for week in run_reference_sql("measured_drift", traffic).to_pylist()
    }
    trigger_week = min(
        start for start, week in weeks.items() if week["retrain_trigger"]
    )
    result = rows(retrain_on_trigger(spark, traffic, tmp_path))

    assert (
        {row["week_start"] for row in result}
        == {start for start in weeks if start > trigger_week}
        != set()
    )
    for row in result:
        assert row["trigger_week"] == trigger_week
        assert row["current_recall"] == pytest.approx(
            weeks[row["week_start"]]["recall_malicious"]
        )
        assert row["new_recall"] > row["current_recall"] and row["new_precision"] >= 0.6
    latest_version, *previous_versions = (
        model.version for model in ModelStore(spark, f"{tmp_path}/models").models()
    )
    assert previous_versions == [
        model.version for model in ModelStore(spark, traffic).models()
    ]
    assert latest_version not in previous_versions


def test_retraining_is_skipped_without_trigger(spark, tmp_path):
    flows = [
        builders.features()
        | {"flow_id": 1, "flow_ts": builders.START, "raw_label": "Flood"}
    ]
    data_dir = builders.write_tables(
        tmp_path / "in", flows=flows, **builders.model_tables([builders.leaf(1.0)])
    )
    assert rows(retrain_on_trigger(spark, data_dir, tmp_path / "out")) == []
    assert not (tmp_path / "out" / "models").exists()


def test_retraining_handles_edge_case_rows(spark, awkward):
    result = rows(retrain_on_trigger(spark, awkward, forest=SMALL_FOREST_SETTINGS))
    assert result and all(0 <= row["new_recall"] <= 1 for row in result)
