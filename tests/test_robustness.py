import logging
from statistics import fmean

import pytest

from flowwarden.operators.training import ForestSettings
from flowwarden.plans import robustness
from flowwarden.plans.drift import drift_report
from flowwarden.sources.models import ModelStore
from tests import builders
from tests.checks import (
    ReferenceForest,
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_reference_sql,
    read_stored_report,
    stored_rows,
    read_table_rows,
)


@pytest.fixture
def attacks_only(tmp_path, awkward_rows):
    attacks = [row for row in awkward_rows["labeled_flows"] if row["label"] == 1]
    return builders.write_tables(
        tmp_path / "in", **awkward_rows | {"labeled_flows": attacks}
    )


def get_target_features(data_dir):
    return (
        run_reference_sql("benign_reference", data_dir)
        .sort_by("importance_rank")
        .to_pylist()
    )


def get_true_positives(data_dir, model):
    return [
        row
        for row in read_table_rows(data_dir, "labeled_flows")
        if row["label"] == 1 and model.score(row) > 0.5
    ]


@pytest.mark.parametrize(
    "tables", ["small_traffic", "awkward", "attacks_only", "empty"]
)
def test_greedy_evasion(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference = ReferenceForest(data_dir)
    expected = []
    means = {
        target["feature"]: target["benign_mean"]
        for target in get_target_features(data_dir)
    }
    for attack in get_true_positives(data_dir, reference):
        flow, replaced = attack, []
        while reference.score(flow) > 0.5 and len(replaced) < len(means):
            trials = {
                n: flow if mean is None else flow | {n: mean}
                for n, mean in means.items()
                if n not in replaced
            }
            replaced.append(
                min(
                    trials,
                    key=lambda name, trials=trials: round(
                        reference.score(trials[name]), 12
                    ),
                )
            )
            flow = trials[replaced[-1]]
        expected.append(
            {
                "sample_id": attack["sample_id"],
                "score_before": reference.score(attack),
                "rounds": len(replaced),
                "replaced_features": replaced,
                "score_after": reference.score(flow),
                "evaded": reference.score(flow) <= 0.5,
            }
        )
    assert_same_rows(rows(robustness.greedy_evasion(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "job",
    [
        robustness.minimal_evasion_intensity,
        robustness.single_feature_evasion,
        drift_report,
    ],
)
def test_perturbation_is_noop_without_benign_rows(spark, attacks_only, job):
    assert_matches_sql(job(spark, attacks_only), job.__name__, attacks_only)


def test_robustness_report(spark, traffic, tmp_path):
    result = rows(
        robustness.robustness_report(spark, traffic, tmp_path).orderBy(
            "attack", "strength"
        )
    )
    evasion, poisoning = result[:4], result[4:]
    reference = ReferenceForest(traffic)
    targets = get_target_features(traffic)
    attacks = get_true_positives(traffic, reference)

    assert [row["strength"] for row in result] == [
        0.25,
        0.5,
        0.75,
        1,
        0,
        0.02,
        0.05,
        0.1,
    ]
    for row in evasion:
        weight = row["strength"]
        scores = [
            reference.score(
                a
                | {
                    t["feature"]: a[t["feature"]] * (1 - weight)
                    + t["benign_mean"] * weight
                    for t in targets
                }
            )
            for a in attacks
        ]
        assert (row["rows_attacked"], row["accuracy"]) == (len(attacks), None)
        assert row["samples_that_evaded"] == sum(score <= 0.5 for score in scores)
        assert row["avg_threat_score_after"] == pytest.approx(fmean(scores))

    labels = [row["label"] for row in read_table_rows(traffic, "labeled_flows")]
    train_count = sum(labels.count(label) * 4 // 5 for label in (0, 1))
    assert [row["rows_attacked"] for row in poisoning] == [
        train_count * percent // 100 for percent in (0, 2, 5, 10)
    ]
    assert all(
        row["accuracy"] >= 0.85 and row["evasion_rate"] is None for row in poisoning
    )

    report = read_stored_report(tmp_path, "robustness")
    assert report["target_features"] == [target["header_name"] for target in targets]
    assert [e["evasion_rate"] for e in report["evasion_attack_by_intensity"]] == [
        round(row["evasion_rate"], 3) for row in evasion
    ]
    assert [list(entry) for entry in report["poisoning_attack"]] == 4 * [
        [
            "poison_fraction",
            "n_labels_flipped",
            "accuracy",
            "recall_malicious",
            "precision_malicious",
        ]
    ]


def test_robustness_report_on_edge_cases(spark, awkward, tmp_path):
    assert (
        robustness.robustness_report(
            spark, awkward, tmp_path, ForestSettings(trees=5)
        ).count()
        == 8
    )
    assert_same_rows(
        stored_rows(tmp_path, "evasion_results"),
        run_reference_sql("evasion_sweep", awkward).to_pylist(),
    )


def test_robustness_report_without_true_positives(spark, empty, tmp_path):
    result = rows(robustness.robustness_report(spark, empty, tmp_path))
    assert len(result) == 8
    for row in result:
        assert (
            row["rows_attacked"],
            row["samples_that_evaded"],
            row["avg_threat_score_before"],
        ) == (0, None, None)
    entries = read_stored_report(tmp_path, "robustness")["evasion_attack_by_intensity"]
    assert [list(entry) for entry in entries] == 4 * [["error"]]


def test_adversarially_trained_model_detects_perturbed_attacks(
    spark, traffic, tmp_path
):
    result = rows(
        robustness.adversarial_retraining(spark, traffic, tmp_path).orderBy("intensity")
    )
    labels = [row["label"] for row in read_table_rows(traffic, "labeled_flows")]
    assert [row["intensity"] for row in result] == [0, 0.25, 0.5, 0.75, 1]
    for row in result:
        assert (row["benign_rows"], row["malicious_rows"]) == tuple(
            (labels.count(label) + 4) // 5 for label in (0, 1)
        )
        assert row["recall_malicious"] >= 0.7 and row["false_positive_rate"] <= 0.1

    _, *previous_versions = (
        model.version for model in ModelStore(spark, f"{tmp_path}/models").models()
    )
    assert previous_versions == [
        model.version for model in ModelStore(spark, traffic).models()
    ]


@pytest.mark.parametrize("tables", ["awkward", "attacks_only", "empty"])
def test_adversarial_retraining_reports_every_intensity(spark, request, tables):
    df = robustness.adversarial_retraining(
        spark, request.getfixturevalue(tables), forest=ForestSettings(trees=5)
    )
    assert df.count() == 5


def test_drift_report_writes_report_and_chart_and_logs_warnings(
    spark, small_traffic, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        periods = rows(drift_report(spark, small_traffic, tmp_path).orderBy("period"))
    report = read_stored_report(tmp_path, "drift")

    assert report["target_features"] == [
        target["header_name"] for target in get_target_features(small_traffic)
    ]
    assert len(stored_rows(tmp_path, "drift_chart")) == 3 * len(periods)
    for period, entry in zip(periods, report["periods"], strict=True):
        assert (
            f"{period['period']} calls for retraining" in caplog.text
        ) == period.pop("retrain_trigger")
        assert entry == pytest.approx(period, abs=0.00051)
        assert entry["f1_malicious"] == round(entry["f1_malicious"], 3)
