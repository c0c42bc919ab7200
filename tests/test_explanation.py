from collections import defaultdict
from operator import itemgetter
from statistics import fmean

import pytest

from flowwarden.features import FEATURES
from flowwarden.plans import explanation
from tests import builders
from tests.checks import (
    ReferenceForest,
    assert_same_rows,
    start_of_week,
    rows,
    read_stored_report,
    stored_rows,
    rank_by_contribution,
    read_table_rows,
)


@pytest.fixture(scope="module")
def plain(awkward):
    return ReferenceForest(awkward)


def test_contributions_match_reference_on_edge_case_rows(spark, awkward, plain):
    actual = {
        (row["sample_id"], row["feature"]): row
        for row in rows(explanation.shapley_contributions(spark, awkward))
    }
    samples = read_table_rows(awkward, "labeled_flows")
    assert len(actual) == len(samples) * len(FEATURES)
    for sample in samples:
        for name, contribution in plain.contributions(sample).items():
            row = actual[sample["sample_id"], name]
            assert row["feature_value"] == sample[name]
            assert row["contribution"] == pytest.approx(contribution, abs=1e-12)


def test_base_value_and_contributions_sum_to_stored_forest_scores(spark, small_traffic):
    reference = ReferenceForest(small_traffic)
    samples = read_table_rows(small_traffic, "labeled_flows")
    contributions = defaultdict(dict)
    base_values = set()
    for row in rows(explanation.shapley_contributions(spark, small_traffic)):
        contributions[row["sample_id"]][row["feature"]] = row["contribution"]
        base_values.add(row["base_value"])

    [base_value] = base_values
    assert base_value == pytest.approx(reference.value({}), abs=1e-12)
    for sample in samples:
        assert base_value + sum(
            contributions[sample["sample_id"]].values()
        ) == pytest.approx(reference.score(sample), abs=1e-12)
    for sample in samples[:3]:
        assert contributions[sample["sample_id"]] == pytest.approx(
            reference.contributions(sample), abs=1e-12
        )


def test_explained_predictions(spark, awkward, plain, tmp_path):
    expected = [
        {
            "sample_id": sample["sample_id"],
            "true_label": sample["label"],
            "predicted_label": int(plain.score(sample) > 0.5),
            "threat_score": plain.score(sample),
            "explanation": plain.explanation(sample),
        }
        for sample in read_table_rows(awkward, "labeled_flows")
    ]
    assert_same_rows(
        rows(explanation.explain_predictions(spark, awkward, tmp_path)), expected
    )

    assert set(FEATURES) < set(stored_rows(tmp_path, "explained_predictions")[0])
    top_predictions = sorted(
        expected, key=lambda row: (-row["threat_score"], row["sample_id"])
    )[:3]
    reported = read_stored_report(tmp_path, "top_predictions")["predictions"]
    get_id_and_explanation = itemgetter("sample_id", "explanation")
    assert list(map(get_id_and_explanation, reported)) == list(
        map(get_id_and_explanation, top_predictions)
    )


def test_explanation_formats_values_ties_and_zero_contributions(spark, tmp_path):
    stumps = [
        builders.split(name, 1, builders.leaf(0), builders.leaf(1))
        for name in ("idle_mean", FEATURES[15])
    ]
    formatted_values = {
        0.25: "0.2",
        0.35: "0.3",
        -0.04: "-0.0",
        0.75: "0.8",
        -1e23: "-99999999999999991611392.0",
    }
    samples = [
        builders.features(value, idle_mean=5) | {"sample_id": i, "label": 0}
        for i, value in enumerate(formatted_values)
    ]
    data_dir = builders.write_tables(
        tmp_path, labeled_flows=samples, **builders.model_tables(stumps)
    )

    explained_df = explanation.explain_predictions(spark, data_dir).orderBy("sample_id")
    assert [row["explanation"] for row in rows(explained_df)] == [
        f"Init Win bytes forward={formatted} decreased risk | Idle Mean=5.0 increased risk"
        f" | Destination Port={formatted} decreased risk"
        for formatted in formatted_values.values()
    ]


def expected_attribution_by(reference, flows, group_column, key_fn):
    groups = defaultdict(list)
    for flow in flows:
        groups[key_fn(flow)].append(reference.contributions(flow))
    return [
        {
            group_column: group,
            "feature": name,
            "mean_contribution": fmean(row[name] for row in contribution_rows),
            "mean_abs_contribution": fmean(abs(row[name]) for row in contribution_rows),
            "top_reason_rows": sum(
                rank_by_contribution(row)[0] == name for row in contribution_rows
            ),
        }
        for group, contribution_rows in groups.items()
        for name in FEATURES
    ]


def test_global_attribution(spark, awkward, plain):
    expected = expected_attribution_by(
        plain, read_table_rows(awkward, "labeled_flows"), "label", itemgetter("label")
    )
    assert_same_rows(rows(explanation.global_attribution(spark, awkward)), expected)


def test_weekly_attack_attribution(spark, awkward, plain):
    attacks = [
        flow
        for flow in read_table_rows(awkward, "flows")
        if flow["raw_label"] != "BENIGN" and flow["flow_ts"]
    ]
    expected = expected_attribution_by(
        plain, attacks, "week_start", lambda flow: start_of_week(flow["flow_ts"])
    )
    assert_same_rows(
        rows(explanation.weekly_attack_attribution(spark, awkward)), expected
    )


def test_missed_attack_reasons(spark, awkward, plain):
    false_negatives = [
        f
        for f in read_table_rows(awkward, "flows")
        if f["raw_label"] != "BENIGN" and plain.score(f) <= 0.5
    ]
    expected = expected_attribution_by(
        plain, false_negatives, "raw_label", itemgetter("raw_label")
    )
    assert expected
    assert_same_rows(rows(explanation.missed_attack_reasons(spark, awkward)), expected)


def test_triage_routes_all_flows_and_queues_uncertain_flows_by_score(
    spark, awkward, plain, tmp_path
):
    flows = read_table_rows(awkward, "flows")
    expected = [
        {
            "flow_id": flow["flow_id"],
            "flow_ts": flow["flow_ts"],
            "threat_score": plain.score(flow),
            "explanation": plain.explanation(flow),
        }
        for flow in flows
        if 0.15 < plain.score(flow) < 0.75
    ]
    assert_same_rows(rows(explanation.triage_flows(spark, awkward, tmp_path)), expected)
    expected_queue = sorted(
        expected, key=lambda row: (-row["threat_score"], row["flow_id"])
    )
    assert stored_rows(tmp_path, "flow_review_queue") == expected_queue
    assert len(stored_rows(tmp_path, "routed_flows")) == len(flows)


@pytest.mark.parametrize(
    "job",
    [
        "explain_predictions",
        "shapley_contributions",
        "global_attribution",
        "triage_flows",
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert rows(getattr(explanation, job)(spark, empty)) == []
