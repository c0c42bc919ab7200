"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from flowwarden.catalog import jobs

# Jobs that sort rows globally or within each group.
ORDERING_JOBS = [
    "review_queue",
    "roc_curve",
    "evaluate_alerts",
    "daily_quality_monitor",
    "quality_by_port",
    "score_drift",
    "threshold_for_capacity",
    "decision_id_gaps",
]


@pytest.fixture
def plan_of(spark, small_traffic, capsys):
    def explain_job(name):
        result_df = jobs()[name](spark, small_traffic)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_job


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ORDERING_JOBS)
def test_windows_run_per_slice_or_over_slice_summaries(plan_of, name):
    partition_columns = re.findall(r"windowspecdefinition\((\w+)#", plan_of(name))
    assert "_slice" in partition_columns
    assert all(re.fullmatch(r"_slice|_w\d+", column) for column in partition_columns)


@pytest.mark.parametrize("name", [*ORDERING_JOBS, "thresholds_for_risk"])
def test_ordering_uses_reduced_rows_without_rescanning_input(plan_of, name):
    assert "Scan parquet" not in plan_of(name)


def test_top_alerts_uses_two_scans_in_total(plan_of):
    assert extract_operators(plan_of("top_alerts")).count("Scan") == 2


@pytest.mark.parametrize(
    "name",
    ["threshold_sweep", "label_breakdown", "drift_routing_impact", "feature_drift"],
)
def test_grids_and_totals_avoid_cross_joins(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_of(name))
    )


def test_top_alerts_per_port_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_alerts_per_port"))


@pytest.mark.parametrize(
    ("name", "passes"),
    [("measured_drift", 1), ("score_by_rules", 1), ("evasion_sweep", 2)],
)
def test_forest_uses_one_arrow_udf_evaluation_per_score(plan_of, name, passes):
    operators = extract_operators(plan_of(name))
    assert (operators.count("ArrowEvalPython"), operators.count("BatchEvalPython")) == (
        passes,
        0,
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<alert_id:bigint,true_label:int,predicted_label:int>"
        in plan_of("confusion_matrix")
    )
    assert "EqualTo(label,1)" in plan_of("greedy_evasion")
    assert "EqualTo(kind,drift)" in plan_of("retrain_triggers")
