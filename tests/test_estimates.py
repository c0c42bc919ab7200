"""Tests that compare the approximate jobs with exact results."""

import bisect
import math
import random
from collections import defaultdict

import pytest

from flowwarden.features import FEATURES
from flowwarden.operators import attribution, profiling
from flowwarden.plans.evaluation import approx_roc_auc
from flowwarden.plans.explanation import approx_global_attribution
from flowwarden.plans.ingestion import approx_distinct_flows, approx_feature_quantiles
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import read_table
from tests import builders
from tests.checks import start_of_week, rows, read_table_rows


@pytest.fixture(params=["traffic", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    flows = read_table_rows(data_dir, "flows")
    values_by_feature = {
        name: sorted(
            flow[name] for flow in flows if finite_or_none(flow[name]) is not None
        )
        for name in FEATURES
    }
    estimates = rows(approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 95
    for row in estimates:
        feature_values = values_by_feature[row["feature"]]
        estimate = row["quantile_value"]
        assert row["finite_count"] == len(feature_values)
        if not feature_values:
            assert estimate is None
            continue
        min_rank = bisect.bisect_left(feature_values, estimate) + 1
        max_rank = bisect.bisect_right(feature_values, estimate)
        tolerance = 0.001 * len(feature_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(feature_values) * row["quantile_pct"] / 100
            <= max_rank + tolerance
        )


def test_approx_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    size = 400_000
    flows = spark.range(size, numPartitions=7).selectExpr(
        *[f"id * 7919 % {size} + 1 AS {name}" for name in FEATURES]
    )
    for row in rows(profiling.approx_feature_quantiles(flows)):
        assert row["finite_count"] == size
        assert row["quantile_value"] == pytest.approx(
            size * row["quantile_pct"] / 100, abs=0.001 * size
        )


def test_distinct_flows_are_estimated_within_five_percent(spark, data_dir):
    keys_by_week = defaultdict(list)
    for flow in read_table_rows(data_dir, "flows"):
        keys_by_week[start_of_week(flow["received_ts"])].append(
            (
                *(finite_or_none(flow[n]) for n in FEATURES),
                flow["raw_label"] == "BENIGN",
            )
        )
    estimates = {
        row["week_start"]: row for row in rows(approx_distinct_flows(spark, data_dir))
    }
    assert estimates.keys() == keys_by_week.keys()
    for week, flow_keys in keys_by_week.items():
        assert (
            estimates[week]["flow_count"]
            == len(flow_keys)
            >= estimates[week]["distinct_flows"]
        )
        assert estimates[week]["distinct_flows"] == pytest.approx(
            len(set(flow_keys)), rel=0.05, abs=2
        )


def assert_weekly_auc(spark, data_dir):
    scores_by_week = defaultdict(lambda: ([], []))
    for alert in {
        alert["alert_id"]: alert for alert in read_table_rows(data_dir, "alerts")
    }.values():
        if None not in (
            alert["alert_ts"],
            alert["true_label"],
            finite_or_none(alert["threat_score"]),
        ):
            scores_by_week[start_of_week(alert["alert_ts"])][
                alert["true_label"]
            ].append(alert["threat_score"])
    estimates = {
        row["week_start"]: row for row in rows(approx_roc_auc(spark, data_dir))
    }
    assert estimates.keys() == scores_by_week.keys()
    for week, (benign, malicious) in scores_by_week.items():
        benign.sort()
        u_statistic = (
            sum(
                bisect.bisect_left(benign, score) + bisect.bisect_right(benign, score)
                for score in malicious
            )
            / 2
        )
        expected_auc = (
            pytest.approx(u_statistic / len(benign) / len(malicious), abs=0.003)
            if benign and malicious
            else None
        )
        assert list(estimates[week].values())[1:] == [
            len(malicious),
            len(benign),
            expected_auc,
        ]


def test_weekly_auc(spark, data_dir):
    assert_weekly_auc(spark, data_dir)


def test_weekly_auc_with_tightly_clustered_scores_and_single_class_week(
    spark, tmp_path
):
    rng = random.Random(5)
    scores = [0.5 + (rng.random() + i % 2 * 0.3) * 1e-9 for i in range(20_000)]
    clustered_alerts = [
        builders.alert(i, true_label=i % 2, threat_score=score)
        for i, score in enumerate(scores)
    ]
    assert_weekly_auc(
        spark,
        builders.write_tables(
            tmp_path, alerts=[*clustered_alerts, builders.alert(-1, hours=500)]
        ),
    )


def test_approx_attribution_grows_sample_until_within_tolerance(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(attribution, "_FIRST_SAMPLE_ROWS", 60)
    flows = read_table(spark, data_dir, "flows")
    exact_df = attribution.aggregate_attribution(
        flows, ModelStore(spark, data_dir).current()
    )
    expected = dict.fromkeys(FEATURES) | {
        row["feature"]: row["mean_abs_contribution"] for row in rows(exact_df)
    }

    estimates = rows(approx_global_attribution(spark, data_dir).orderBy("feature"))
    assert {row["flow_count"] for row in estimates} == {flows.count()}
    assert {
        row["feature"]: row["mean_abs_contribution"] for row in estimates
    } == pytest.approx(expected, abs=0.005)
    assert (
        rows(approx_global_attribution(spark, data_dir).orderBy("feature")) == estimates
    )
