from math import nan, nextafter

import pytest

from flowwarden.plans import routing
from flowwarden.plans.scoring import rollback_reroute, score_flows
from flowwarden.policy import Thresholds
from tests.builders import alert, verdict, version_of, write_tables
from tests.checks import rows, read_stored_report, stored_rows


def test_thresholds_are_inclusive_and_null_or_nan_scores_route_to_review(
    spark, tmp_path
):
    scores = [0.15, nextafter(0.15, 1), nextafter(0.75, 0), 0.75, nan, None]
    data_dir = write_tables(
        tmp_path,
        alerts=[alert(i, threat_score=score) for i, score in enumerate(scores)],
    )
    routed = rows(routing.route_alerts(spark, data_dir).orderBy("alert_id"))
    two_reviews = ["human_review"] * 2
    assert [row["routing_decision"] for row in routed] == [
        "auto_close",
        *two_reviews,
        "auto_escalate",
        *two_reviews,
    ]
    assert routed[4]["threat_score"] is None


def test_routing_reports_use_custom_thresholds(spark, tmp_path):
    scored = [
        (0.95, 1),
        (0.95, 1),
        (0.9, 0),
        (0.8, 1),
        (0.5, 0),
        (0.8, None),
        (None, 0),
        (0.4, None),
        (0.1, None),
    ]
    alerts = [
        alert(i, threat_score=score, true_label=label)
        for i, (score, label) in enumerate(scored)
    ]
    routing.route_alerts(
        spark,
        write_tables(tmp_path / "in", alerts=alerts),
        tmp_path,
        Thresholds(0.9, 0.4),
    )

    assert read_stored_report(tmp_path, "routing_summary") == {
        "total_alerts": 9,
        "auto_escalated": 3,
        "auto_closed": 2,
        "sent_to_human_review": 4,
        "pct_requiring_human_review": 44.4,
        "thresholds": {"high": 0.9, "low": 0.4},
        "auto_escalate_accuracy": 0.667,
    }
    head = read_stored_report(tmp_path, "review_queue_head")["alerts"]
    assert [(entry["alert_id"], entry["true_class"]) for entry in head] == [
        (3, "malicious"),
        (5, None),
        (4, "benign"),
    ]


def test_rejects_inverted_thresholds():
    with pytest.raises(ValueError, match="low < high"):
        Thresholds(high=0.2, low=0.8)


def test_upsert_keeps_latest_verdict_per_alert(spark, tmp_path):
    def merge_batch(batch_name, alerts, verdicts):
        data_dir = write_tables(
            tmp_path / batch_name, alerts=alerts, analyst_verdicts=verdicts
        )
        outcomes = rows(
            routing.merge_analyst_verdicts(spark, data_dir, tmp_path / "out").orderBy(
                "alert_id"
            )
        )
        return [
            (row["verdict_id"], row["status"], row["final_label"], row["overturned"])
            for row in outcomes
        ]

    alerts = [alert(1), alert(2, threat_score=0.5), alert(3, threat_score=0.1)]
    first_result = merge_batch("first", alerts, [verdict(10, 1, "benign", hours=5)])
    assert first_result == [
        (10, "reviewed", 0, True),
        (None, "pending", None, False),
        (None, "automatic", 0, False),
    ]

    next_verdicts = [
        verdict(11, 1, "malicious", hours=4),
        verdict(12, 2, " Malicious"),
        verdict(13, 99, "benign"),
    ]
    second_result = merge_batch("second", [], next_verdicts)
    assert second_result == [
        first_result[0],
        (12, "reviewed", 1, False),
        first_result[2],
    ]
    assert merge_batch("repeat", alerts, next_verdicts) == second_result
    assert merge_batch("newer", [], [verdict(14, 1, "malicious", hours=5)])[0] == (
        14,
        "reviewed",
        1,
        False,
    )


def test_repeated_rollback_keeps_one_decision_per_flow(spark, awkward, tmp_path):
    rollback_reroute(spark, awkward, tmp_path)
    rerouted = rows(rollback_reroute(spark, awkward, tmp_path))
    stored = stored_rows(tmp_path, "rollback_decisions")
    report = read_stored_report(tmp_path, "rollback")

    assert len({row["flow_id"] for row in stored}) == len(stored) == len(rerouted) > 0
    assert (report["from_version"], report["to_version"]) == (
        version_of(3),
        version_of(2),
    )
    assert (
        sum(report["before"].values()) == sum(report["after"].values()) == len(stored)
    )
    assert report["changed"] == sum(row["changed"] for row in stored)


def test_scoring_with_rollback_version_matches_rollback_scores(spark, awkward):
    rerouted = rows(rollback_reroute(spark, awkward))
    scored = rows(
        score_flows(spark, awkward, model_version=rerouted[0]["model_version"])
    )
    scores = {row["flow_id"]: row["threat_score"] for row in scored}
    assert all(scores[row["flow_id"]] == row["rollback_score"] for row in rerouted)
