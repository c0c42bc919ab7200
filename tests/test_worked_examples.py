"""Test jobs on small synthetic datasets against manually calculated results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from math import inf, log, nan

import pytest

from flowwarden.catalog import jobs
from flowwarden.features import FEATURES
from tests.builders import (
    HEADER,
    START,
    alert,
    features,
    leaf,
    model_tables,
    split,
    verdict,
    version_of,
    write_tables,
)
from tests.checks import assert_same_rows, rows

ESCALATE = "auto_escalate"
CLOSE = "auto_close"
REVIEW = "human_review"
OLD, NEW = version_of(1), version_of(2)


def at(hours):
    return START + timedelta(hours=hours)


def day(offset):
    return START.date() + timedelta(days=offset)


def flow(port, duration, idle):
    return features(destination_port=port, flow_duration=duration, idle_mean=idle)


# The old model scores every flow as 0.5. The new model imputes missing values with 2 and scores:
#
#   duration     <= 10      (10, 20]   > 20
#   idle <= 1    0          0.5        1
#   idle > 1     0.25       0.75       1
MODEL_TABLES = model_tables(
    [leaf(0.5)],
    [
        split("flow_duration", 10, leaf(0.0, 3), leaf(1.0, 1)),
        split(
            "flow_duration",
            20,
            split("idle_mean", 1, leaf(0.0), leaf(0.5)),
            leaf(1.0, 2),
        ),
    ],
)

# Scores: 0, 0, 1, 0.75, 0.25, 0.5.
FLOWS = [
    flow(*values)
    | {"flow_id": flow_id, "raw_label": label, "flow_ts": START, "received_ts": START}
    for flow_id, (*values, label) in enumerate(
        [
            (80, 5, 0, "BENIGN"),
            (80, 5, 0, "BENIGN"),
            (80, 30, inf, "Flood"),
            (22, 15, 4, "Flood"),
            (22, None, nan, "Scan"),
            (22, 15, 0, None),
        ],
        start=1,
    )
]

# Scores: 0, 0, 0.5, 0.75, 0.5. The benign class means are 4 for flow_duration and 0 for all other features.
SAMPLES = [
    flow(0, duration, idle) | {"sample_id": sample_id, "label": label}
    for sample_id, (duration, idle, label) in enumerate(
        [(0, 0, 0), (0, 0, 0), (12, 0, 0), (15, 4, 1), (18, 0, 1)]
    )
]

FIRST_REASONS = "Idle Mean=1.0 increased risk | Flow Duration=4.0 decreased risk"
LAST_REASONS = "Flow Duration=-2.0 decreased risk | Idle Mean=1.25 increased risk"
ALERTS = [
    alert(
        alert_id,
        hours,
        true_label=y_true,
        predicted_label=y_pred,
        threat_score=score,
        destination_port=port,
        **kw,
    )
    for alert_id, hours, y_true, y_pred, score, port, kw in [
        (1, 0, 1, 1, 0.9, 80, {"explanation": FIRST_REASONS}),
        (2, 1, 0, 1, 0.75, 80, {}),
        (3, 2, 1, 0, 0.5, 80, {}),
        (4, 3, 0, 0, 0.5, 80, {}),
        (4, 3, 0, 0, 0.5, 80, {}),
        (5, 24, 1, 0, 0.15, 22, {}),
        (6, 168, 0, 0, 0.0, 22, {}),
        (7, 169, 1, 1, 0.9, None, {"explanation": LAST_REASONS}),
        (8, 25, None, None, nan, 22, {"alert_ts": None}),
    ]
]
VERDICTS = [
    verdict(1, 3, "malicious", hours=4),
    verdict(2, 4, " Benign ", hours=1),
    verdict(3, 2, "benign", hours=5),
    verdict(4, 7, "unsure", hours=170),
    verdict(5, 3, "benign", hours=30),
]

TWO_PERIODS = [
    {"period": "A", "recall_malicious": 0.75, "accuracy": 0.9},
    {"period": "B", "recall_malicious": 0.5},
]
ROBUSTNESS_SWEEP = {
    "evasion_attack_by_intensity": [{"evasion_rate": 0.1}, {"evasion_rate": 0.6}],
    "poisoning_attack": [
        {"poison_fraction": 0.1, "recall_malicious": recall} for recall in (0.8, 0.7)
    ],
}
REPORTS = [
    {
        "report_id": report_id,
        "run_id": run_id,
        "kind": kind,
        "written_at": at(hours),
        "body": body,
    }
    for report_id, run_id, kind, hours, body in [
        (1, 1, "drift", 1, json.dumps({"periods": TWO_PERIODS})),
        (2, 1, "drift", 2, '{"periods": [{"period": "cut o'),
        (3, 1, "robustness", 1, json.dumps(ROBUSTNESS_SWEEP)),
        (4, 2, "drift", -1, json.dumps([{"recall_malicious": 0.25}, {"period": "Z"}])),
        (5, 2, "robustness", 1, json.dumps({"evasion_attack": {"evasion_rate": 0.3}})),
    ]
]

DECISION_HISTORY = [
    {
        "run_id": run_id,
        "decision_id": decision_id,
        "logged_at_utc": at(hours),
        "threat_score": 0.9,
    }
    | {"explanation": explanation, "routing_decision": route, "model_version": version}
    for run_id, decision_id, hours, explanation, route, version in [
        (1, 1, 0, "why", ESCALATE, NEW),
        (1, 1, 0, "why", ESCALATE, NEW),
        (1, 4, 2, "why", REVIEW, NEW),
        (1, 4, 2, "why", None, "other"),
        (2, 2, 0, " ", ESCALATE, OLD),
    ]
]

CAPTURE_FILES = {
    1: [
        [*HEADER, "Extra"],
        [*"1" * 19, "BENIGN", "5"],
        [*"2" * 19, "Flood", "n/a"],
        [""],
        ["1", "2"],
        [*"x" * 19, "Flood", "5.0"],
    ],
    2: [HEADER[:-1], [*"1" * 19]],
}
CAPTURE_LINES = [
    {"file_id": file_id, "line_no": line_no, "line": ",".join(fields)}
    for file_id, lines in CAPTURE_FILES.items()
    for line_no, fields in enumerate(lines)
]

UNUSED_FEATURES = [
    name for name in FEATURES if name not in ("flow_duration", "idle_mean")
]
CONSTANT_FEATURES = UNUSED_FEATURES[1:]


def cleaned_row(flow_id, port, duration, idle, label, copies):
    return flow_id, *map(float, flow(port, duration, idle).values()), label, copies


def threshold_sweep_row(low, high):
    escalated, false_escalations = (
        (3, 1) if high <= 75 else (2, 0) if high <= 90 else (0, 0)
    )
    closed, missed = (2, 1) if low >= 15 else (1, 0)
    return (
        low,
        high,
        escalated,
        closed,
        8 - escalated - closed,
        false_escalations,
        missed,
    )


EXPECTED = {
    "validate_flow_files": [
        (1, True, [], 5, 1, 1, 1, 2),
        (2, False, ["Label"], 1, None, None, None, None),
    ],
    "screen_capture_columns": [
        *[(name, 1, 2, 0, 1, 1.0) for name in HEADER[:-1]],
        ("Extra", 1, 2, 0, 1, 0.5),
    ],
    # Imputing the medians (15 and 0) makes the last two flows duplicates.
    "clean_flows": [
        cleaned_row(1, 80, 5, 0, label=0, copies=2),
        cleaned_row(3, 80, 30, 0, label=1, copies=1),
        cleaned_row(4, 22, 15, 4, label=1, copies=1),
        cleaned_row(5, 22, 15, 0, label=1, copies=2),
    ],
    "cleaning_counts": [(6, 1, 3, 2, 2, 4, 1, 3)],
    "label_breakdown": [
        ("BENIGN", 0, 2, 0.4),
        ("Flood", 1, 2, 0.4),
        ("Scan", 1, 1, 0.2),
    ],
    "feature_profile": [
        ("destination_port", 0, 0, 0, 6, 22.0, 51.0, 80.0),
        ("flow_duration", 1, 0, 0, 5, 5.0, 15.0, 30.0),
        ("idle_mean", 0, 1, 1, 4, 0.0, 0.0, 4.0),
        *[(name, 0, 0, 0, 6, 0.0, 0.0, 0.0) for name in CONSTANT_FEATURES],
    ],
    "class_weights": [(0, 3, 0.6, 5 / 6), (1, 2, 0.4, 5 / 4)],
    # In the second tree, the impurity decrease is 9/16 for flow_duration and 2/16 for idle_mean.
    "feature_importance": [
        *[
            (1, name, 0.0, rank, rank <= 10)
            for rank, name in enumerate(FEATURES, start=1)
        ],
        (2, "flow_duration", (1 + 9 / 11) / 2, 1, True),
        (2, "idle_mean", (0 + 2 / 11) / 2, 2, True),
        *[
            (2, name, 0.0, rank, rank <= 10)
            for rank, name in enumerate(UNUSED_FEATURES, start=3)
        ],
    ],
    "forest_rules": [
        (1, 1000, 0, None, None, None, 0, 0.5),
        (2, 2000, 1, "flow_duration", 10.0, None, 1, 1.0),
        (2, 2000, 2, "flow_duration", None, 10.0, 1, 0.0),
        (2, 2001, 1, "flow_duration", 20.0, None, 1, 1.0),
        (2, 2001, 3, "flow_duration", None, 20.0, 2, 0.5),
        (2, 2001, 3, "idle_mean", 1.0, None, 2, 0.5),
        (2, 2001, 4, "flow_duration", None, 20.0, 2, 0.0),
        (2, 2001, 4, "idle_mean", None, 1.0, 2, 0.0),
    ],
    "score_by_rules": [
        (n, score, score, True)
        for n, score in enumerate([0.0, 0.0, 1.0, 0.75, 0.25, 0.5], start=1)
    ],
    "leaf_traffic": [
        (2000, 1, 1.0, 3, 3, 1.0),
        (2000, 2, 0.0, 3, 1, 1 / 3),
        (2001, 1, 1.0, 1, 1, 1.0),
        (2001, 3, 0.5, 2, 2, 1.0),
        (2001, 4, 0.0, 3, 1, 1 / 3),
    ],
    "quality_by_port": [
        (80, 3, 1, 0, 0, 2, 1.0, 1.0, 0.0),
        (22, 3, 1, 0, 2, 0, 1 / 3, 1.0, 0.5),
    ],
    "detection_by_attack_type": [
        ("BENIGN", 2, 0, 0.0, 0, 2, 0, 0.0),
        ("Flood", 2, 2, 1.0, 2, 0, 0, 0.875),
        ("Scan", 1, 0, 0.0, 0, 0, 1, 0.25),
        (None, 1, 0, 0.0, 0, 0, 1, 0.5),
    ],
    "compare_model_versions": [
        (1, OLD, 0.6, 0.0, 0.0, 0.0, 0.5, 5, 3),
        (2, NEW, 0.8, 1.0, 0.5, 2 / 3, 5.5 / 6, 2, 0),
    ],
    # The two Flood flows are perturbed from (30, 2) and (15, 4) toward the benign means (4, 0).
    "evasion_by_attack_type": [
        ("Flood", 0.25, 2, 0, 0.0, 0.875, (1 + 0.75) / 2),
        ("Flood", 0.5, 2, 2, 1.0, 0.875, (0.5 + 0.25) / 2),
        ("Flood", 0.75, 2, 2, 1.0, 0.875, (0.5 + 0) / 2),
        ("Flood", 1.0, 2, 2, 1.0, 0.875, 0.0),
    ],
    "drift_routing_impact": [
        *[
            ("Month 0", *counts)
            for counts in [(ESCALATE, 1, 0, 0), (CLOSE, 0, 2, 0), (REVIEW, 1, 1, 0)]
        ],
        *[
            ("Month 1", *counts)
            for counts in [(ESCALATE, 0, 0, 0), (CLOSE, 1, 2, 1), (REVIEW, 1, 1, 1)]
        ],
        *[
            (f"Month {month}", *counts)
            for month in range(2, 7)
            for counts in [(ESCALATE, 0, 0, 0), (CLOSE, 2, 2, 2), (REVIEW, 0, 1, 0)]
        ],
    ],
    # PSI bin proportions, baseline vs. week. flow_duration: .4 .2 .2 .2 0 vs. 0 .4 .4 0 .2.
    # idle_mean: .8 .2 vs. .75 .25. destination_port: 1 0 vs. 0 1.
    "feature_drift": [
        (
            day(0),
            "flow_duration",
            5,
            0.3999 * log(4000) + 2 * 0.2 * log(2) + 2 * 0.1999 * log(2000),
        ),
        (day(0), "idle_mean", 4, 0.05 * log(0.8 / 0.75) + 0.05 * log(0.25 / 0.2)),
        (day(0), "destination_port", 6, 2 * 0.9999 * log(10_000)),
        *[(day(0), name, 6, 0.0) for name in CONSTANT_FEATURES],
    ],
    "reason_frequency": [
        (ESCALATE, "Idle Mean", "increased", 1, 1, 1.0),
        (ESCALATE, "Flow Duration", "decreased", 2, 1, 1.0),
    ],
    # ROC AUC: the four malicious alerts rank above 3, 3, 1.5 (one tie) and 1 of the three benign alerts.
    "evaluate_alerts": [(7, 4 / 7, 2 / 3, 0.5, 4 / 7, 7, 8.5 / 12)],
    "class_report": [
        ("benign", 0.5, 2 / 3, 4 / 7, 3),
        ("malicious", 2 / 3, 0.5, 4 / 7, 4),
        ("accuracy", None, None, 4 / 7, 7),
        ("macro avg", 7 / 12, 7 / 12, 4 / 7, 7),
        ("weighted avg", 25 / 42, 4 / 7, 4 / 7, 7),
    ],
    "roc_curve": [
        (0.9, 2, 0, 0.5, 0.0, 1.0),
        (0.75, 2, 1, 0.5, 1 / 3, 2 / 3),
        (0.5, 3, 2, 0.75, 2 / 3, 0.6),
        (0.15, 4, 2, 1.0, 2 / 3, 2 / 3),
        (0.0, 4, 3, 1.0, 1.0, 4 / 7),
    ],
    "score_calibration": [
        (0, 1, 0.0, 0.0, 0.0),
        (1, 1, 0.15, 1.0, 0.7225),
        (5, 2, 0.5, 0.5, 0.25),
        (7, 1, 0.75, 0.0, 0.5625),
        (9, 2, 0.9, 1.0, 0.01),
    ],
    "review_queue": [(1, 3, 0.5, None), (2, 4, 0.5, None), (3, 8, None, None)],
    "top_alerts": [
        ("all", 1, 1, 0.9, "malicious", FIRST_REASONS),
        ("all", 2, 7, 0.9, "malicious", LAST_REASONS),
        ("all", 3, 2, 0.75, "benign", None),
        ("review", 1, 3, 0.5, "malicious", None),
        ("review", 2, 4, 0.5, "benign", None),
    ],
    "top_alerts_per_port": [
        (80, 1, 1, 0.9, FIRST_REASONS, 4),
        (80, 2, 2, 0.75, None, 4),
        (80, 3, 3, 0.5, None, 4),
        (22, 1, 5, 0.15, None, 2),
        (22, 2, 6, 0.0, None, 2),
    ],
    "threshold_sweep": [
        threshold_sweep_row(low, high)
        for low in range(5, 50, 5)
        for high in range(55, 100, 5)
    ],
    "thresholds_for_risk": [(ESCALATE, 0.9, 2, 0), (CLOSE, 0.0, 1, 0)],
    "threshold_for_capacity": [
        (day(0), 4, 0, 0.5, 0, 1),
        (day(1), 1, 0, 0.15, 0, 1),
        (day(7), 2, 0, 0.0, 0, 0),
    ],
    "analyst_agreement": [
        (ESCALATE, 3, 1, 0.0, 1.0, 0.0),
        (REVIEW, 3, 2, 1.0, 0.5, 0.5),
        (CLOSE, 2, 0, None, None, None),
    ],
    # Alert 3 waits two hours. The verdict on alert 4 predates the alert, so its wait time is clamped to zero.
    "review_backlog": [(day(0), 2, 2, 0, 3600.0), (day(1), 1, 0, 1, None)],
    "unapproved_escalations": [
        (1, 0.9, at(0), 0, "unreviewed"),
        (2, 0.75, at(1), 1, "rejected"),
        (7, 0.9, at(169), 1, "undecided"),
    ],
    "daily_quality_monitor": [
        (day(0), 4, 2, 0.5, 0.5, 0.5, 0.5, 2.5 / 4, True),
        (day(1), 1, 1, 0.0, 0.0, 0.0, 0.0, None, True),
        (day(7), 2, 1, 1.0, 1.0, 1.0, 1.0, 1.0, False),
    ],
    "retrain_episodes": [(day(0), day(1), 2, 3, 2, 0.0)],
    # Scores of 0 account for half of the day's distribution and none of the baseline.
    "score_drift": [(day(7), 2, 0.45, 0.5)],
    "drift_series": [
        (*period, metric, value, 0.75)
        for period, values in [
            ((1, 1, 1, "A"), (0.75, None, 0.9)),
            ((1, 1, 2, "B"), (0.5, None, None)),
            ((4, 2, 1, None), (0.25, None, None)),
            ((4, 2, 2, "Z"), (None, None, None)),
        ]
        for metric, value in zip(
            ("recall_malicious", "precision_malicious", "accuracy"), values
        )
    ],
    "retrain_triggers": [
        (1, 1, 2, "B", 0.5, True, True),
        (4, 2, 1, None, 0.25, True, False),
    ],
    "report_headlines": [
        (1, 3, 1, 0.6, 0.8, "B", 0.5, True),
        (2, 5, 4, 0.3, None, "Z", None, False),
    ],
    "decision_breakdown": [
        (1, ESCALATE, 1, 3, 100 / 3),
        (1, REVIEW, 1, 3, 100 / 3),
        (2, ESCALATE, 1, 1, 0.0),
    ],
    "decision_log_violations": [
        (1, 1, "written_twice", 2),
        (1, 4, "wrong_route", 2),
        (1, 4, "unknown_model", 2),
        (1, 4, "conflicting_rows", 2),
        (2, 2, "no_explanation", 1),
    ],
    "decision_id_gaps": [(1, 2, 3, 2), (2, 1, 1, 1)],
    "model_lineage": [
        (NEW, 2, at(-48), "current", 2, 1, at(0), at(2)),
        (OLD, 1, at(-24), "retired", 1, 1, at(0), at(0)),
        ("other", None, None, "unknown", 1, 1, at(2), at(2)),
    ],
    # Report 4 predates both models, and report 2 contains malformed JSON.
    "model_dossier": [
        (
            1,
            OLD,
            at(-24),
            at(0),
            at(0),
            0.6,
            0.0,
            0.0,
            0.0,
            0.5,
            0,
            0,
            None,
            None,
            1,
            0,
        ),
        (
            2,
            NEW,
            at(-48),
            at(0),
            None,
            0.8,
            1.0,
            0.5,
            2 / 3,
            5.5 / 6,
            1,
            1,
            at(1),
            at(1),
            2,
            1,
        ),
    ],
}


@pytest.fixture(scope="module")
def worked_tables(tmp_path_factory):
    tables = {
        "flows": FLOWS,
        "labeled_flows": SAMPLES,
        "flow_csv_lines": CAPTURE_LINES,
        "alerts": ALERTS,
    }
    tables |= {
        "analyst_verdicts": VERDICTS,
        "report_files": REPORTS,
        "decision_history": DECISION_HISTORY,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables, **MODEL_TABLES)


@pytest.fixture(scope="module")
def outcomes(spark, worked_tables):
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(lambda job: rows(job(spark, worked_tables)), jobs()[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(outcomes, name):
    result = outcomes[name].result()
    assert_same_rows(
        result, [dict(zip(result[0], values, strict=True)) for values in EXPECTED[name]]
    )


def test_capacity_threshold_does_not_split_tied_scores(spark, worked_tables):
    def get_first_day_metrics(capacity_percent):
        daily_df = jobs()["threshold_for_capacity"](
            spark, worked_tables, capacity_percent=capacity_percent
        )
        return tuple(daily_df.orderBy("received_day").first())[2:]

    assert get_first_day_metrics(25) == (1, 0.5, 0, 1)
    assert get_first_day_metrics(50) == (2, 0.0, 2, 0)
