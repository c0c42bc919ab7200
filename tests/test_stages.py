"""Tests for the end-to-end seven-stage pipeline and the CLI."""

import csv
from collections import Counter

import pytest

from flowwarden import cli
from flowwarden.catalog import jobs
from flowwarden.operators.training import ForestSettings
from flowwarden.plans.governance import (
    CUSTOM_FEATURE_HEADERS,
    run_all_stages,
    run_on_chosen_features,
)
from flowwarden.plans.scoring import feature_importance
from flowwarden.sources.models import ModelStore
from flowwarden.stages import sequence
from tests.checks import rows, run_reference_sql, read_stored_report, stored_rows


@pytest.fixture(scope="module")
def finished(spark, traffic, tmp_path_factory):
    output = tmp_path_factory.mktemp("run")
    [summary] = rows(run_all_stages(spark, traffic, output))
    return summary, output


def test_pipeline_reports_are_consistent(finished):
    summary, output = finished
    report_names = (
        "robustness",
        "drift",
        "routing_summary",
        "governance_record",
        "run_status",
    )
    robustness, drift, routing, record, status = (
        read_stored_report(output, name) for name in report_names
    )
    metric_names = ("accuracy", "recall_malicious", "precision_malicious")

    assert robustness["target_features"] == drift["target_features"]
    poisoning_baseline = robustness["poisoning_attack"][0]
    drift_baseline = drift["periods"][0]
    assert [poisoning_baseline[name] for name in metric_names] == [
        drift_baseline[name] for name in metric_names
    ]
    assert (
        len(
            {
                entry["avg_threat_score_before"]
                for entry in robustness["evasion_attack_by_intensity"]
            }
        )
        == 1
    )
    assert record["adversarial_robustness_summary"] == {
        "evasion_rate_at_full_intensity": robustness["evasion_attack_by_intensity"][-1][
            "evasion_rate"
        ],
        "recall_at_10pct_poisoning": robustness["poisoning_attack"][-1][
            "recall_malicious"
        ],
    }
    assert (
        record["drift_status"]["latest_recall"]
        == drift["periods"][-1]["recall_malicious"]
    )
    assert record["drift_status"]["latest_recall"] == summary["latest_recall"]
    assert (
        record["routing_breakdown"]["human_review"] == routing["sent_to_human_review"]
    )
    assert record["human_review_rate_pct"] == routing["pct_requiring_human_review"]
    assert {row["model_version"] for row in stored_rows(output, "decision_log")} == {
        record["model_version_hash"]
    }
    assert (
        record["model"]["deployment_metrics"]
        == read_stored_report(output, "training")["test_metrics"]
    )
    assert record["model"]["trained_at_utc"] <= record["audit_generated_at_utc"]
    low_recall_periods = [
        period["period"]
        for period in drift["periods"]
        if period["recall_malicious"] < 0.75
    ]
    assert [
        trigger["period"] for trigger in record["recent_retraining_triggers"]
    ] == low_recall_periods
    exported = (
        csv.DictReader(file.read_text().splitlines())
        for file in output.glob("exports/decision_log/*.csv")
    )
    assert sorted(int(row["decision_id"]) for file in exported for row in file) == [
        *range(1, summary["test_rows"] + 1)
    ]
    assert (status["state"], list(status["stage_seconds"])) == (
        "finished",
        list(sequence.STAGES),
    )


def test_custom_feature_run_applies_stricter_policy(spark, traffic, tmp_path):
    result = rows(
        run_on_chosen_features(
            spark, traffic, tmp_path, forest=ForestSettings(trees=20)
        )
    )
    test_rows = [row for row in result if row["split"] == "test"]
    class_counts = Counter(row["true_label"] for row in result)
    assert Counter(row["true_label"] for row in test_rows) == {
        label: (n + 4) // 5 for label, n in class_counts.items()
    }
    assert {row["explanation"] for row in result if row["split"] == "train"} == {None}
    assert ModelStore(spark, f"{tmp_path}/models").current().feature_headers == list(
        CUSTOM_FEATURE_HEADERS
    )

    for row in test_rows:
        score = row["threat_score"]
        reasons = {part.split("=")[0] for part in row["explanation"].split(" | ")}
        expected_route = (
            "auto_escalate"
            if score >= 0.9
            else "auto_close" if score <= 0.1 else "human_review"
        )
        assert row["routing_decision"] == expected_route
        assert len(reasons) == 5 and reasons <= {
            header.replace("_", " ") for header in CUSTOM_FEATURE_HEADERS
        }
    confusion = Counter(
        (row["true_label"], row["threat_score"] > 0.5) for row in test_rows
    )
    assert (
        2
        * confusion[1, True]
        / (2 * confusion[1, True] + confusion[0, True] + confusion[1, False])
        >= 0.7
    )


def test_cli_accepts_arbitrary_feature_columns_and_policy_options(spark, tmp_path):
    # Synthetic captures whose column names would cause collisions or invalid SQL if used verbatim.
    headers = ["label", "it's 100%", "split"]
    output = tmp_path / "out"
    (tmp_path / "in").mkdir()
    lines = [
        f"{i},{i % 2 * 50 + i % 7},0,{['BENIGN', 'Flood'][i % 2]}" for i in range(60)
    ]
    (tmp_path / "in" / "own.csv").write_text(
        "\n".join([",".join([*headers, "Label"]), *lines])
    )
    (tmp_path / "in" / "narrow.csv").write_text("label,split,Label\n1,1,BENIGN")
    options = "--trees 5 --reasons 2 --targets 1 --poison-percents 30 --drift-levels 1 0 --retrain-recall 0.4"
    path_args = ["--input", str(tmp_path / "in"), "--output", str(output)]
    assert (
        cli.main(
            [
                "run",
                *path_args,
                *options.split(),
                "--owner",
                "soc",
                "--features",
                *headers,
            ]
        )
        == 0
    )

    robustness, drift, record = (
        read_stored_report(output, name)
        for name in ("robustness", "drift", "governance_record")
    )
    assert [
        row["missing_columns"] for row in stored_rows(output, "rejected_files")
    ] == [["it's 100%"]]
    assert robustness["target_features"] == ["it's 100%"]
    assert [trial["poison_fraction"] for trial in robustness["poisoning_attack"]] == [
        0.3
    ]
    assert [
        (period["drift_level"], period["recall_malicious"])
        for period in drift["periods"]
    ] == [(1, 0), (0, 1)]
    assert (record["model"]["features"], record["accountability"]["model_owner"]) == (
        headers,
        "soc",
    )
    assert (
        record["drift_status"]["retrain_threshold"],
        record["drift_status"]["retrain_recommended"],
    ) == (0.4, False)
    assert {
        row["explanation"].count(" | ") for row in stored_rows(output, "decision_log")
    } == {1}
    assert feature_importance(spark, f"{output}/models").count() == len(headers)


@pytest.mark.parametrize(
    "job",
    [
        "run_all_stages",
        "train_threat_model",
        "cross_validate_forest",
        "robustness_report",
        "adversarial_retraining",
        "retrain_on_trigger",
        "stream_retrain_and_swap",
    ],
)
def test_training_jobs_accept_fit_rows_option(job):
    options = cli._parser().parse_args(
        ["job", job, "--input", "in", "--output", "out", "--fit-rows", "500"]
    )
    assert cli._resolve_arguments(jobs()[job], options)["forest"] == ForestSettings(
        rows_per_class=500
    )


def test_single_stage_run_tolerates_missing_report(spark, awkward, tmp_path):
    run_all_stages(spark, awkward, tmp_path, forest=ForestSettings(trees=5))
    sequence.Workspace(spark, tmp_path).write_report(
        "drift", {"periods": [{"recall_malicious": 0.123}]}
    )
    for file in (tmp_path / "reports").glob("*robustness.json*"):
        file.unlink()

    assert (
        cli.main(
            ["run", "--input", awkward, "--output", str(tmp_path), "--stage", "audit"]
        )
        == 0
    )
    record = read_stored_report(tmp_path, "governance_record")
    assert record["drift_status"]["latest_recall"] == 0.123
    assert set(record["adversarial_robustness_summary"].values()) == {None}


def test_pipeline_completes_on_empty_input(spark, empty):
    [summary] = rows(run_all_stages(spark, empty))
    assert summary["processed_rows"] == summary["decisions_logged"] == 0


def test_pipeline_reports_and_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, caplog
):
    started, failing_stages = [], {"explain"}

    def make_stub_stage(name):
        def stage(*_):
            started.append(name)
            if name in failing_stages:
                raise OSError("broken by the test")

        return stage

    def run(*extra_args):
        started.clear()
        return cli.main(
            ["run", "--input", "captures", "--output", str(tmp_path), *extra_args]
        )

    for name in sequence.STAGES:
        monkeypatch.setitem(sequence.STAGES, name, make_stub_stage(name))
    monkeypatch.setattr(cli, "run_summary", lambda *_: spark.range(1))

    assert (run(), started) == (1, ["ingest", "train", "explain"])
    assert "stage 'explain' failed" in caplog.text
    assert read_stored_report(tmp_path, "run_status")["stage"] == "explain"
    assert (run("--cap", "5"), started) == (
        1,
        ["ingest", "train", "explain"],
    ), "other settings start anew"

    failing_stages.clear()
    assert (run("--cap", "5"), started) == (
        0,
        ["explain", "route", "robustness", "drift", "audit"],
    )
    assert (run("--cap", "5"), started) == (0, list(sequence.STAGES))


def test_job_command_applies_options_and_writes_result(spark, small_traffic, tmp_path):
    path_args = ["--input", small_traffic, "--output", str(tmp_path)]
    assert cli.main(["job", "routing_summary", *path_args, "--high", "0.9"]) == 0
    assert stored_rows(tmp_path, "routing_summary")[0]["high_threshold"] == 0.9


@pytest.mark.parametrize("mistake", [["--trees", "5"], ["--high", "0.1"]])
def test_job_command_rejects_invalid_options(mistake):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["job", "routing_summary", "--input", "in", "--output", "out", *mistake]
        )


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(jobs())
