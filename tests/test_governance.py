import csv
import json
import logging
from datetime import UTC, datetime, timedelta

import pytest

from flowwarden.plans import governance
from flowwarden.sources import files
from flowwarden.sources.workspace import Workspace
from flowwarden.stages.documents import round_floats
from tests.builders import START, alert, leaf, model_tables, version_of, write_tables
from tests.checks import (
    assert_matches_sql,
    rows,
    run_reference_sql,
    read_stored_report,
    stored_rows,
)

MODEL_TABLES = model_tables([leaf(0.5)])


@pytest.mark.parametrize("tables", ["traffic", "awkward", "empty"])
def test_decision_log_assigns_one_id_per_alert_across_reruns(
    spark, request, tmp_path, tiny_pieces, tables
):
    data_dir = request.getfixturevalue(tables)
    governance.audit_decision_log(spark, data_dir, tmp_path)
    log_df = governance.audit_decision_log(spark, data_dir, tmp_path)

    assert log_df.columns[:3] == ["decision_id", "logged_at_utc", "alert_id"]
    assert_matches_sql(log_df.drop("logged_at_utc"), "numbered_decisions", data_dir)
    timestamps = {row["logged_at_utc"] for row in stored_rows(tmp_path, "decision_log")}
    assert len(timestamps) <= 1
    assert all(
        abs(datetime.fromisoformat(ts) - datetime.now(UTC)) < timedelta(minutes=5)
        for ts in timestamps
    )


def test_decision_log_append_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    history = [
        {"run_id": 7, "decision_id": 1, "logged_at_utc": START, "explanation": "kept"}
    ] * 2
    data_dir = write_tables(
        tmp_path / "in",
        decision_history=history,
        alerts=[alert(5), alert(3), alert(3)],
        **MODEL_TABLES,
    )

    def append_decisions():
        appended_rows = rows(governance.append_decision_log(spark, data_dir, tmp_path))
        return sorted(
            (row["run_id"], row["decision_id"], row["alert_id"])
            for row in appended_rows
        )

    def read_ledger():
        ledger = Workspace(spark, tmp_path).ledger(
            "decision_ledger", governance.DECISION_LEDGER_SCHEMA
        )
        return rows(ledger.read().orderBy("run_id", "decision_id"))

    assert append_decisions() == append_decisions() == [(8, 1, 3), (8, 2, 5)]
    snapshot = read_ledger()
    assert [row["explanation"] for row in snapshot[:2]] == ["kept", "kept"]
    assert snapshot[2]["true_label"] == 1 and snapshot[2]["logged_at_utc"] > START

    write_tables(data_dir, alerts=[alert(1, hours=72), alert(2, hours=24), alert(4)])
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            append_decisions()
    assert read_ledger() == snapshot

    assert append_decisions() == [
        (8, 1, 3),
        (8, 2, 5),
        (9, 1, 4),
        (10, 1, 2),
        (11, 1, 1),
    ]
    assert read_ledger()[: len(snapshot)] == snapshot


def test_governance_record_has_nested_sections_and_flags_retraining(
    spark, tmp_path, caplog
):
    drift = json.dumps([{"period": "Month 1", "recall_malicious": 0.5}])
    reports = [
        {
            "report_id": 1,
            "run_id": 1,
            "kind": "drift",
            "written_at": START,
            "body": drift,
        },
        {
            "report_id": 2,
            "run_id": 1,
            "kind": "drift",
            "written_at": START,
            "body": drift[:-2],
        },
    ]
    alerts = [alert(1), alert(2), alert(3, threat_score=None)]
    data_dir = write_tables(
        tmp_path / "in", alerts=alerts, report_files=reports, **MODEL_TABLES
    )
    with caplog.at_level(logging.WARNING):
        governance.governance_record(spark, data_dir, tmp_path)
    record = read_stored_report(tmp_path, "governance_record")

    assert datetime.fromisoformat(
        record["audit_generated_at_utc"]
    ).utcoffset() == timedelta(0)
    assert (record["model_version_hash"], record["human_review_rate_pct"]) == (
        version_of(1),
        33.3,
    )
    assert record["routing_breakdown"] == {
        "auto_escalate": 2,
        "auto_close": 0,
        "human_review": 1,
    }
    assert record["adversarial_robustness_summary"] == {
        "evasion_rate_at_full_intensity": None,
        "recall_at_10pct_poisoning": None,
    }
    assert record["drift_status"] == {
        "latest_period_checked": "Month 1",
        "latest_recall": 0.5,
        "retrain_threshold": 0.75,
        "retrain_recommended": True,
    }
    assert record["accountability"]["approval_required_for_high_impact_actions"] is True
    assert record["governance_flags"][0] in caplog.text


def test_audit_export_is_standard_csv_and_preserves_special_characters(spark, tmp_path):
    # Synthetic explanations covering CSV quoting, escaping and encoding edge cases.
    texts = [
        'a, "b"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        " outer ",
        "   ",
        "\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
    ]
    texts += [
        "#é漢😀\u2028",
        "null",
        "\ufeffmark",
        "a\x00b",
        "long " * 100_000,
        "",
        None,
    ]
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 120_000)
    history = [
        {
            "run_id": -i % 3,
            "decision_id": i,
            "logged_at_utc": dst_gap_ts,
            "threat_score": i / 21,
        }
        | {"explanation": text, "model_version": text}
        for i, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", decision_history=history)
    governance.export_audit_trail(spark, data_dir, tmp_path)
    assert_matches_sql(
        governance.export_audit_trail(spark, data_dir, tmp_path),
        "export_audit_trail",
        data_dir,
    )

    csv.field_size_limit(2**20)
    [path] = tmp_path.glob("exports/audit_trail/*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        exported = list(csv.DictReader(file))
    sorted_history = sorted(
        history, key=lambda row: (row["run_id"], row["decision_id"])
    )
    assert [row["explanation"] for row in exported] == [
        row["explanation"] or "" for row in sorted_history
    ]
    assert {row["logged_at_utc"] for row in exported} == {
        "2025-03-09T02:30:00.120000+00:00"
    }


def test_writes_dossier_per_model_and_full_drift_history(spark, awkward, tmp_path):
    dossiers = rows(governance.model_dossier(spark, awkward, tmp_path))
    current = read_stored_report(tmp_path, f"dossier_{version_of(3)}")
    assert (current["retired_at"], current["deployed_at"]) == (
        None,
        "2025-03-03T00:00:00.000000+00:00",
    )
    assert datetime.fromisoformat(current["written_at_utc"]).utcoffset() == timedelta(0)
    history = stored_rows(tmp_path, "drift_history")
    assert len(history) == len(run_reference_sql("listed_periods", awkward))
    assert (
        sum(row["retrain_trigger"] for row in history)
        == sum(row["trigger_count"] for row in dossiers)
        > 0
    )


def test_round_floats_rounds_half_up():
    assert round_floats({"recall": [0.7495, 0.0625], "rows": 7, "none": None}) == {
        "recall": [0.75, 0.063],
        "rows": 7,
        "none": None,
    }
