"""Streams fed in several deliveries, stopped and restarted in between."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path
from threading import Event
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from flowwarden.operators.training import ForestSettings
from flowwarden.sources import files, ledger
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import SCHEMAS
from flowwarden.sources.workspace import Workspace
from flowwarden.streaming import retraining, scoring
from flowwarden.streaming.cutoff import stream_late_cutoff
from flowwarden.streaming.monitoring import (
    stream_quality_monitor,
    stream_retrain_trigger,
)
from flowwarden.streaming.retraining import RecallCheck, stream_retrain_and_swap
from flowwarden.streaming.review import stream_review_queue
from flowwarden.streaming.runner import Pace
from tests import builders
from tests.builders import START, alert, verdict, write_backfill, write_tables
from tests.checks import (
    ReferenceForest,
    assert_matches_sql,
    rows,
    run_reference_sql,
    read_table_rows,
)


def fail_after_first_commit(monkeypatch, run):
    """Let a stream store part of a micro-batch's output and fail before it records its progress."""
    write_text = files.write_text

    def write_then_fail(*arguments):
        write_text(*arguments)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(files, "write_text", write_then_fail)
        run()


@contextmanager
def running(spark, job, *arguments):
    """Keep a stream running in another thread, and give its future."""
    with ThreadPoolExecutor() as pool:
        try:
            yield pool.submit(job, spark, *arguments, pace=Pace("1 second"))
        finally:
            for query in spark.streams.active:
                query.stop()


def wait_until(condition):
    deadline = monotonic() + 120
    while not condition():
        assert monotonic() < deadline, "the stream did not get there in time"
        sleep(0.2)


@pytest.mark.parametrize(
    "job",
    [
        scoring.stream_score_route,
        stream_quality_monitor,
        stream_retrain_trigger,
        stream_review_queue,
    ],
)
def test_order_file_age_batch_boundaries_and_a_stop_do_not_matter(
    spark, tmp_path, monkeypatch, awkward_rows, job
):
    monkeypatch.setattr(ledger, "SNAPSHOT_EVERY", 2)
    data_dir = write_tables(
        tmp_path / "in", **{name: awkward_rows[name] for name in builders.MODEL_TABLES}
    )
    tables = {
        name: awkward_rows[name] for name in ("flows", "alerts", "analyst_verdicts")
    }
    shuffled = {
        name: random.Random(2).sample(table, len(table))
        for name, table in tables.items()
    }

    def deliver(part):
        write = write_backfill if part == 2 else write_tables
        write(data_dir, **{name: table[part::3] for name, table in shuffled.items()})

    def run():
        return job(spark, data_dir, tmp_path / "out", pace=Pace(files_per_batch=1))

    deliver(0)
    assert_matches_sql(run(), job.__name__, data_dir)
    deliver(1)
    fail_after_first_commit(monkeypatch, run)
    deliver(2)
    assert_matches_sql(run(), job.__name__, data_dir)
    assert_matches_sql(run(), job.__name__, data_dir)


def test_state_is_kept_on_disk_without_changing_the_session(
    spark, small_traffic, tmp_path
):
    settings = spark.conf.getAll
    stream_quality_monitor(spark, small_traffic, tmp_path, Pace(state_partitions=3))
    assert {
        path.name
        for path in tmp_path.glob("checkpoints/quality_monitor/state/0/[0-9]*")
    } == {"0", "1", "2"}
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints" / "quality_monitor" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == settings


def test_late_detections_withdraw_a_trigger(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", alerts=[alert(1, hours=0.5, predicted_label=0)]
    )
    [trigger] = rows(stream_retrain_trigger(spark, data_dir, tmp_path))
    assert trigger["window_end"] == START + timedelta(hours=1)

    write_tables(
        data_dir, alerts=[alert(alert_id, delay_hours=900) for alert_id in (2, 3, 4)]
    )
    assert rows(stream_retrain_trigger(spark, data_dir, tmp_path)) == []


def test_a_verdict_may_precede_its_alert_and_a_redelivery_does_not_reopen(
    spark, tmp_path
):
    def deliver(alert_ids, verdicts):
        alerts = [alert(alert_id, threat_score=0.5) for alert_id in alert_ids]
        data_dir = write_tables(
            tmp_path / "in", alerts=alerts, analyst_verdicts=verdicts
        )
        return sorted(
            row["alert_id"]
            for row in rows(stream_review_queue(spark, data_dir, tmp_path))
        )

    assert deliver([1, 2], [verdict(1, 3, "benign"), verdict(2, 2, "unsure")]) == [1, 2]
    assert deliver([3], [verdict(3, 1, "malicious")]) == [2]
    assert deliver([1, 2], []) == [2]


def test_a_closed_day_never_changes(spark, tmp_path, monkeypatch):
    def first_day():
        [day] = rows(
            stream_late_cutoff(spark, tmp_path / "in", tmp_path).filter(
                f"alert_day = '{START.date()}'"
            )
        )
        return (
            day["is_closed"],
            day["on_time_alerts"],
            day["late_alerts"],
            day["recall_malicious"],
        )

    write_tables(
        tmp_path / "in",
        alerts=[alert(1), alert(2, delay_hours=71.9, predicted_label=0)],
    )
    assert first_day() == (False, 2, 0, 0.5)

    write_tables(tmp_path / "in", alerts=[alert(1), alert(3, delay_hours=72)])
    fail_after_first_commit(monkeypatch, first_day)
    assert first_day() == (True, 2, 1, 0.5)

    held_up_on_the_way = alert(4, delay_hours=1)
    write_backfill(
        tmp_path / "in", alerts=[alert(1), alert(3, delay_hours=72), held_up_on_the_way]
    )
    assert first_day() == (True, 2, 2, 0.5)
    set_aside = (
        Workspace(spark, tmp_path).ledger("late_alerts", SCHEMAS["alerts"]).read()
    )
    assert sorted(row["alert_id"] for row in rows(set_aside)) == [3, 4]


def test_a_backlog_closes_no_day_early_and_every_alert_is_accounted_for(
    spark, tmp_path, awkward_rows
):
    alerts = random.Random(3).sample(
        awkward_rows["alerts"], len(awkward_rows["alerts"])
    )
    for part in range(3):
        data_dir = write_tables(tmp_path / "in", alerts=alerts[part::3])
    days = stream_late_cutoff(spark, data_dir, tmp_path, pace=Pace(files_per_batch=1))

    assert_matches_sql(days, "stream_late_cutoff", data_dir)
    on_time, late, undated = (
        days.groupBy().sum("on_time_alerts", "late_alerts", "undated_alerts").first()
    )
    assert on_time + late + undated == len({row["alert_id"] for row in alerts})
    set_aside = (
        Workspace(spark, tmp_path).ledger("late_alerts", "outcome string").read()
    )
    assert Counter(row["outcome"] for row in rows(set_aside)) == {
        "late": late,
        "undated": undated,
    }


def test_a_time_in_the_future_closes_nothing_and_an_alert_reads_only_its_own_day(
    spark, tmp_path
):
    from_the_future = alert(2, hours=24, received_ts=datetime(2999, 1, 1))
    data_dir = write_tables(tmp_path / "in", alerts=[alert(1), from_the_future])
    stream_late_cutoff(spark, data_dir, tmp_path)

    # The other day's stored ids are ruined on purpose, so reading them would fail.
    [other_day] = tmp_path.glob(
        f"data/alert_arrivals.parquet/*={from_the_future['alert_ts'].date()}/*/*.parquet"
    )
    other_day.write_text("ruined")
    write_tables(data_dir, alerts=[alert(1), alert(3)])
    first_day = (
        stream_late_cutoff(spark, data_dir, tmp_path).orderBy("alert_day").first()
    )
    assert (first_day.is_closed, first_day.on_time_alerts, first_day.late_alerts) == (
        False,
        2,
        0,
    )


def test_a_running_stream_closes_days_without_being_restarted(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", alerts=[alert(1), alert(2, hours=100)])
    closings = Workspace(spark, tmp_path).ledger("closing_clock", "from_batch bigint")
    with running(spark, stream_late_cutoff, data_dir, tmp_path) as stream:
        wait_until(lambda: closings.has(0))
        write_tables(data_dir, alerts=[alert(3)])
        wait_until(lambda: closings.has(1))
    first_day = stream.result().orderBy("alert_day").first()
    assert (first_day.is_closed, first_day.on_time_alerts, first_day.late_alerts) == (
        True,
        1,
        1,
    )


def separable_flows(part):
    """Thirty flows, half of them attacks that any fitted forest catches."""
    return [
        builders.features(i % 2)
        | {"flow_id": i, "received_ts": START, "raw_label": ["BENIGN", "Flood"][i % 2]}
        for i in range(30 * part, 30 * part + 30)
    ]


ALWAYS_BENIGN_MODEL = builders.model_tables([builders.leaf(0.0)])
TINY_FOREST_SETTINGS = ForestSettings(trees=5)


def test_a_single_missed_attack_fails_the_check_and_a_week_without_attacks_does_not():
    start = RecallCheck(0, 0, START.date(), True, START.date(), "first")
    assert (
        start.followed_by(1, "first", START.date(), 1, 0, 0.75).failed_week
        == START.date()
    )
    assert start.followed_by(1, "first", START.date(), 0, 0, 0.75).failed_week is None
    assert start.followed_by(1, "first", START.date(), 4, 3, 0.75).failed_week is None


def test_a_failing_model_is_replaced_and_a_replay_keeps_every_logged_decision(
    spark, tmp_path, monkeypatch
):
    next_week = [
        flow | {"received_ts": START + timedelta(weeks=1)}
        for flow in separable_flows(1)
    ]
    data_dir = write_tables(
        tmp_path / "in", flows=separable_flows(0) + next_week, **ALWAYS_BENIGN_MODEL
    )
    log = Workspace(spark, tmp_path).ledger(
        "adaptive_decisions", scoring.DECISION_SCHEMA
    )

    def run():
        return rows(
            stream_retrain_and_swap(
                spark, data_dir, tmp_path, TINY_FOREST_SETTINGS
            ).orderBy("flow_id")
        )

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patched.setattr(retraining, "retrain", lambda *_: 1 / 0)
        run()
    before_the_fit = rows(log.read().orderBy("flow_id"))
    write_backfill(data_dir, flows=separable_flows(2))
    decisions = run()

    successor, first = ModelStore(spark, f"{tmp_path}/models").models()
    assert [row["model_version"] for row in decisions] == [first.version] * 30 + [
        successor.version
    ] * 60
    assert all(row["predicted_label"] == row["true_label"] for row in decisions[30:])
    logged = rows(log.read().orderBy("flow_id"))
    assert logged[:30] == before_the_fit
    assert all(row["explanation"] and row["logged_at_utc"] for row in logged)


def test_live_decisions_go_on_during_a_slow_fit_that_sees_all_earlier_flows(
    spark, tmp_path, monkeypatch
):
    last_year = builders.features() | {
        "flow_id": -1,
        "received_ts": START - timedelta(weeks=52),
        "raw_label": "BENIGN",
    }
    data_dir = write_tables(
        tmp_path / "in", flows=[last_year, *separable_flows(0)], **ALWAYS_BENIGN_MODEL
    )
    log = Workspace(spark, tmp_path).ledger(
        "adaptive_decisions", scoring.DECISION_SCHEMA
    )
    may_finish = Event()
    finished = Event()
    fitted_on = []
    retrain = retraining.retrain

    def slow_fit(flows, *arguments):
        may_finish.wait(120)
        fitted_on.append(flows.count())
        successor = retrain(flows, *arguments)
        finished.set()
        return successor

    monkeypatch.setattr(retraining, "retrain", slow_fit)
    with running(
        spark, stream_retrain_and_swap, data_dir, tmp_path, TINY_FOREST_SETTINGS
    ) as stream:
        wait_until(lambda: log.has(0))
        write_tables(data_dir, flows=separable_flows(1))
        wait_until(lambda: log.has(1))
        assert not fitted_on
        may_finish.set()
        wait_until(finished.is_set)
        write_tables(data_dir, flows=separable_flows(2))
        wait_until(lambda: log.has(2))

    versions = [
        row["model_version"] for row in rows(stream.result().orderBy("flow_id"))
    ]
    assert [len(list(run)) for _, run in groupby(versions)] == [61, 30]
    assert fitted_on == [31]


def test_the_live_audit_trail_is_numbered_timed_and_explained(
    spark, tmp_path, monkeypatch, awkward_rows
):
    models = {name: awkward_rows[name] for name in builders.MODEL_TABLES}
    flows = awkward_rows["flows"][112:124]
    data_dir = write_tables(tmp_path / "in", flows=flows[:5], **models)

    def run():
        logged = scoring.stream_audit_trail(
            spark, data_dir, tmp_path, pace=Pace(files_per_batch=1)
        )
        return logged.orderBy("decision_id")

    first = rows(run())
    write_tables(data_dir, flows=flows[5:8])
    fail_after_first_commit(monkeypatch, run)
    write_tables(data_dir, flows=[])
    write_backfill(data_dir, flows=flows[8:])
    result = run()
    trail = rows(result)
    forest = ReferenceForest(data_dir)

    assert trail[:5] == first
    assert [row["decision_id"] for row in trail] == list(range(1, 13))
    times = [datetime.fromisoformat(row["logged_at_utc"]) for row in trail]
    assert times == sorted(times) and times[0].utcoffset() == timedelta(0)
    assert {row["flow_id"]: row["explanation"] for row in trail} == {
        f["flow_id"]: forest.explanation(f) for f in flows
    }
    assert_matches_sql(
        scoring.drop_audit_columns(result.drop("decision_id")),
        "stream_score_route",
        data_dir,
    )


def test_a_backlog_is_checked_week_by_week(spark, traffic):
    decisions = rows(
        stream_retrain_and_swap(spark, traffic, forest=ForestSettings(trees=30))
    )
    unchanged = {
        row["flow_id"]: row
        for row in run_reference_sql("stream_score_route", traffic).to_pylist()
    }
    arrival = {
        flow["flow_id"]: flow["received_ts"]
        for flow in read_table_rows(traffic, "flows")
    }
    before = [row for row in decisions if row == unchanged[row["flow_id"]]]
    after = [
        row
        for row in decisions
        if row["model_version"] != unchanged[row["flow_id"]]["model_version"]
    ]

    assert sorted(row["flow_id"] for row in before + after) == sorted(arrival)
    assert max(arrival[row["flow_id"]] for row in before) < min(
        arrival[row["flow_id"]] for row in after
    )
    attacks = [row for row in after if row["true_label"] == 1]
    caught_without_swap = sum(
        unchanged[row["flow_id"]]["predicted_label"] for row in attacks
    )
    assert sum(row["predicted_label"] for row in attacks) > caught_without_swap


def test_a_stream_with_an_interval_runs_until_it_is_stopped(spark, tmp_path):
    models = builders.model_tables([builders.leaf(1.0)])
    data_dir = write_tables(tmp_path / "in", flows=[], **models)
    log = Workspace(spark, tmp_path).ledger("live_decisions", scoring.DECISION_SCHEMA)
    with running(spark, scoring.stream_score_route, data_dir, tmp_path) as stream:
        for count in (1, 2):
            write_tables(data_dir, flows=[builders.features() | {"flow_id": count}])
            wait_until(lambda wanted=count: log.read().count() == wanted)
    assert stream.result().count() == 2
    assert all(row["explanation"] and row["logged_at_utc"] for row in rows(log.read()))
