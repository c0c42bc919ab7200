"""Tests for ledgers, keyed tables, the model store and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from flowwarden import session
from flowwarden.sources import ledger, models
from flowwarden.sources.models import ModelStore
from flowwarden.sources.tables import create_local_df
from flowwarden.sources.workspace import Workspace
from tests.builders import leaf, model_tables, version_of, write_tables

SCHEMA = "key int, value string"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = Workspace(spark, tmp_path).ledger("log", SCHEMA)
    table.append(create_local_df(spark, [(1, "first")], SCHEMA))
    create_local_df(spark, [(2, "half written")], SCHEMA).write.parquet(
        f"{table.path}/batch=1"
    )
    assert collect_sorted_rows(table.read()) == [(1, "first")]

    table.append(create_local_df(spark, [(2, "second")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "second")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "first")]


def test_append_rejects_stale_batch_id(spark, tmp_path):
    table = Workspace(spark, tmp_path).ledger("log", SCHEMA)
    df = create_local_df(spark, [(1, "kept")], SCHEMA)
    table.append(df, batch=0)
    table.append(df, batch=1)
    with pytest.raises(RuntimeError, match="past batch 0"):
        table.append(df, batch=0)


@pytest.mark.parametrize("batches", [0, 1, 2, 7, 8, 525_600])
def test_next_batch_uses_logarithmic_number_of_probes(batches):
    table = ledger.Ledger.__new__(ledger.Ledger)
    probes = []
    table.has = lambda batch: probes.append(batch) or batch < batches
    assert table.next_batch() == batches
    assert len(probes) <= 2 * batches.bit_length() + 1


def test_long_ledger_reads_from_rollups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "ROLLUP_EVERY", 2)
    table = Workspace(spark, tmp_path).ledger("log", SCHEMA)
    for batch in (0, 1, 2, 2, 3, 4):
        table.append(create_local_df(spark, [(batch, "row")], SCHEMA), batch)
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "from-0",
        "from-2",
        "batch=4",
    }
    for since, before in ((0, 5), (1, 5), (0, 4), (3, 4)):
        assert [
            key for key, _ in collect_sorted_rows(table.read(since, before))
        ] == list(range(since, before))


def test_upserts_survive_compaction_and_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "SNAPSHOT_EVERY", 2)
    table = Workspace(spark, tmp_path).keyed_table("current", SCHEMA, "key")
    expected = {}
    for batch in (0, 1, 2, 2, 3, 4):
        changes = {batch % 3: f"from {batch}", 10 + batch: "new"}
        table.upsert(create_local_df(spark, changes.items(), SCHEMA), batch)
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {"batch=4"}


def test_deleted_key_is_absent_until_upserted_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "SNAPSHOT_EVERY", 2)
    table = Workspace(spark, tmp_path).keyed_table("current", SCHEMA, "key")

    def upsert_and_read(**removed_by_value):
        changes = [
            (ord(value), value, removed) for value, removed in removed_by_value.items()
        ]
        table.upsert(create_local_df(spark, changes, f"{SCHEMA}, removed boolean"))
        return "".join(value for _, value in collect_sorted_rows(table.read()))

    assert upsert_and_read(a=False, b=False, c=False, d=True) == "abc"
    assert upsert_and_read(a=True) == "bc"
    assert upsert_and_read(b=True) == "c"
    assert upsert_and_read(a=False) == "ac"


def test_models_with_same_deployment_time_are_ordered_by_id(spark, awkward):
    assert [model.version for model in ModelStore(spark, awkward).models()] == [
        version_of(i) for i in (3, 2, 1)
    ]


def test_model_copy_is_idempotent_and_reassigns_conflicting_ids(
    spark, awkward, tmp_path
):
    target_tables = model_tables([leaf(0.125)])
    target_tables["model_registry"][0]["artifact"] = b"another model"
    source = ModelStore(spark, awkward)
    target = ModelStore(spark, write_tables(tmp_path, **target_tables))
    target.copy_from(source)
    target.copy_from(source)

    assert sorted(model.model_id for model in target.models()) == [1, 2, 3, 4]
    assert (
        target.trees().select("tree_id").distinct().count()
        == source.trees().count() + 1
    )
    for model in source.models():
        assert (
            target.model(model.version).forest.p_malicious.tolist()
            == model.forest.p_malicious.tolist()
        )


def test_current_model_raises_on_empty_store(spark, tmp_path):
    with pytest.raises(LookupError, match="holds 0 models"):
        ModelStore(spark, str(tmp_path)).current()


def test_rejects_forest_too_large_to_broadcast(spark, awkward, monkeypatch):
    monkeypatch.setattr(models, "MAX_TREES", 3)
    with pytest.raises(ValueError, match="at most 3 trees"):
        ModelStore(spark, awkward).current().batches()


def test_scratch_output_and_checkpoints_use_configured_dir(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert Workspace(spark).location.startswith(shared_dir)
    session.materialize(spark.range(1))
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
