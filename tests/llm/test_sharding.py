import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from flowwarden.llm import queries
from flowwarden.llm.kernels.differencing import partition
from flowwarden.llm.sharding import shard_manifest, write_shards
from tests.checks import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text


def compute_bin_loads(sizes, bins, initial_loads):
    return [
        load + sum(size for size, bin_id in zip(sizes, bins) if bin_id == i)
        for i, load in enumerate(initial_loads)
    ]


def validate_shard_loads(manifest, texts_by_id):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    loads = Counter()
    for row in manifest:
        text_bytes = (texts_by_id[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[text_bytes].add(row["shard"])
        loads[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6)))
def test_two_bin_imbalance_matches_reference_karmarkar_karp(sizes):
    remaining = sorted([0, *sizes])
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    first_load, second_load = compute_bin_loads(sizes, partition(sizes, [0, 0]), [0, 0])
    assert abs(first_load - second_load) == remaining[0]


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(18).sample(range(1, 10**7), 500)
    initial_loads = [0, 0, 0, 10**7, 3 * 10**7]
    greedy_loads = initial_loads.copy()
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_bin_loads(sizes, partition(sizes, initial_loads), initial_loads)
    assert sum(loads) == sum(greedy_loads)
    assert 10 * (max(loads) - min(loads)) < max(greedy_loads) - min(greedy_loads)


def test_small_groups_across_buckets_offset_skew_from_large_groups(spark, as_if_huge):
    rng = random.Random(19)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(200)) for _ in range(400)),
        random_text(rng, 9_000),
    ]
    texts += [random_text(rng, 120)] * 250 + [random_text(rng, 100)] * 40
    texts_by_id = dict(enumerate(texts)) | {None: "no id"}
    corpus_df = make_df(spark, [*texts_by_id.items(), (20, texts[20])]).withColumns(
        {"size": lit("mine"), "shard": lit(9)}
    )
    manifest = rows(shard_manifest(corpus_df, shards=4))

    *balanced_loads, hot_shard_load = validate_shard_loads(manifest, texts_by_id)
    assert len(manifest) == len(texts) + 2
    assert (
        hot_shard_load == 250 * (len(texts[-41]) + 1)
        and balanced_loads[-1] - balanced_loads[0] < 0.001 * balanced_loads[0]
    )
    assert_same_rows(rows(shard_manifest(corpus_df.repartition(3), shards=4)), manifest)


def test_writes_shards_with_custom_group_key(spark, tmp_path):
    corpus_df = documents(spark, ["text"] * 12).selectExpr(
        "*", "nullif(doc_id % 4, 0) AS site", "'mine' AS shard"
    )
    write_shards(corpus_df, str(tmp_path / "shards"), shards=2, group=col("site"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert dict(written_df.groupBy("shard").count().collect()) == {0: 6, 1: 6}
    assert written_df.select("site", "shard").distinct().count() == 4


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert rows(shard_manifest(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least one shard"):
        shard_manifest(documents(spark, []), shards=0)


def test_query_balances_eight_shards(spark, traffic):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_table_rows(traffic, "documents")
    }
    manifest = rows(queries.balanced_shards(spark, traffic))
    loads = validate_shard_loads(manifest, texts_by_id)
    assert (len(manifest), len(loads)) == (len(texts_by_id), 8) and loads[-1] - loads[
        0
    ] <= 8
    assert {(row["law"], row["grown_shard"]) for row in manifest} == {("bytes", None)}
