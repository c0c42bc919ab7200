import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flowwarden.llm import near_duplicates, queries
from flowwarden.llm.components import EDGE_FIELDS, connected_components
from flowwarden.llm.kernels import minhash
from flowwarden.llm.near_duplicates import (
    Forest,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    lower_words,
    random_text,
    run_reference_sql,
)


def reference_components(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [edge for edge in edges if root[edge[0]] != root[edge[1]]]:
        for src, dst in unmerged_edges:
            root[src] = root[dst] = min(root[src], root[dst])
    return root


def reference_near_duplicates(texts, shingle_size):
    tokenized = map(lower_words, texts)
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(1, len(w) - shingle_size + 1))
            if w
        }
        for w in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return list(
        zip(
            map(len, shingle_sets),
            reference_components(range(len(texts)), edges).values(),
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def collect_groups(result_df):
    return [
        (row["n_shingles"], row["component_id"])
        for row in rows(result_df.orderBy("doc_id"))
    ]


def test_lsh_forest_finds_pairs_at_similarity_threshold():
    forest, num_pairs = Forest(shingle_words=1), 2_000
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + 45))
        for pair in range(num_pairs)
        for start in (0, 5)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 1), forest.trees * forest.depth
    )
    hash_matches = (signatures[::2] == signatures[1::2]).reshape(
        num_pairs, forest.trees, forest.depth
    )
    sketches = minhash.compute_sketches(signatures)

    assert abs(hash_matches.mean() - 0.8) < 0.005
    assert hash_matches[:, :, : forest.least_depth].all(axis=2).any(axis=1).all()
    assert (
        minhash.count_mismatches(sketches[::2], sketches[1::2]).max()
        <= forest.most_mismatches
    )


def test_prefix_neighbours_cover_every_leaf_and_stay_linear_for_hot_keys():
    rng = random.Random(6)
    forest = Forest(depth=8, width=4)
    keys = sorted(
        [(rng.randrange(2), *rng.choices([0, 0, 0, 1], k=8)) for _ in range(150)]
        + [(0,) * 9] * 100
    )
    candidate_pairs = {
        pair
        for batch in minhash.find_prefix_neighbours(np.array(keys, np.uint8), forest)
        for pair in zip(*batch)
    }
    for depth in range(forest.least_depth, 9):
        for _, members in itertools.groupby(
            range(len(keys)), lambda row: keys[row][: 1 + depth]
        ):
            bucket = list(members)
            if len(bucket) <= forest.width:
                assert set(itertools.combinations(bucket, 2)) <= candidate_pairs
            elif depth == 8:
                assert set(itertools.pairwise(bucket)) <= candidate_pairs
    assert all(
        keys[left][:4] == keys[right][:4] and right - left <= forest.width
        for left, right in candidate_pairs
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(
    spark, as_if_huge, few_links_per_task
):
    rng = random.Random(7)
    nodes = rng.sample(range(-500, 500), 150)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[61:130]),
    ]
    edges += [*zip(nodes[130::2], nodes[131::2]), edges[0]]
    result_df = connected_components(
        make_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_FIELDS)
    )
    expected = reference_components(nodes, edges)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_large_candidate_group_preserves_cross_block_edges(spark, as_if_huge):
    rng = random.Random(8)
    base_text = random_text(rng, 100)
    long_text = random_text(rng, 30_000)
    revisions = [random_text(rng, 80)]
    for _ in range(12):
        revisions.append(apply_random_edits(rng, revisions[-1], 3))
    texts = [
        *(
            apply_random_edits(rng, base_text, rng.choice([1, 5, 5, 5, 6, 7]))
            for _ in range(70)
        ),
        *[base_text.upper()] * 30,
        *revisions,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 500),
        *(random_text(rng, 30) for _ in range(20)),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), Forest(shingle_words=2, width=4)
    )
    assert collect_groups(result_df) == reference_near_duplicates(texts, 2)


@pytest.mark.parametrize("band_sketches", [2048, 16])
def test_merges_two_dense_clusters_at_similarity_threshold(
    spark, monkeypatch, band_sketches
):
    monkeypatch.setattr(near_duplicates, "BAND_SKETCHES", band_sketches)
    shingle_sets, edges = [], []
    for page, shift in enumerate([554] * 5 + [555]):
        versions = [
            set(range(start, start + 5_000))
            for start in (page * 10_000, page * 10_000 + shift)
        ]
        variants = [
            versions[variant_id % 2] | {page * 10_000 + 9_000 + variant_id}
            for variant_id in range(80)
        ]
        pairs = itertools.combinations(enumerate(variants, len(shingle_sets)), 2)
        edges += [
            (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)
        ]
        shingle_sets += variants
    expected = [
        (5_001, root)
        for root in reference_components(range(len(shingle_sets)), edges).values()
    ]
    texts = [" ".join(map(str, words)) for words in shingle_sets]
    assert len(set(expected)) == 5 + 2
    assert (
        collect_groups(
            find_near_duplicates(documents(spark, texts), Forest(shingle_words=1))
        )
        == expected
    )


def test_long_revision_chain_is_verified_without_straggler_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 64)
    monkeypatch.delattr(near_duplicates, "_straggler_blocks")
    starts = itertools.accumulate(random.Random(24).choices([3] * 30 + [7], k=200))
    texts = [" ".join(f"w{i}" for i in range(start, start + 55)) for start in starts]
    actual = collect_groups(
        find_near_duplicates(documents(spark, texts), Forest(shingle_words=2))
    )
    assert actual == reference_near_duplicates(texts, 2)
    assert 1 < len(set(actual)) < 20


def test_threshold_is_inclusive_and_single_row_partitions_preserve_matches(spark):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        "a b c d",
        "a b c d e",
        "k l m n o p q r s t u v w x y",
        "k l m n o p q r s t u v w x y 1 2 3 4",
    ]
    result_df = find_near_duplicates(
        documents(no_coalesce_spark, texts), Forest(shingle_words=1, trees=4)
    )
    assert collect_groups(result_df) == [(4, 0), (5, 0), (15, 2), (19, 3)]


def test_overlap_filter_excludes_pages_sharing_only_a_template(spark):
    template = random_text(random.Random(9), 100)
    texts = [
        f"{template} " + " ".join(f"own{page}-{i}" for i in range(20))
        for page in range(30)
    ]
    members_df = documents(spark, texts).withColumns(
        {"family": lit(0), "n_shingles": lit(116)}
    )
    assert near_duplicates._filter_by_shingle_overlap(members_df, Forest()).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    corpus_df = make_df(spark, [*input_rows, (5, "one"), (5, "other")]).withColumns(
        {"kept": lit(0), "digest": lit(0)}
    )
    result_df = drop_near_duplicates(corpus_df)
    assert result_df.columns == corpus_df.columns
    assert [row["doc_id"] for row in rows(result_df.orderBy("doc_id"))] == [
        None,
        1,
        3,
        4,
        5,
    ]


def test_empty_table_returns_no_groups(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, small_traffic):
    expected = run_reference_sql("near_duplicate_groups", small_traffic)
    assert_same_rows(
        rows(queries.near_duplicate_groups(spark, small_traffic)), expected
    )
    assert not all(row["kept"] for row in expected)
