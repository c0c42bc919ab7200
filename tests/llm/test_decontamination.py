import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flowwarden.llm import decontamination, queries
from flowwarden.llm.decontamination import (
    remove_spans,
    drop_contaminated,
    find_contamination,
)
from flowwarden.llm.kernels.fm_index import FmIndex, WaveletTree, build_suffix_array
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    lower_words,
    random_text,
    run_reference_sql,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"

symbol_lists = st.lists(st.integers(1, 3) | st.just(70_000), max_size=150)


def reference_search(text, items, window):
    words = lower_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = lower_words(item_text, WORD_PATTERN)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(deadline=None)
@given(symbol_lists)
def test_suffix_array_and_wavelet_ranks_match_brute_force(symbols):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    decoded, ranks = WaveletTree(np.array(terminated)).read(np.arange(len(terminated)))
    assert (decoded.tolist(), ranks.tolist()) == (
        terminated,
        [terminated[:i].count(symbol) for i, symbol in enumerate(terminated)],
    )


@settings(deadline=None)
@given(symbol_lists, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, phrase):
    index = FmIndex(np.array(symbols, int))
    encoded_phrase = np.array(
        [symbol if symbol in symbols else -1 for symbol in phrase]
    )
    [first], [count] = index.search(
        encoded_phrase, np.array([0]), np.array([len(phrase)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 120])
def test_spans_match_reference_search_with_single_or_multiple_blocks(
    spark, as_if_huge, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(rng.randint(3, 9)))
        for item_id in (2, 10, 10, 11, 12, 13, 14)
    ]
    items += [
        (3, None),
        (4, "..."),
        (None, "X"),
        (5, items[0][1]),
        items[0],
        (6, "word word"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(40)) for _ in range(80)),
        generate_text(30_000),
    ]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, items, ITEM_SCHEMA), window=4
    )

    for row, text in zip(
        rows(remove_spans(result_df).orderBy("doc_id")), texts, strict=True
    ):
        word_count, hit_positions, item_ids = reference_search(text, items, 4)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            word_count,
            len(hit_positions),
            item_ids,
        )
        assert [span["start_word"] for span in row["spans"]] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        remaining_words = [
            word
            for pos, word in enumerate(lower_words(text, WORD_PATTERN))
            if pos not in hit_positions
        ]
        assert lower_words(row["text"], WORD_PATTERN) == remaining_words and (
            hit_positions or row["text"] == text
        )


def test_contamination_threshold_is_five_percent_and_windows_do_not_span_documents(
    spark,
):
    passage = random_text(random.Random(2), 13).split()
    texts = [" ".join(passage + ["other"] * count) for count in (247, 248)]
    texts += [" ".join(passage[:7]), " ".join(passage[7:])]
    input_df = make_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")], partitions=1
    )
    conflicting_df = input_df.withColumns(
        {"contaminated": lit("mine"), "Spans": lit(1), "n.hit": lit(2)}
    )
    clean_df = drop_contaminated(
        conflicting_df, make_df(spark, [(1, " ".join(passage))], ITEM_SCHEMA)
    )
    assert_same_rows(rows(clean_df), rows(conflicting_df)[1:])


def test_empty_tables(spark):
    empty_items_df = make_df(spark, [], ITEM_SCHEMA)
    single_item_df = make_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert rows(find_contamination(documents(spark, []), single_item_df)) == []
    [row] = rows(
        find_contamination(
            documents(spark, ["a b"]).withColumn("SPANS", lit(0)), empty_items_df
        )
    )
    assert (row["n_words"], row["spans"], row["contaminated"]) == (2, [], False)


def test_query_matches_reference_sql(spark, small_traffic):
    result = rows(queries.benchmark_overlap(spark, small_traffic))
    assert_same_rows(result, run_reference_sql("benchmark_overlap", small_traffic))
    assert any(row["n_hit"] for row in result)
