import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flowwarden.llm import token_counts
from flowwarden.llm.token_counts import (
    SegmentCounter,
    apply_edits,
    count_tokens,
    edit_text,
)
from flowwarden.llm.tokenizing import resolve_tokenizer_path
from tests.checks import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text

EDITED_SCHEMA = "doc_id bigint, text string, edits array<struct<start: int, end: int, replacement: string>>"

texts = st.lists(
    st.sampled_from(
        [
            "it",
            "'",
            "s",
            "ll",
            " ",
            " ",
            "\n",
            "\u00a0",
            "\x1c",
            "12",
            ".",
            "漢",
            "。",
            "😀",
        ]
    )
)
text_offsets = st.integers(0, 60)
edits = st.fixed_dictionaries(
    {"start": text_offsets, "end": text_offsets, "replacement": texts.map("".join)}
)


@pytest.fixture(scope="module")
def count_whole():
    """Return a reference counter that encodes the full text with `tokenizers`, using the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(byte_ranks):
    return SegmentCounter(byte_ranks)


@settings(deadline=None, max_examples=300)
@given(texts.map("".join), st.lists(edits, max_size=8), st.sampled_from([1, 3, 8]))
def test_token_count_matches_reference_after_each_edit(
    counter, count_whole, text, text_edits, segment_chars
):
    tree = None
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "SEGMENT_CHARACTERS", segment_chars)
        for edit in text_edits:
            expected = (
                text[: edit["start"]]
                + edit["replacement"]
                + text[max(edit["start"], edit["end"]) :]
            )
            expected_tokens_before = count_whole(text)
            text, tokens, tree, tokens_before, _ = edit_text(
                counter, text, tree, [edit]
            )
            assert (text, tokens, tokens_before) == (
                expected,
                count_whole(expected),
                expected_tokens_before,
            )


def test_token_counts_match_reference_on_edge_case_texts(
    spark, byte_ranks, count_whole
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "ab" * 50_000,
        f"a{' ' * 1_998}b{' ' * 1_100_000}c",
        *EDGE_CASE_TEXTS,
    ]
    counts_df = count_tokens(
        documents(spark, edge_cases).withColumn("n_tokens", lit("mine")), byte_ranks
    )
    assert [row["n_tokens"] for row in rows(counts_df.orderBy("doc_id"))] == list(
        map(count_whole, edge_cases)
    )


def test_persisted_tree_limits_reencoding_to_edited_segments(
    spark, tmp_path, byte_ranks, count_whole
):
    text = random_text(random.Random(22), 30_000)
    input_df = make_df(
        spark,
        [(1, text, [(90_001, 90_020, "[cut]"), (0, 0, "Title\n")])],
        EDITED_SCHEMA,
    )
    count_tokens(input_df, byte_ranks).write.parquet(str(tmp_path / "counted"))
    [row] = rows(apply_edits(spark.read.parquet(str(tmp_path / "counted")), byte_ranks))

    assert row["text"] == f"Title\n{text[:90_001]}[cut]{text[90_020:]}"
    assert (row["n_tokens_before"], row["n_tokens"]) == (
        count_whole(text),
        count_whole(row["text"]),
    )
    assert row["encoded_chars"] < 1_000


def test_rebuilds_stale_or_corrupt_tree(counter, count_whole):
    text, same_length_text = "the weather is fine", "x7 #q zzk 9;; pf ~w"
    other_vocab_counter = SegmentCounter(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    invalid_trees = [
        edit_text(counter, same_length_text, None, [])[2],
        edit_text(other_vocab_counter, text, None, [])[2],
        b"junk",
    ]
    for tree in invalid_trees:
        _, tokens, rebuilt_tree, _, encoded_chars = edit_text(counter, text, tree, [])
        assert (tokens, encoded_chars) == (count_whole(text), len(text))
        assert edit_text(counter, text, rebuilt_tree, [])[4] == 0


def test_handles_edge_case_edits_and_missing_trees(spark, byte_ranks, count_whole):
    cases = [
        (None, [(5, 9, "new")], "new"),
        ("one two", None, "one two"),
        ("one two", [None, (None, 2, "skipped")], "one two"),
        ("one two", [(3, None, "!")] * 2, "one!! two"),
        ("one two", [(-4, 4, None), (99, 0, "s")], "twos"),
        ("one two", [(0, 99, "")], ""),
    ]
    input_df = make_df(
        spark,
        [(None, text, text_edits) for text, text_edits, _ in cases],
        EDITED_SCHEMA,
        partitions=1,
    )
    edited = rows(
        apply_edits(input_df.withColumn("token_tree", lit("mine")), byte_ranks)
    )
    assert [(row["text"], row["n_tokens"]) for row in edited] == [
        (text, count_whole(text)) for *_, text in cases
    ]
    assert (
        rows(
            apply_edits(
                count_tokens(make_df(spark, [], EDITED_SCHEMA), byte_ranks), byte_ranks
            )
        )
        == []
    )
