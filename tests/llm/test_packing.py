import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flowwarden import session
from flowwarden.llm import packing, queries
from flowwarden.llm.kernels import bm25
from flowwarden.llm.kernels.words import (
    NON_WHITESPACE,
    find_runs,
    tokenize_lowercase,
    encode_words,
)
from flowwarden.llm.packing import fill_windows, assemble_sequences, pack_documents
from flowwarden.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.checks import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text

FRAGMENTS = [
    "the",
    "Étre",
    "ß",
    "İ",
    "e\u0301",
    "'s",
    "'",
    ".",
    "?!",
    "7",
    "漢",
    "<|endoftext|>",
    *" \n\u00a0\x1c",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    return TextEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def assert_gapless(pieces, window):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, bounds = encoder.encode(
        pa.array(texts), encode_words(find_runs(pa.array(texts), NON_WHITESPACE))
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_scores_match_bm25_formula():
    rng = random.Random(3)
    texts = ["", *(random_text(rng, rng.randrange(80)) for _ in range(60))]
    term_freqs = [Counter(text.split()) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def score_term(term, tf):
        doc_freq = sum(term in other_tf for other_tf in term_freqs)
        saturation = (
            tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )
        return (
            math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
        )

    index = bm25.Bm25Index(tokenize_lowercase(pa.array(texts)))
    for seed_doc in range(5):
        expected = [
            sum(score_term(term, tf) for term in term_freqs[seed_doc])
            for tf in term_freqs
        ]
        assert index.scores(seed_doc) == pytest.approx(expected, rel=1e-5)


def test_relevance_uses_term_statistics_from_all_shards(spark, word_tokenizer):
    rng = random.Random(27)
    texts = ["", *(random_text(rng, rng.randrange(40)) for _ in range(80))]
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(map(Counter.total, term_freqs)) / len(texts)

    def score_term(term, tf):
        saturation = (
            tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )
        return (
            math.log(1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * saturation
        )

    pieces = rows(
        pack_documents(
            documents(spark, texts), word_tokenizer, 1, window=256, shard_bytes=4_000
        )
    )
    scored_pieces = [piece for piece in pieces if piece["relevance"] is not None]
    expected = [
        sum(
            score_term(term, term_freqs[piece["doc_id"]])
            for term in term_freqs[piece["seed_doc_id"]]
        )
        for piece in scored_pieces
    ]
    assert [piece["relevance"] for piece in scored_pieces] == pytest.approx(
        expected, rel=1e-5
    )
    assert len({piece["sequence_id"] >> 32 for piece in scored_pieces}) > 5
    assert sorted(piece["doc_id"] for piece in pieces if piece["start"] == 0) == list(
        range(len(texts))
    )


def test_text_column_is_shuffled_once(spark, word_tokenizer, monkeypatch, capsys):
    def with_explain(action):
        def wrapper(df, *args):
            df.explain("formatted")
            return action(df, *args)

        return wrapper

    for name in ("fetch", "materialize"):
        monkeypatch.setattr(
            packing, name, with_explain(getattr(session, name)), raising=False
        )
    rng = random.Random(5)
    corpus_df = session.materialize(
        documents(spark, [random_text(rng, 30) for _ in range(40)])
    )
    pack_documents(corpus_df, word_tokenizer, 1, shard_bytes=4_000).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("text#" in columns for columns in exchange_inputs) == 1


@pytest.mark.parametrize("common_terms", [0, 7, 10_000])
def test_null_blank_and_duplicate_rows_are_counted_for_any_common_term_limit(
    spark, as_if_huge, word_tokenizer, monkeypatch, common_terms
):
    monkeypatch.setattr(packing, "COMMON_TERMS", common_terms)
    rng = random.Random(11)
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \t\n",
                *(f"sea {random_text(rng, rng.randrange(30))}" for _ in range(90)),
            ]
        )
    )
    texts[None] = "sea tide tide"
    input_rows = [
        *texts.items(),
        *[(doc_id, texts[doc_id]) for doc_id in (None, 0, 1, 5, 6)] * 3,
    ]
    term_freqs = {
        doc_id: Counter((text or "").split()) for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for doc_id, _ in input_rows for term in term_freqs[doc_id])
    avg_doc_length = sum(term_freqs[doc_id].total() for doc_id, _ in input_rows) / len(
        input_rows
    )

    def score_term(term, tf):
        saturation = (
            tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )
        return (
            math.log(
                1 + (len(input_rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * saturation
        )

    pieces = rows(
        pack_documents(
            make_df(spark, input_rows), word_tokenizer, 1, window=256, shard_bytes=4_000
        )
    )
    scored_pieces = [piece for piece in pieces if piece["relevance"] is not None]
    expected = [
        sum(
            score_term(term, term_freqs[piece["doc_id"]])
            for term in term_freqs[piece["seed_doc_id"]]
        )
        for piece in scored_pieces
    ]
    assert [piece["relevance"] for piece in scored_pieces] == pytest.approx(
        expected, rel=1e-5
    )
    assert len({piece["sequence_id"] >> 32 for piece in scored_pieces}) > 5
    assert Counter(
        piece["doc_id"] for piece in pieces if piece["start"] == 0
    ) == Counter(row[0] for row in input_rows)


def test_broadcast_term_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(packing, "COMMON_TERMS", 5)
    rng = random.Random(8)
    keys = packing._find_common_keys(
        documents(spark, [random_text(rng, 30) for _ in range(200)]), shards=1
    )
    assert len(keys) == 5


def test_null_and_blank_texts_produce_only_end_token(spark, word_tokenizer):
    pieces = rows(
        pack_documents(
            documents(spark, [None, "", " "] * 4), word_tokenizer, 1, shard_bytes=1_000
        )
    )
    assert sorted((piece["doc_id"], piece["length"]) for piece in pieces) == [
        (doc_id, 1) for doc_id in range(12)
    ]


def test_packs_top_unused_neighbours_and_seeds_next_window_with_overflow():
    texts = ["tide moon sea", "oak ash", "moon", "tide moon", "oak elm", "other"]
    pieces = fill_windows(
        bm25.Bm25Index(tokenize_lowercase(pa.array(texts))),
        [4, 3, 3, 3, 9, 1],
        window=10,
    )
    assert [piece[:6] for piece in pieces] == [
        (0, 0, 4, 0, 0, 0),
        (3, 0, 3, 0, 4, 0),
        (2, 0, 3, 0, 7, 0),
        (1, 0, 3, 1, 0, 1),
        (4, 0, 7, 1, 3, 1),
        (4, 7, 2, 2, 0, 4),
        (5, 0, 1, 2, 2, 4),
    ]


def test_each_token_is_packed_exactly_once_regardless_of_partitioning(
    spark, word_tokenizer
):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(60)) for _ in range(60)),
        *["a copied paragraph"] * 40,
    ]
    texts.append(random_text(rng, 20_000))
    input_df = documents(spark, texts).withColumns(
        {"shard": lit("mine"), "topic": lit(None), "ids": lit(1)}
    )
    packed_df = pack_documents(
        input_df, word_tokenizer, end_id=1, window=64, shard_bytes=8_000
    )
    pieces = rows(packed_df)
    reconstructed = defaultdict(list)

    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        reconstructed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    expected_ids = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    )
    assert reconstructed == dict(enumerate(expected_ids))
    sequence_lengths = assert_gapless(pieces, 64)
    assert (
        len({sequence_id >> 32 for sequence_id in sequence_lengths})
        >= sum(length < 64 for length in sequence_lengths.values())
        > 1
    )
    assert {
        row["sequence_id"]: len(row["ids"]) // 4
        for row in rows(assemble_sequences(packed_df))
    } == sequence_lengths
    assert_same_rows(
        rows(pack_documents(input_df.repartition(3), word_tokenizer, 1, 64, 8_000)),
        pieces,
    )


def test_duplicate_rows_exceeding_shard_size_are_all_packed(
    spark, as_if_huge, word_tokenizer
):
    pieces = rows(
        pack_documents(
            make_df(spark, [(None, "sea " * 20)] * 300),
            word_tokenizer,
            1,
            50,
            shard_bytes=3_000,
        )
    )
    assert assert_gapless(pieces, 50).total() == 300 * 21


def test_empty_table_returns_no_pieces(spark, word_tokenizer):
    assert rows(pack_documents(documents(spark, []), word_tokenizer, 1)) == []


def test_query_checksums_match_token_ids_of_all_documents(
    spark, small_traffic, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    pieces = rows(queries.packed_pieces(spark, small_traffic))
    token_ids = {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for row in read_table_rows(small_traffic, "documents")
    }
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids[piece["doc_id"]])
    sequence_lengths = assert_gapless(pieces, 2048)
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 2048 * (len(sequence_lengths) - 1)
    )
