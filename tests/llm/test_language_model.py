import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowwarden.llm import language_model, queries
from flowwarden.llm.kernels import recurrent
from flowwarden.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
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

SYMBOLS, HIDDEN, END = 10, 3, 2


@pytest.fixture
def network():
    base_network = recurrent.GatedNetwork.from_counts(
        np.arange(SYMBOLS, 0, -1), HIDDEN, END, seed=0
    )
    return base_network.with_parameters(
        np.random.default_rng(1).normal(0, 0.7, len(base_network.flat))
    )


def reference_score(network, sequence):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    params = network.named(network.flat)
    state = np.zeros(HIDDEN)
    log_likelihood = 0.0
    for previous, symbol in itertools.pairwise([END, *sequence]):
        input_proj = np.split(
            params.input @ params.embedding[previous] + params.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(params.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        start, stop = network.class_bounds[class_id : class_id + 2]
        log_likelihood += log_softmax(
            params.class_weight @ state + params.class_bias[:, 0]
        )[class_id]
        log_likelihood += log_softmax(
            (params.symbol_weight @ state + params.symbol_bias[:, 0])[start:stop]
        )[symbol - start]
    return log_likelihood


def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, monkeypatch
):
    monkeypatch.setattr(recurrent, "SCORING_TOKENS", 7)
    rng = random.Random(13)
    sequences = [
        [*rng.choices([0, 1, 3, 4, 5, 6, 7, 8, 9], k=length), END]
        for length in (4, 0, 60, 4, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_score(network, sequence) for sequence in sequences]
    )


def test_class_factored_softmax_sums_to_one(network):
    input_and_state = np.full((1, 1), END), np.zeros((HIDDEN, 1))
    losses = [
        network.gradient(
            input_and_state[0], np.full((1, 1), symbol), input_and_state[1]
        )[0]
        for symbol in range(SYMBOLS)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(SYMBOLS, size=(2, 6, 3))
    inputs[3, 0], targets[5, 2], state = END, -1, rng.normal(size=(HIDDEN, 3))

    def compute_loss(delta):
        return network.with_parameters(network.flat + delta).gradient(
            inputs, targets, state
        )[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.flat))
    ]
    assert network.gradient(inputs, targets, state)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_network_learns_long_range_dependencies(spark):
    rng = random.Random(14)
    pairs = {"sun": "day", "moon": "night"}
    texts = [
        f"{subject} is up by {pairs[subject]}"
        for subject in rng.choices(list(pairs), k=3_000)
    ]
    model = fit_language_model(
        documents(spark, texts), ModelSettings(learning_rate=0.3)
    )
    eval_texts = ["sun is up by day", "sun is up by night", "day by up is sun"]
    correct, incorrect, scrambled = rows(
        score_documents(documents(spark, eval_texts), model).orderBy("doc_id")
    )
    assert correct["score"] > incorrect["score"] + 0.5 > scrambled["score"]
    assert correct["base_score"] == pytest.approx(scrambled["base_score"])


def test_counts_are_exact_for_broadcast_joined_and_unseen_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    rng = random.Random(15)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "long" * 50,
        *(random_text(rng, 40) for _ in range(30)),
    ] * 2
    model = fit_language_model(
        documents(spark, train_texts), ModelSettings(words=10, rounds=1)
    )
    input_rows = [
        *enumerate([*train_texts, "never seen", random_text(rng, 10_000)]),
        (None, "ka lo"),
        (None, "ka lo"),
    ]
    scored_df = score_documents(
        make_df(spark, input_rows).withColumns({"row": lit(0), "score": lit("mine")}),
        model,
    )

    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), None]
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens := [*lower_words(text), None]),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, text in input_rows
    ]
    assert_same_rows(rows(scored_df.drop("score")), expected)
    assert all(-math.inf < row["score"] < 0 for row in rows(scored_df))


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    [row] = rows(score_documents(documents(spark, ["two words"]), model))
    assert (model.tokens, row["n_tokens"], row["n_known"], row["base_score"]) == (
        0,
        3,
        0,
        0,
    )
    assert row["score"] == pytest.approx(
        -3 * math.log10(language_model.SUFFIX_BUCKETS + 1), rel=1e-5
    )
    assert rows(score_documents(documents(spark, []), model)) == []


def test_query_baseline_matches_reference_sql_and_model_outperforms_it_on_held_out_documents(
    spark, traffic
):
    result_df = queries.language_model_scores(spark, traffic)
    assert_same_rows(
        rows(result_df.drop("score")), run_reference_sql("unigram_scores", traffic)
    )
    gain = (
        result_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.2
