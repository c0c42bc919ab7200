import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from flowwarden.llm import queries
from flowwarden.llm.kernels.covering import Condition, Rule, learn_rules
from flowwarden.llm.quality import fit_decision_list, evaluate_quality, add_text_stats
from tests.checks import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    run_reference_sql,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 5 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_text_stats_match_reference_counts(spark, as_if_huge):
    rng = random.Random(16)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "é\n", "A|", " \n", "\r"], k=rng.randrange(70))
        )
        for _ in range(100)
    ]
    text_at_repetition_limit = "a b c d e a b c d e " + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "d e a b c d e",
        text_at_repetition_limit,
        random_text(rng, 50_000, "ab"),
    ]
    stats_df = add_text_stats(
        documents(spark, texts).withColumn("N_WORDS", lit("mine"))
    ).orderBy("doc_id")
    counts_df = stats_df.select(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert list(map(tuple, counts_df.collect())) == [
        reference_counts(text or "") for text in texts
    ]


def test_sequential_covering_recovers_conjunction_and_prunes_noise():
    rng = np.random.default_rng(17)
    train_data = {name: rng.random(3_000) for name in ("a", "b", "c", "noise")} | {
        "constant": np.zeros(3_000)
    }
    true_labels = (train_data["a"] > 0.8) | (
        (train_data["b"] > 0.6) & (train_data["c"] <= 0.3)
    )
    rules = learn_rules(
        train_data,
        true_labels ^ (rng.random(3_000) < 0.02),
        least_rows=10,
        least_precision=0.9,
    )

    test_data = {name: rng.random(3_000) for name in train_data}
    rule_masks = [
        np.all(
            [
                condition.holds(test_data[condition.statistic])
                for condition in rule.conditions
            ],
            axis=0,
        )
        for rule in rules
    ]
    assert (
        np.mean(
            np.any(rule_masks, axis=0)
            == (test_data["a"] > 0.8)
            | ((test_data["b"] > 0.6) & (test_data["c"] <= 0.3))
        )
        > 0.98
    )
    assert [
        sorted(condition.statistic for condition in rule.conditions) for rule in rules
    ] == [["a"], ["b", "c"]]


def test_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (Condition("symbols_per_word", True, 0.5), Condition("n_words", False, 12)),
            9,
            0,
        ),
        Rule((Condition("capital_share", True, 0.5),), 9, 0),
    ]
    clean_text = " ".join("abcdefghijkl")
    texts = [
        clean_text.upper().replace(" ", "# "),
        f"{clean_text} m".upper().replace(" ", "# "),
        clean_text,
        None,
    ]
    predictions = rows(
        evaluate_quality(documents(spark, texts), rules).orderBy("doc_id")
    )
    assert [(row["failed_rule"], row["kept"]) for row in predictions] == [
        ("symbols_per_word > 0.5 AND n_words <= 12", False),
        ("capital_share > 0.5", False),
        (None, True),
        (None, False),
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(i, 0) for i in range(9)], [*((i, i % 2) for i in range(9)), (None, None)]],
)
def test_learns_no_rules_from_single_class_or_identical_texts(spark, labels):
    assert (
        fit_decision_list(
            documents(spark, [" ".join("abcdefghijkl")] * 9),
            make_df(spark, labels, LABEL_SCHEMA),
        )
        == []
    )


def test_empty_table_returns_no_predictions(spark):
    assert rows(evaluate_quality(documents(spark, []), [])) == []


def test_learned_rules_generalize_to_held_out_documents(spark, traffic):
    corpus_df, labels_df = (
        spark.read.parquet(f"{traffic}/{name}.parquet")
        for name in ("documents", "labels")
    )
    predictions_df = evaluate_quality(
        corpus_df, fit_decision_list(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = predictions_df.filter("doc_id % 2 = 1 AND NOT base_failed").join(
        labels_df, "doc_id"
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_query_stats_match_reference_sql_and_high_quality_documents_are_kept(
    spark, small_traffic
):
    result_df = queries.quality_predictions(spark, small_traffic)
    assert_same_rows(
        rows(result_df.drop("kept", "failed_rule")),
        run_reference_sql("text_statistics", small_traffic),
    )
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(small_traffic, "labels")
        if row["quality"]
    }
    assert all(
        row["kept"] != row["base_failed"]
        for row in rows(result_df)
        if row["doc_id"] in high_quality_ids or row["base_failed"]
    )
