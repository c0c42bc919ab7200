import random

import pytest
from pyspark.sql.functions import avg, col, lit, substring_index

from flowwarden.llm import queries
from flowwarden.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_language,
)
from flowwarden.llm.samples import in_fold
from tests.checks import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import documents, make_df, random_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for each synthetic language.
SYLLABLES = {
    "north": ("sk", "jor", "vin", "hei", "ål"),
    "south": ("ma", "li", "co", "ñe", "za"),
    "east": "山川日月木",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(10)
    samples = [
        (random_text(rng, 50, SYLLABLES[lang]), lang)
        for lang in ["north"] * 200 + ["south", "east"] * 10
    ]
    samples += [
        (None, "silent"),
        ("123", "digits"),
        ("unknown words", None),
        ("more words", "und"),
        samples[0],
    ]
    return make_df(
        spark,
        [(i or None, *sample) for i, sample in enumerate(samples)],
        LABELLED_SCHEMA,
    ).withColumn("count", lit(0))


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled, rows_per_language=30, dictionary_bytes=1_000)


def test_dictionaries_are_size_bounded_and_independent_of_partitioning(
    labelled, dictionaries
):
    assert list(dictionaries) == ["north", "east", "south"]
    assert max(map(len, dictionaries.values())) <= 1_002
    assert fit_dictionaries(labelled.repartition(3), 30, 1_000) == dictionaries


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, dictionaries
):
    rng = random.Random(11)
    mostly_south_text = f"{random_text(rng, 2_000, SYLLABLES['north'])} {random_text(rng, 50_000, SYLLABLES['south'])}"
    texts = [
        *(random_text(rng, 30, syllables).upper() for syllables in SYLLABLES.values()),
        mostly_south_text,
    ]
    result = rows(
        identify_language(
            documents(spark, [*texts, None, "", "12 € 😀"]), dictionaries
        ).orderBy("doc_id")
    )

    assert [row["lang_pred"] for row in result] == [
        *SYLLABLES,
        "south",
        "und",
        "und",
        "und",
    ]
    assert all(0.9 < row["score"] <= 1 and not row["rejected"] for row in result[:4])
    assert all(row["score"] == 0 and row["rejected"] for row in result[4:])


def test_identifies_language_of_short_texts(spark, traffic):
    corpus_df = spark.read.parquet(f"{traffic}/documents.parquet")
    fitted_dictionaries = fit_dictionaries(corpus_df.filter(~in_fold(2, 0)))
    prefixes_df = corpus_df.filter(in_fold(2, 0)).withColumn(
        "text", substring_index("text", " ", 4)
    )
    is_correct = (col("lang_pred") == col("lang")) & ~col("rejected")
    assert (
        identify_language(prefixes_df, fitted_dictionaries)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
        > 0.9
    )


def test_tie_predicts_most_frequent_language_but_is_rejected(spark, dictionaries):
    unambiguous_text = random_text(random.Random(12), 30, SYLLABLES["south"])
    corpus_df = make_df(
        spark, [(1, "qwx"), (2, unambiguous_text), (2, unambiguous_text)]
    ).withColumn("rejected", lit("mine"))
    tied_row = identify_language(corpus_df, dictionaries).first()
    assert (tied_row.lang_pred, tied_row.score, tied_row.margin, tied_row.rejected) == (
        "north",
        pytest.approx(1 / 3),
        0,
        True,
    )
    assert_same_rows(
        rows(drop_unidentified(corpus_df, dictionaries)), rows(corpus_df)[1:]
    )


def test_handles_empty_input_and_zero_or_one_language(spark, dictionaries):
    assert fit_dictionaries(make_df(spark, [], LABELLED_SCHEMA)) == {}
    assert rows(identify_language(documents(spark, []), dictionaries)) == []
    undetermined_df = identify_language(documents(spark, ["word", "123"]), {}).select(
        "lang_pred", "rejected"
    )
    assert list(map(tuple, undetermined_df.collect())) == [
        ("und", False),
        ("und", True),
    ]
    assert (
        not identify_language(documents(spark, ["word"]), {"only": b" a "})
        .first()
        .rejected
    )


def test_query_is_accurate_on_held_out_documents(spark, traffic):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(traffic, "documents")
    }
    predictions = rows(queries.predicted_languages(spark, traffic))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(true_languages)
    num_correct = sum(
        row["lang_pred"] == true_languages[row["doc_id"]] and not row["rejected"]
        for row in held_out
    )
    assert num_correct > 0.97 * len(held_out)
