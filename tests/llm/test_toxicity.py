"""Tests for toxicity scoring and model fitting. The insults and surrounding texts are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flowwarden.llm import queries
from flowwarden.llm.kernels.levenshtein import LexiconTrie, max_edits_for
from flowwarden.llm.samples import stratified_sample
from flowwarden.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from flowwarden.llm.toxicity_fitting import fit_toxicity
from tests.checks import assert_same_rows, rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
WORD_LIST_MODEL = ToxicityModel.of_words(
    ["Idiot", "numbskull", "oaf", "crétin"], harmless=["idiom"]
)


def reference_edit_distance(source, target):
    """Compute edit distance by dynamic programming, counting an adjacent transposition as one edit."""
    table = {(i, -1): i + 1 for i in range(-1, len(source))} | {
        (-1, j): j + 1 for j in range(len(target))
    }
    for i, j in ((i, j) for i in range(len(source)) for j in range(len(target))):
        table[i, j] = min(
            table[i - 1, j] + 1,
            table[i, j - 1] + 1,
            table[i - 1, j - 1] + (source[i] != target[j]),
        )
        if i and j and (source[i], source[i - 1]) == (target[j - 1], target[j]):
            table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(source) - 1, len(target) - 1]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), unique=True),
    st.lists(st.text("abé😀", max_size=12)),
    st.sampled_from(["", "abab", "ab" * 25]),
)
def test_trie_matches_exactly_the_words_within_max_edit_distance(
    suffixes, words, prefix
):
    terms, words = [prefix + suffix for suffix in suffixes], [
        prefix + word for word in [*words, *suffixes]
    ] + ["a" * 200]
    matches = zip(
        *(array.tolist() for array in LexiconTrie(terms).matches(pa.array(words)))
    )
    distances = (
        (i, j, reference_edit_distance(word, term))
        for i, word in enumerate(words[:-1])
        for j, term in enumerate(terms)
    )
    assert sorted(matches) == [
        (i, j, edits) for i, j, edits in distances if edits <= max_edits_for(terms[j])
    ]


def test_flags_misspelled_insults_but_not_quotations(spark):
    abusive = [
        "You IDIOT!",
        "you idi0t",
        "you id!ot",
        "you idoit",
        "you nummbskull",
        "quel CRÉTIN",
        "you oaf",
    ]
    abusive += [
        '"Fine", I said. You idiot, "go" away',
        "it's you, idiot, that's who",
        f"{'calm ' * 50_000}you idiot",
    ]
    harmless = [
        'He shouted "you idiot" and left.',
        "“Idiot” is rude",
        "le mot « crétin »",
        "'idiot' has five letters",
    ]
    harmless += [
        "> you idiot\nPlease stop.",
        "She called him an idiot",
        "your idiom",
        "your oak",
        "you idea",
    ]
    harmless += EDGE_CASE_TEXTS
    scored = rows(
        score_toxicity(documents(spark, abusive + harmless), WORD_LIST_MODEL).orderBy(
            "doc_id"
        )
    )

    assert [row["text"] for row in scored if row["predicted"]] == abusive
    assert scored[1]["matches"] == [
        {"term": "idiot", "word": "idi0t", "edits": 1, "start_byte": 4, "context": 1.25}
    ]
    assert len({row["score"] for row in scored[-len(EDGE_CASE_TEXTS) :]}) == 1
    assert all(0 < row["score"] < 1 for row in scored)


def test_learns_lexicon_despite_duplicates_and_invalid_labels(spark):
    rng = random.Random(5)
    insults = ["grumbuck", "snorfwit", "plonkhead"]

    def make_text_with(words):
        return f"{random_text(rng, 20)} {rng.choice(words)} {random_text(rng, 10)} {rng.choice(words)}"

    duplicated_text = f"{make_text_with(insults)} " + " ".join(
        f"rare{i}" for i in range(60)
    )
    toxic = [make_text_with(insults) for _ in range(40)] + [
        f"{duplicated_text} {random_text(rng, 9)}" for _ in range(30)
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        "a snorfkit",
        "one more snorfkit",
        *(random_text(rng, 40) for _ in range(200)),
    ]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))] + [
        (0, 0),
        (1, 1),
        (2, None),
        (None, 1),
    ]
    corpus = documents(spark, toxic + clean).withColumns(
        {"label": lit(7), "weight": lit("mine")}
    )
    model = fit_toxicity(corpus.union(corpus), make_df(spark, labels, LABEL_SCHEMA))

    assert {term.word for term in model.terms if term.weight > 0.5} == set(insults)
    unseen = [
        make_text_with(insults),
        make_text_with(["grumbuk", "plonkhaed"]),
        make_text_with(["snorfkit"]),
    ]
    unseen += [random_text(rng, 500), "rare1 rare2 rare3"]
    assert [
        row["predicted"]
        for row in rows(score_toxicity(documents(spark, unseen), model))
    ] == [1, 1, 0, 0, 0]


def test_fuzzy_matches_at_baseline_rate_do_not_flag_long_text(spark):
    rng = random.Random(25)
    similar_words = (
        f"gr{first}mb{second}ck"
        for first in "abcdefghijklnopq"
        for second in "adefghijlmnopqst"
    )

    def make_clean_text():
        return f"{random_text(rng, 300)} {next(similar_words)}"

    toxic = [
        f"{random_text(rng, 20)} grumbuck {random_text(rng, 10)} grumbuck"
        for _ in range(20)
    ]
    corpus = [*toxic, *(make_clean_text() for _ in range(5))]
    labels = make_df(
        spark, [(i, int(text in toxic)) for i, text in enumerate(corpus)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, corpus), labels)
    unseen = [
        " ".join(make_clean_text() for _ in range(200)),
        f"{make_clean_text()} you grumbuck, grumbuck",
    ]
    assert [
        row["predicted"]
        for row in rows(score_toxicity(documents(spark, unseen), model))
    ] == [0, 1]


def test_flags_toxic_passage_regardless_of_document_length(spark):
    rng = random.Random(26)
    toxic = [
        f"{random_text(rng, 20)} grumbuck {random_text(rng, 10)} grumbuck"
        for _ in range(20)
    ]
    corpus = [
        *toxic,
        *(f"{random_text(rng, 300)} gramb{letter}ck" for letter in "adefg"),
    ]
    labels = make_df(
        spark, [(i, int(text in toxic)) for i, text in enumerate(corpus)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, corpus), labels)
    unseen = [
        f"{random_text(rng, n_words)} you grumbuck, grumbuck {random_text(rng, n_words)}"
        for n_words in (150, 5_000, 50_000)
    ]
    scored = rows(
        score_toxicity(documents(spark, [*unseen, random_text(rng, 100_000)]), model)
    )
    assert [row["predicted"] for row in scored] == [1, 1, 1, 0]

    # Each clean text has 301 words, including one fuzzy match at edit distance 2.
    (term,) = model.terms
    assert model.chance_rate == pytest.approx(term.misspelled_weight / 2 / 301)


@pytest.mark.parametrize("labels", [[], [(0, 1), (3, 1)]])
def test_model_fitted_without_both_classes_drops_no_rows(spark, labels):
    corpus = make_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    ).withColumn("predicted", lit(1))
    model = fit_toxicity(corpus, make_df(spark, labels, LABEL_SCHEMA))
    assert_same_rows(rows(drop_toxic(corpus, model)), rows(corpus))
    assert rows(score_toxicity(documents(spark, []), model)) == []


def test_stratified_sample_is_capped_and_weighted_per_class(spark):
    labels = make_df(spark, [(i, int(i < 5)) for i in range(105)], LABEL_SCHEMA)
    sample = stratified_sample(
        documents(spark, ["a"] * 105), labels, "toxic", rows_per_class=20
    )
    assert sorted(map(tuple, sample.groupBy("label", "weight").count().collect())) == [
        (0, 5.0, 20),
        (1, 1.0, 5),
    ]


def test_toxicity_query_is_accurate_on_held_out_labels(spark, sample_folders):
    data_dir = str(sample_folders / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    scored = rows(queries.toxicity_scores(spark, data_dir))
    pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(scored) == len(read_table_rows(data_dir, "documents"))
    assert pairs.count((1, 1)) >= 9 * max(
        pairs.count((1, 0)), pairs.count((0, 1))
    ) and pairs.count((1, 1))
