"""Fit a toxicity lexicon and its logistic scoring model from labelled documents.

Spark computes word counts over a size-limited sample. Only the selected terms, their benign fuzzy
matches and three features per sampled document are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    expr,
    inline,
    least,
    length,
    lit,
    log,
    min_by,
    struct,
    substring,
    try_divide,
    zeroifnull,
)

from flowwarden.llm.batches import annotate, map_batches
from flowwarden.llm.kernels.arrays import build_list_array, parent_indices
from flowwarden.llm.kernels.levenshtein import MAX_TERM_LENGTH, LexiconTrie
from flowwarden.llm.kernels.minhash import shingle_sets
from flowwarden.llm.samples import stratified_sample
from flowwarden.llm.toxicity import (
    HIGH_CONFIDENCE_WEIGHT,
    Term,
    ToxicityModel,
    tokenize_normalized,
    score_toxicity,
)
from flowwarden.session import materialize

MAX_CANDIDATE_TERMS = 100_000
MAX_BENIGN_WORDS = 200_000

# Priors: the expected number of abusive words, and the fraction of their occurrences in toxic texts.
_EXPECTED_TERMS = 200
_EXPECTED_PURITY = 0.95

_MIN_WEIGHT = 0.1

# Words sharing a prefix of this length are treated as forms of the same word.
_STEM_CHARACTERS = 5

# A toxic document gives a full vote to at most this many candidate terms. Beyond that, its votes are split.
_TERMS_PER_DOCUMENT = 8

# A candidate's vote is discounted if another in the same document is stronger by more than this factor.
_EXPLAINED_AWAY_THRESHOLD = 3

_DEDUP_SHINGLE_WORDS = 5
_NEWTON_STEPS = 50


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    max_terms: int = 1_000,
    known_terms: Iterable[str] = (),
) -> ToxicityModel:
    """Fit a model on at most `rows_per_class` documents from each class of `labels.toxic`.

    The lexicon contains `known_terms` plus up to `max_terms` words that are strongly overrepresented
    in toxic documents. Duplicate texts count once. Null or conflicting labels are ignored. If either
    class is missing, training is skipped and the model matches only the known terms.
    """
    base_model = ToxicityModel.of_words(known_terms)
    sample = materialize(stratified_sample(documents, labels, "toxic", rows_per_class))
    features = annotate(
        sample,
        _extract_text_features,
        "copy_key bigint, n_words bigint, word array<string>, times array<int>",
    )
    first_doc = min_by(struct("n_words", "word", "times"), "doc_id").alias("first")
    deduplicated = materialize(
        features.groupBy("label", "copy_key")
        .agg(first_doc)
        .select("label", "copy_key", "first.*")
    )
    doc_words = deduplicated.select(
        "label", "copy_key", inline(arrays_zip("word", "times"))
    )
    counts = materialize(
        doc_words.filter(length("word").between(1, MAX_TERM_LENGTH))
        .groupBy("word")
        .agg(
            count_if(col("label") == 1).alias("toxic"),
            count_if(col("label") == 0).alias("clean"),
            expr("sum(IF(label = 1, times, 0)) AS toxic_times"),
            expr("sum(IF(label = 0, times, 0)) AS clean_times"),
        )
    )
    vocab_size, toxic_total, clean_total = counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return base_model

    weight = _term_weight(toxic_total / (toxic_total + clean_total))
    toxic_doc_words = doc_words.filter(col("label") == 1)
    selected_terms = _select_terms(
        toxic_doc_words,
        _with_prior(counts, toxic_doc_words, vocab_size, weight),
        weight,
        max_terms,
    )
    weights = {term.word: term.weight for term in (*selected_terms, *base_model.terms)}
    num_words, num_clean_words = deduplicated.selectExpr(
        "sum(n_words)", "sum(IF(label = 0, n_words, 0))"
    ).first()
    model = _fit_fuzzy_matching(weights, counts, num_clean_words)
    model = model._replace(
        chance_rate=model.chance_rate
        + _background_evidence(weights, counts) / num_words
    )
    return model._replace(coefficients=_fit_logistic_regression(sample, model))


def _extract_text_features(texts: pa.Array) -> list:
    """Return each text's MinHash (usually shared by near-duplicates), word count, and distinct words with counts."""
    dedup_keys = np.array(
        [shingles[:1].sum() for shingles in shingle_sets(texts, _DEDUP_SHINGLE_WORDS)],
        np.uint64,
    )
    words = tokenize_normalized(texts)[1]
    pairs, counts = np.unique(
        parent_indices(words.bounds).astype(np.int64) << 32 | words.symbols,
        return_counts=True,
    )
    doc_indices, word_ids = np.divmod(pairs, 2**32)
    arrays = [
        build_list_array(values, doc_indices, len(texts))
        for values in (words.vocabulary.take(word_ids), pa.array(counts))
    ]
    return [dedup_keys.view(np.int64), np.diff(words.bounds), *arrays]


def _term_weight(toxic_fraction: float) -> Column:
    """Return the posterior probability that a word is abusive, multiplied by its observed purity.

    The posterior combines the word's `prior` odds with its `toxic` and `clean` document counts.
    """
    purity = toxic_fraction + (1 - toxic_fraction) * _EXPECTED_PURITY
    log_odds = (
        log("prior")
        + col("toxic") * math.log(purity / toxic_fraction)
        + col("clean") * math.log((1 - purity) / (1 - toxic_fraction))
    )
    return zeroifnull(try_divide("toxic", col("toxic") + col("clean"))) / (
        1 + exp(-log_odds)
    )


def _with_prior(
    counts: DataFrame, toxic_doc_words: DataFrame, vocab_size: int, weight: Column
) -> DataFrame:
    """Add each word's `prior` odds: low by default, up to about 1:1 if its stem is abusive in texts without the word."""
    base_prior = lit(min(0.01, _EXPECTED_TERMS / vocab_size))
    stem = substring("word", 1, _STEM_CHARACTERS)
    stemmed = counts.withColumns({"stem": stem, "prior": base_prior})
    stem_counts = stemmed.groupBy("stem", "prior").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = (
        stem_counts.filter(weight >= _MIN_WEIGHT)
        .orderBy(weight.desc(), "stem")
        .limit(MAX_CANDIDATE_TERMS)
    )
    stem_stats = (
        toxic_doc_words.withColumn("stem", stem)
        .join(broadcast(candidates), "stem")
        .groupBy(
            "stem", col("toxic").alias("stem_toxic"), col("clean").alias("stem_clean")
        )
        .agg(count_distinct("copy_key").alias("stem_texts"))
    )
    leave_one_out = stemmed.join(broadcast(stem_stats), "stem", "left").select(
        struct(*counts.columns).alias("own"),
        "prior",
        expr("zeroifnull(stem_toxic * (1 - toxic / stem_texts)) AS toxic"),
        expr("zeroifnull(stem_clean - clean) AS clean"),
    )
    return leave_one_out.select("own.*", (base_prior + weight).alias("prior"))


def _select_terms(
    toxic_doc_words: DataFrame, counts: DataFrame, weight: Column, max_terms: int
) -> list[Row]:
    """Return the top-ranked words, each with its `weight` and its `toxic` and `clean` counts."""

    def select_top(words: DataFrame, limit: int) -> DataFrame:
        weighted = words.withColumn("weight", F.round(weight, 9)).filter(
            col("weight") >= _MIN_WEIGHT
        )
        strength = col("weight") * col("toxic")
        return (
            weighted.withColumn("strength", strength)
            .orderBy(desc("strength"), "word")
            .limit(limit)
        )

    # Every rare word in a heavily duplicated toxic text becomes a candidate, but they can't all explain its label.
    candidates = broadcast(
        select_top(counts, MAX_CANDIDATE_TERMS).select(
            "word", "clean", "prior", "strength"
        )
    )
    by_document = toxic_doc_words.join(candidates, "word").groupBy("copy_key")
    doc_candidates = by_document.agg(
        collect_list(struct(*candidates.columns)).alias("suspects"),
        least(_TERMS_PER_DOCUMENT / count("*"), lit(1.0)).alias("share"),
        F.max("strength").alias("strongest"),
    ).select("share", "strongest", inline("suspects"))
    vote = col("share") * least(
        _EXPLAINED_AWAY_THRESHOLD * col("strength") / col("strongest"), lit(1.0)
    )
    adjusted_counts = doc_candidates.groupBy("word", "clean", "prior").agg(
        F.round(F.sum(vote), 9).alias("toxic")
    )
    return select_top(adjusted_counts, max_terms).collect()


def _background_evidence(weights: dict[str, float], counts: DataFrame) -> float:
    """Estimate the sample's total evidence from benign occurrences of low-confidence terms."""
    low_confidence = counts.filter(
        col("word").isin(
            [
                word
                for word, weight in weights.items()
                if weight < HIGH_CONFIDENCE_WEIGHT
            ]
        )
    )
    rows = low_confidence.select("word", "toxic_times", "clean_times").collect()
    return math.fsum(
        weights[word] * (clean + (1 - weights[word]) * toxic)
        for word, toxic, clean in rows
    )


def _fit_fuzzy_matching(
    weights: dict[str, float], counts: DataFrame, num_clean_words: int
) -> ToxicityModel:
    """Allowlist each term's benign neighbours and discount its fuzzy weight by the estimated number of unseen ones.

    Good-Turing estimation uses the neighbours seen exactly once to estimate the unseen ones, and
    hence the rate of evidence from false fuzzy matches in new clean text.
    """
    words = sorted(weights)

    def find_fuzzy_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        trie = LexiconTrie(words)
        for batch in batches:
            word_ids, term_ids, distances = trie.matches(batch["word"])
            yield [
                *batch.take(word_ids[distances > 0]).columns,
                term_ids[distances > 0],
                distances[distances > 0],
            ]

    clean_words = counts.filter(col("clean") > 0).select("word", "clean", "clean_times")
    matches = map_batches(
        clean_words,
        find_fuzzy_matches,
        "word string, clean bigint, times bigint, term bigint, edits bigint",
    )
    neighbours = (
        matches.orderBy(desc("clean"), "word", "term").limit(MAX_BENIGN_WORDS).collect()
    )
    singleton_counts = Counter(words[row.term] for row in neighbours if row.clean == 1)
    discount = Term._field_defaults["misspelled_weight"]
    terms = tuple(
        Term(
            word, weights[word], weights[word] * discount / (1 + singleton_counts[word])
        )
        for word in words
    )
    unseen_evidence = sum(
        row.times * terms[row.term].misspelled_weight / row.edits
        for row in neighbours
        if row.clean == 1
    )
    return ToxicityModel(
        terms,
        tuple(sorted({row.word for row in neighbours})),
        unseen_evidence / num_clean_words,
    )


def _fit_logistic_regression(
    sample: DataFrame, model: ToxicityModel
) -> tuple[float, ...]:
    """Fit a weighted logistic regression using damped Newton steps.

    Uses a unit-variance Gaussian prior centred on the model's current coefficients.
    """
    rows = np.array(
        sorted(
            score_toxicity(sample, model)
            .select("label", "weight", *model.curve_inputs())
            .collect()
        )
    )
    labels = rows[:, 0]
    weights = rows[:, 1] / rows[:, 1].mean()
    features = rows[:, 2:]
    prior_mean = model.coefficients
    coefficients = np.array(model.coefficients)
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = (
            features.T @ (weights * (probabilities - labels))
            + coefficients
            - prior_mean
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
