"""Toxicity scoring based on fuzzy lexicon matches and their context.

Levenshtein automata match lexicon terms, including misspellings. The context window around a match
distinguishes abuse from quotation, and a logistic function converts the evidence to a score. Scoring
runs in the scan stage with a broadcast, size-limited lexicon. See `toxicity_fitting` for training.
"""

import operator
import re
import string
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from flowwarden.llm.batches import annotate, filter_documents
from flowwarden.llm.kernels.arrays import build_list_array
from flowwarden.llm.kernels.levenshtein import LexiconTrie
from flowwarden.llm.kernels.words import (
    ByteRuns,
    EncodedWords,
    byte_class,
    find_runs,
    normalize_words,
    encode_words,
)

# Number of context words on each side of a match.
CONTEXT_WORDS = 12

# Match weight multipliers by context type; the default is 1.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.25

# Exact matches of terms with at least this weight count in full, regardless of text length.
HIGH_CONFIDENCE_WEIGHT = 0.9

# Other evidence counts only above this multiple of the background level, so length alone can't make a text toxic.
_CHANCE_MARGIN = 2

# Symbols substituted for letters, as in "id!ot", don't split a word. Leading and trailing ones are trimmed.
_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF!#$%&*@]")
_TRIM_CHARS = string.punctuation + "“”„‘’‚«»‹›¡¿…–—\u00a0"

# Patterns for an unclosed quote before the match, a closing quote after it, and a quoted reply line.
_QUOTE_OPEN = re.compile(
    r"""(?<![^\s(\[:])(?:["“„](?!\s)[^"“”]*|['‘‚](?!\s)(?:[^'‘’]|\b['’]\b)*|«[^»]*)\Z"""
)
_QUOTE_CLOSED = re.compile(r"""(?<!\s)["“”'‘’](?!\w)|»""")
_QUOTED_LINE = re.compile(r"\n *>[^\n]*\Z")

# Cues for reported speech or word mentions, and for direct address, in English, German, French and Spanish.
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called|calls|quoted|word|term|slur|sagte|schrieb|nannte|wort"
    r"|dit|écrit|traité|mot|dijo|escribió|llamó|palabra)\b[^.!?\n]*\Z",
    re.IGNORECASE,
)
_DIRECT_ADDRESS = re.compile(
    r"\b(?:you|your|bist|dich|dein|tu|toi|vous|eres|tú|usted)\b[^.!?\n]*\Z",
    re.IGNORECASE,
)

_MATCH_TYPE = "struct<term: string, word: string, edits: bigint, start_byte: bigint, context: double>"
_EVIDENCE_FIELDS = f"n_words bigint, evidence double, sure_evidence double, matches array<{_MATCH_TYPE}>"


class Term(NamedTuple):
    """A lowercase lexicon word with its evidence weights for exact and fuzzy matches."""

    word: str
    weight: float = 1.0
    misspelled_weight: float = 0.8


class ToxicityModel(NamedTuple):
    """A lexicon, an allowlist of similar but `harmless` words, and logistic coefficients for `curve_inputs`.

    `chance_rate` is the expected evidence per word in clean text, from low-confidence terms and false fuzzy matches.
    """

    terms: tuple[Term, ...] = ()
    harmless: tuple[str, ...] = ()
    chance_rate: float = 0.0
    coefficients: tuple[float, ...] = (-3.0, 4.0, 1.0)

    @classmethod
    def of_words(
        cls, words: Iterable[str], harmless: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model from a word list, for use when no labels are available."""
        terms = tuple(map(Term, sorted({word.lower() for word in words})))
        return cls(terms, tuple(word.lower() for word in harmless))

    def curve_inputs(self) -> list[Column]:
        """Return the features: an intercept, log excess evidence, and its log smoothed density per 100 words.

        Excess evidence is the amount above the background threshold, and is at least `sure_evidence`.
        """
        threshold = _CHANCE_MARGIN * self.chance_rate * col("n_words")
        excess = greatest(col("evidence") - threshold, col("sure_evidence"))
        return [lit(1.0), log1p(excess), log1p(100 * excess / (col("n_words") + 50))]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document, adding `n_words`, `matches`, their total `evidence`, `score` and `predicted`.

    Also adds `sure_evidence`, the portion from exact matches of high-confidence terms, which is not
    discounted for text length. `score` ranges from 0 to 1, and `predicted` is 1 when `score` >= 0.5.
    A word matching several terms uses the one with the most evidence, with ties broken by lexicon
    order. All texts without matches, including null and empty ones, get the same minimum score. Rows
    are scored independently, without truncation or deduplication. Existing output columns are
    overwritten, and empty input returns no rows.
    """
    with_evidence = annotate(
        documents, partial(_compute_evidence, model), _EVIDENCE_FIELDS
    )
    logit = sum(map(operator.mul, model.curve_inputs(), model.coefficients))
    scored = with_evidence.withColumn("score", 1 / (1 + exp(-logit)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, leaving the rest unchanged."""
    return filter_documents(
        documents, partial(score_toxicity, model=model), col("predicted") == 0
    )


def tokenize_normalized(texts: pa.Array) -> tuple[ByteRuns, EncodedWords]:
    """Return the words' byte spans and their normalized forms for lexicon matching."""
    runs = find_runs(texts, _WORD_BYTES)
    return runs, normalize_words(encode_words(runs), _TRIM_CHARS)


def context_weight(before: str, after: str) -> float:
    """Return the weight multiplier for a match, given the text before and after it."""
    reported_weight = REPORTED if _REPORTED_SPEECH.search(before) else 1.0
    if _QUOTED_LINE.search(before) or (
        _QUOTE_OPEN.search(before) and _QUOTE_CLOSED.search(after)
    ):
        return QUOTED * reported_weight
    return (
        ADDRESSED
        if _DIRECT_ADDRESS.search(before) and reported_weight == 1
        else reported_weight
    )


def _compute_evidence(model: ToxicityModel, texts: pa.Array) -> list:
    runs, words = tokenize_normalized(texts)
    term_ids, distances, word_weights = _match_lexicon(model, words.vocabulary)
    positions = np.flatnonzero((word_weights > 0)[words.symbols])
    word_ids = words.symbols[positions]
    doc_indices = np.searchsorted(runs.bounds, positions, "right") - 1
    multipliers = np.array(
        [
            context_weight(*_context_window(runs, *match))
            for match in zip(doc_indices, positions)
        ],
        float,
    )
    matches = {
        "term": pa.array([term.word for term in model.terms], pa.string()).take(
            term_ids[word_ids]
        ),
        "word": words.vocabulary.take(word_ids),
        "edits": distances[word_ids],
        "start_byte": runs.starts[positions] - runs.text_bounds[doc_indices],
        "context": multipliers,
    }
    confident_weights = word_weights * (
        (distances == 0) & (word_weights >= HIGH_CONFIDENCE_WEIGHT)
    )
    sums = [
        np.bincount(doc_indices, weights[word_ids] * multipliers, len(texts))
        for weights in (word_weights, confident_weights)
    ]
    return [
        np.diff(runs.bounds),
        *sums,
        build_list_array(
            pa.record_batch(matches).to_struct_array(), doc_indices, len(texts)
        ),
    ]


def _match_lexicon(
    model: ToxicityModel, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best term index, edit distance and evidence weight (0 if unmatched) for each vocabulary word."""
    word_ids, term_ids, distances = LexiconTrie(
        [term.word for term in model.terms]
    ).matches(vocabulary)
    exact_weights, fuzzy_weights = (
        np.array([term[1:] for term in model.terms]).reshape(-1, 2).T
    )
    is_benign = pc.is_in(
        vocabulary.take(word_ids), pa.array(model.harmless, vocabulary.type)
    ).to_numpy(zero_copy_only=False)
    weights = np.where(
        distances == 0,
        exact_weights[term_ids],
        ~is_benign * fuzzy_weights[term_ids] / np.maximum(distances, 1),
    )

    ranked = np.lexsort((term_ids, -weights, word_ids))
    best_matches = ranked[np.unique(word_ids[ranked], return_index=True)[1]]
    outputs = [
        np.zeros(len(vocabulary), values.dtype)
        for values in (term_ids, distances, weights)
    ]
    for output, values in zip(outputs, (term_ids, distances, weights)):
        output[word_ids[best_matches]] = values[best_matches]
    return tuple(outputs)


def _context_window(runs: ByteRuns, doc_index: int, position: int) -> tuple[str, str]:
    """Return the text before and after a word, including its attached punctuation.

    A newline is prepended at the start of a document so that start-of-line patterns match.
    """
    first = position - CONTEXT_WORDS - 1
    last = position + CONTEXT_WORDS + 1
    at_start = first < runs.bounds[doc_index]
    start = runs.text_bounds[doc_index] if at_start else runs.ends[first]
    end = (
        runs.text_bounds[doc_index + 1]
        if last >= runs.bounds[doc_index + 1]
        else runs.starts[last]
    )
    offsets = start, runs.starts[position], runs.ends[position], end
    before, word, after = (
        runs.data[low:high].tobytes().decode()
        for low, high in zip(offsets, offsets[1:])
    )
    leading = word.removesuffix(word.lstrip(_TRIM_CHARS))
    trailing = word.removeprefix(word.rstrip(_TRIM_CHARS))
    return ("\n" if at_start else "") + before + leading, trailing + after
