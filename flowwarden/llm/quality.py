"""Quality filtering with a learned decision list: readable threshold rules over text statistics.

Statistics are computed during the scan. The rules are learned from a bounded labelled sample and
compiled into one ordered CASE expression, which reports the rule that rejects each document.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from flowwarden.llm.batches import annotate
from flowwarden.llm.kernels.arrays import (
    count_per_row,
    distinct,
    parent_indices,
    reduce_rows,
    mix64,
    rolling_hashes,
)
from flowwarden.llm.kernels.covering import Rule, learn_rules
from flowwarden.llm.kernels.words import (
    NON_WHITESPACE,
    ByteRuns,
    EncodedWords,
    byte_class,
    find_runs,
    in_byte_class,
    encode_words,
)
from flowwarden.llm.samples import stratified_sample

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Characters are counted by their leading UTF-8 byte. All non-ASCII characters count as letters.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.!?]"),
}
_COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_NON_NEWLINE = byte_class(rb"[^\n]")

# Rule features in addition to the word count, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def add_text_stats(documents: DataFrame) -> DataFrame:
    """Add text statistics and a `base_failed` flag for texts with too few words or too many repeated words.

    Words are split on ASCII whitespace. `n_lines` counts non-blank lines, and `n_dup_lines` counts those
    that duplicate an earlier line. `n_repeat_words` counts words in a 5-gram that occurs at least twice in
    the text. A null or empty text has all-zero counts and fails. Rows are processed independently, without
    truncation or deduplication. Existing columns with these names are replaced, and empty input returns no rows.
    """
    with_stats = annotate(
        documents,
        _compute_text_stats,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return with_stats.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def rule_features() -> dict[str, Column]:
    """Return the rule features as expressions over the `add_text_stats` columns. Division by zero gives 0."""
    ratios = {
        name: zeroifnull(try_divide(*operands)) for name, operands in RATIOS.items()
    }
    return ratios | {"n_words": col("n_words").cast("double")}


def fit_decision_list(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    min_support: int = 2,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Learn rules that predict `labels.quality` = 0 from at most `rows_per_class` documents per label.

    Documents that fail the base check need no rule and are excluded. A rule must cover `min_support` bad
    documents in the sample and reach `min_precision`. Ties between conditions go to the one with the widest
    margin. Null or conflicting labels are ignored. Returns an empty list unless both labels are present.
    """
    with_stats = add_text_stats(
        stratified_sample(documents, labels, "quality", rows_per_class)
    )
    feature_columns = [column.alias(name) for name, column in rule_features().items()]
    training_rows = with_stats.filter("NOT base_failed").select(
        F.hash("doc_id").alias("draw"), "doc_id", "label", "weight", *feature_columns
    )
    sample = training_rows.toArrow().sort_by(
        [("draw", "ascending"), ("doc_id", "ascending")]
    )
    is_bad = sample["label"].to_numpy() == 0
    weights = sample["weight"].to_numpy()
    if is_bad.all() or not is_bad.any():
        return []
    # Correct for sampling rates: if good documents are undersampled, a rule needs higher precision on the sample.
    scaled_precision = min_precision * weights[~is_bad].mean() / weights[is_bad].mean()
    features = {name: sample[name].to_numpy() for name in rule_features()}
    return learn_rules(
        features,
        is_bad,
        max(1, min_support),
        scaled_precision / (scaled_precision + 1 - min_precision),
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the description of the first matching rule, or null."""
    features = rule_features()
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicates = (
            condition.holds(features[condition.statistic])
            for condition in rule.conditions
        )
        case_expr = case_expr.when(reduce(operator.and_, predicates), str(rule))
    return case_expr


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `add_text_stats` columns, `failed_rule`, and `kept` (passes the base check and matches no rule)."""
    evaluated = add_text_stats(documents).withColumn(
        "failed_rule", first_matching_rule(rules)
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("failed_rule").isNull()
    )


def _compute_text_stats(texts: pa.Array) -> list:
    word_runs = find_runs(texts, NON_WHITESPACE)
    char_counts = [
        reduce_rows(
            np.add,
            in_byte_class(word_runs.data, char_class),
            word_runs.text_bounds,
            np.int32,
        )
        for char_class in _CHARACTER_CLASSES.values()
    ]
    return [
        np.diff(word_runs.bounds),
        *char_counts,
        *_count_lines(texts, word_runs),
        _count_repeated_words(encode_words(word_runs)),
    ]


def _count_lines(texts: pa.Array, word_runs: ByteRuns) -> tuple[np.ndarray, np.ndarray]:
    line_runs = find_runs(texts, _NON_NEWLINE)
    has_word = np.searchsorted(word_runs.starts, line_runs.starts) < np.searchsorted(
        word_runs.starts, line_runs.ends
    )
    line_keys = (
        parent_indices(line_runs.bounds).astype(np.int64) << 32
        | encode_words(line_runs).symbols
    )[has_word]
    line_counts = count_per_row(has_word, line_runs.bounds)
    return line_counts, line_counts - np.bincount(
        distinct(line_keys) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    doc_indices = parent_indices(words.bounds)
    hashes = rolling_hashes(
        mix64(doc_indices.astype(np.int64) << 32 | words.symbols), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        doc_indices[: len(hashes)] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    duplicates = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeat_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return count_per_row(is_repeated, words.bounds)
