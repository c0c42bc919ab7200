"""Score full documents with a gated recurrent language model trained on the entire corpus.

Spark counts every training word. The most frequent words get their own token IDs. Any other word is
predicted by its suffix bucket, then weighted by its frequency within that bucket. Training is one
epoch of local SGD split into a few rounds: each task runs truncated backpropagation on its partition,
and Spark averages the replicas. The texts are never shuffled.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from flowwarden.llm.batches import annotate, map_batches, iter_slices, sanitize_text
from flowwarden.llm.joins import join_skewed_groups
from flowwarden.llm.kernels.arrays import (
    count_per_row,
    build_list_array,
    parent_indices,
    reduce_rows,
    mix64,
)
from flowwarden.llm.kernels.recurrent import GatedNetwork
from flowwarden.llm.kernels.words import EncodedWords, tokenize_lowercase, raw_bytes
from flowwarden.session import materialize

SUFFIX_BUCKETS = 128

# Counts are broadcast for up to this many frequent words of bounded length. Only the remaining words need a join.
COMMON_WORDS = 200_000
_MAX_COMMON_WORD_BYTES = 64
_LEVELS_PER_OCTAVE = 8

# Each slice is split into as many parallel streams as still allow this many gradient updates, up to _MAX_STREAMS.
_UPDATES_PER_SLICE = 48
_MAX_STREAMS = 512

_AVERAGING_GROUPS = 32


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters. `window` is the truncated backpropagation length."""

    words: int = 1024
    hidden: int = 16
    window: int = 16
    rounds: int = 3
    learning_rate: float = 0.15
    seed: int = 42


class SymbolTable(NamedTuple):
    """Token IDs for the network's `words`, followed by those of the suffix buckets and the end-of-text token."""

    words: pa.Array
    numbers: np.ndarray

    def entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `numbers`, falling back to its suffix bucket."""
        word_indices = pc.index_in(vocabulary, self.words).fill_null(-1).to_numpy()
        return np.where(
            word_indices >= 0,
            word_indices,
            len(self.words) + _hash_suffixes(vocabulary),
        )

    def tokens(
        self, words: EncodedWords, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and offsets of all texts, with an end-of-text token appended to each text."""
        tokens = np.insert(
            self.numbers[entries][words.symbols], words.bounds[1:], self.numbers[-1]
        )
        return tokens, words.bounds + np.arange(len(words.bounds))


class LanguageModel(NamedTuple):
    """A trained network and its corpus statistics. `vocabulary` holds every training `word` with its `count`."""

    network: GatedNetwork
    symbols: SymbolTable
    entry_counts: np.ndarray
    common: pa.Table
    vocabulary: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a language model on every token of every text.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. A null
    or empty text contributes only that token, and duplicate rows count each time. With no documents, all
    tokens are equally likely. The counts are exact; the weights depend on how the texts are partitioned.
    """
    texts = documents.select(
        sanitize_text().alias("text"), xxhash64("doc_id").alias("draw")
    )
    partial_counts_df = map_batches(
        texts.select("text"), _count_words, "word string, ending int, count bigint"
    )
    vocabulary = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )

    suffix_stats = (
        vocabulary.groupBy("ending")
        .agg(F.sum("count").alias("uses"), count("*").alias("words"))
        .collect()
    )
    common_words = _top_words(vocabulary, max(COMMON_WORDS, settings.words))
    network_words = common_words[: settings.words]
    suffix_totals = np.zeros(SUFFIX_BUCKETS + 1, np.int64)
    suffix_totals[[row.ending for row in suffix_stats]] = [
        row.uses for row in suffix_stats
    ]
    # Add a pseudocount of one to each suffix bucket for unseen words. The end-of-text token also gets one.
    bucket_counts = (
        suffix_totals
        + 1
        - np.bincount(
            network_words["ending"].to_numpy(),
            network_words["count"].to_numpy(),
            SUFFIX_BUCKETS + 1,
        )
    )
    entry_counts = np.concatenate([network_words["count"].to_numpy(), bucket_counts])

    sort_order = np.argsort(-entry_counts, kind="stable")
    symbols = SymbolTable(
        network_words["word"].combine_chunks().cast(pa.large_string()),
        np.argsort(sort_order).astype(np.int32),
    )
    network = GatedNetwork.from_counts(
        entry_counts[sort_order], settings.hidden, symbols.numbers[-1], settings.seed
    )
    for round_index in range(settings.rounds):
        round_df = texts.filter(
            pmod("draw", lit(settings.rounds)) == round_index
        ).select("text")
        network = _train_round(round_df, network, symbols, settings)

    corpus_stats = (
        int(suffix_totals[SUFFIX_BUCKETS]),
        int(suffix_totals.sum()),
        sum(row.words for row in suffix_stats),
    )
    return LanguageModel(
        network, symbols, entry_counts, common_words, vocabulary, *corpus_stats
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text without truncation. Returns one row per input row, including duplicates and null IDs:

    - `doc_id`, `n_tokens`, and `n_known`, the number of tokens seen in training.
    - `base_score`: the log10 probability under the unigram model with add-one smoothing.
    - `score`: the log10 probability under the network, where an unseen word gets a count of one.

    A null or empty text is scored as a single end-of-text token. Other columns are ignored, and empty
    input produces empty output.
    """
    kernel = partial(_score_slice, model._replace(vocabulary=None))
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare_words array<string>"
    scored_df = annotate(documents.select("doc_id", "text"), kernel, schema).drop(
        "text"
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))

    # A word too long to be broadcast may still be a hot key. Its join key is a digest, prefixed with a space
    # so that it cannot collide with a real word.
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    join_key = (
        when(is_short, col("word"))
        .otherwise(concat(lit(" "), sha2("word", 256)))
        .alias("key")
    )
    rare_words_df = scored_df.select("row", explode("rare_words").alias("word")).select(
        "row", join_key
    )
    rare_scores_df = (
        join_skewed_groups(
            rare_words_df,
            model.vocabulary.select(join_key, "count", col("count").alias("members")),
            "key",
            col("row"),
        )
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_base"),
            F.sum(log10("count")).alias("rare_score"),
        )
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (
            col("base_score")
            + zeroifnull("rare_base")
            - col("n_tokens") * log_denominator
        ).alias("base_score"),
        (col("score") + zeroifnull("rare_score")).alias("score"),
    )


def _hash_suffixes(vocabulary: pa.Array) -> np.ndarray:
    """Bucket each word by a hash of its last two bytes, a strong signal of language and sentence boundaries."""
    data, offsets = raw_bytes(vocabulary)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (mix64(prev_byte.astype(np.int64) << 8 | last_byte) % SUFFIX_BUCKETS).astype(
        np.int32
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedWords]:
    return (
        tokenize_lowercase(batch["text"][row_slice])
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield word counts for each slice. The end-of-text token is counted as the empty string."""
    for words in _tokenize_batches(batches):
        yield [
            words.vocabulary,
            _hash_suffixes(words.vocabulary),
            np.bincount(words.symbols),
        ]
        yield [[""], [SUFFIX_BUCKETS], [len(words.bounds) - 1]]


def _top_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to `max_words` of the most frequent words, ordered by descending count.

    The cutoff comes from a histogram of the counts, so no single task has to rank the whole vocabulary.
    """
    short_words_df = vocabulary.filter(
        octet_length("word").between(1, _MAX_COMMON_WORD_BYTES)
    )
    count_bin = floor(log2("count") * _LEVELS_PER_OCTAVE)
    histogram = sorted(
        short_words_df.groupBy(count_bin).count().collect(), reverse=True
    )
    running_totals = itertools.accumulate(num_words for _, num_words in histogram)
    cutoff_bin = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > max_words),
        -1,
    )
    return (
        short_words_df.filter(count_bin > cutoff_bin)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _train_round(
    texts: DataFrame,
    network: GatedNetwork,
    symbols: SymbolTable,
    settings: ModelSettings,
) -> GatedNetwork:
    """Train one replica per task and average their parameters in two stages, weighted by token count."""
    train = partial(_train_replica, network, symbols, settings)
    replicas_df = map_batches(texts, train, "parameters array<float>, tokens double")
    weighted_mean = Summarizer.mean(col("parameters"), col("tokens")).alias(
        "parameters"
    )
    group_means = (
        replicas_df.withColumn("parameters", array_to_vector(col("parameters")))
        .groupBy((spark_partition_id() % _AVERAGING_GROUPS).alias("group"))
        .agg(weighted_mean, F.sum("tokens").alias("tokens"))
        .collect()
    )
    if not group_means:
        return network
    mean_params = np.average(
        [row.parameters.toArray() for row in group_means],
        0,
        [row.tokens for row in group_means],
    )
    return network.with_parameters(mean_params.astype(np.float32))


def _train_replica(
    start: GatedNetwork,
    symbols: SymbolTable,
    settings: ModelSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Train a copy of `start` on one task's texts with AdaGrad.

    Texts are concatenated into parallel streams that carry their hidden state across windows.
    """
    network = start.with_parameters(start.flat.copy())
    grad_sq_sum = np.ones_like(start.flat)
    num_tokens = 0
    for words in _tokenize_batches(batches):
        tokens = symbols.tokens(words, symbols.entries(words.vocabulary))[0]
        num_streams = int(
            np.clip(
                len(tokens) // (settings.window * _UPDATES_PER_SLICE), 1, _MAX_STREAMS
            )
        )
        inputs, targets = (
            np.pad(sequence, (0, -len(sequence) % num_streams), constant_values=pad_id)
            .reshape(num_streams, -1)
            .T.copy()
            for sequence, pad_id in ((np.roll(tokens, 1), network.end), (tokens, -1))
        )
        state = np.zeros((network.hidden, num_streams), np.float32)
        for step in range(0, len(inputs), settings.window):
            window = slice(step, step + settings.window)
            _, grad, state = network.gradient(inputs[window], targets[window], state)
            grad_sq_sum += grad * grad
            network.flat -= settings.learning_rate * grad / np.sqrt(grad_sq_sum)
        num_tokens += len(tokens)
    if num_tokens:
        yield [[network.flat], [float(num_tokens)]]


def _score_slice(model: LanguageModel, texts: pa.Array) -> list:
    """Return partial scores that exclude rare-word counts, plus the rare words to look up in the vocabulary join."""
    words = tokenize_lowercase(texts)
    entries = model.symbols.entries(words.vocabulary)
    network_scores = model.network.log_likelihoods(
        *model.symbols.tokens(words, entries)
    ) / math.log(10)

    common_indices = pc.index_in(
        words.vocabulary, model.common["word"].combine_chunks().cast(pa.large_string())
    )
    counts = model.common["count"].take(common_indices).fill_null(0).to_numpy()
    is_rare = (counts == 0)[words.symbols]

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, word_values[words.symbols], words.bounds, float)

    return [
        np.diff(words.bounds) + 1,
        count_per_row(~is_rare, words.bounds) + (model.documents > 0),
        sum_per_text(np.log10(counts + 1)) + math.log10(model.documents + 1),
        sum_per_text(np.log10(np.maximum(counts, 1) / model.entry_counts[entries]))
        + network_scores,
        build_list_array(
            words.vocabulary.take(words.symbols[is_rare]),
            parent_indices(words.bounds)[is_rare],
            len(texts),
        ),
    ]
