"""Detect and remove benchmark contamination using an FM-index per training shard.

A shard is a slice of a scan partition. Its task indexes the shard's words, runs a backward search for
every benchmark n-gram, locates the occurrences and merges them into spans. The corpus is never
shuffled, so passages shared by many documents don't cause skew.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
    zip_with,
)

from flowwarden.llm.batches import annotate, filter_documents, sanitize_text
from flowwarden.llm.kernels.arrays import (
    lengths_to_offsets,
    count_per_row,
    distinct,
    build_list_array,
    parent_indices,
    expand_ranges,
)
from flowwarden.llm.kernels.fm_index import FmIndex
from flowwarden.llm.kernels.words import (
    ALPHANUMERIC,
    ByteRuns,
    EncodedWords,
    find_runs,
    encode_words,
)
from flowwarden.session import materialize

# The benchmark is broadcast in blocks of about this size, and each block takes one pass over the corpus.
BLOCK_BYTES = 16 * 2**20

SPANS_TYPE = "array<struct<start_word: bigint, end_word: bigint, start_byte: bigint, end_byte: bigint>>"
_CONTAMINATION_FIELDS = (
    f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
)

# Document separator in the FM-index. Word symbols start above this value.
_SEPARATOR = 1


class _NgramIndex(NamedTuple):
    """The distinct n-grams of a benchmark block as ranges of `words`, each mapped to the items that contain it."""

    words: EncodedWords
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Find every word in a document that is covered by an n-gram from a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    `window` consecutive words of an item; a shorter item is a single n-gram. Adds these columns:

    - `n_words` and `n_hit`: the total and matched word counts.
    - `spans`: the merged runs of matched words, as half-open word and UTF-8 byte ranges.
    - `item_ids`: the IDs of the matched items, as sorted strings.
    - `contaminated`: whether at least one word, and at least `least_percent` percent of all words, matched.

    Null or empty text has no words. Each row is evaluated independently, regardless of length, so duplicate
    rows get identical results. Item IDs are deduplicated; items with a null ID match but are not listed.
    An empty benchmark matches nothing, empty input stays empty, and columns with these names are replaced.
    """
    annotated_df = documents.drop("spans", "item_ids").withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for i, block in enumerate(_blocks(benchmark)):
        search = partial(_search_shard, _build_ngram_index(block, window))
        annotated_df = annotate(
            materialize(annotated_df) if i else annotated_df,
            search,
            _CONTAMINATION_FIELDS,
            "spans",
            "item_ids",
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= least_percent * col("n_words")
    )
    return annotated_df.withColumns(
        {
            "item_ids": sort_array(array_distinct("item_ids")),
            "contaminated": is_contaminated,
        }
    )


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove the `spans` found by `find_contamination` from `text`. Text without spans is unchanged."""
    raw = sanitize_text().cast("binary")
    starts = concat(array(lit(0)), col("spans.end_byte"))
    ends = concat(col("spans.start_byte"), array(length(raw)))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(raw, start + 1, end - start).cast("string"),
    )
    return df.withColumn(
        "text", when(size("spans") > 0, array_join(segments, "")).otherwise(col("text"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated and return the rest unchanged."""
    return filter_documents(
        documents,
        partial(find_contamination, benchmark=benchmark),
        ~col("contaminated"),
    )


def _blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    for block in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()


def _build_ngram_index(items: pa.Table, window: int) -> _NgramIndex:
    words = encode_words(
        find_runs(pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC)
    )
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - window + 1, word_counts > 0)
    starts = expand_ranges(words.bounds[:-1], ngram_counts)
    lengths = np.repeat(np.minimum(word_counts, window), ngram_counts)

    # Deduplicate n-grams so that a shard has at most one match per word position and n-gram length.
    ngram_ids = np.zeros(len(starts), np.int64)
    for offset in range(window):
        next_word = np.where(
            offset < lengths, words.symbols.take(starts + offset, mode="clip") + 1, 0
        )
        prefix_keys = ngram_ids * (len(words.vocabulary) + 1) + next_word
        _, first, ngram_ids = np.unique(
            prefix_keys, return_index=True, return_inverse=True
        )

    encoded_ids = pc.dictionary_encode(items["item_id"].combine_chunks())
    item_codes = np.repeat(encoded_ids.indices.fill_null(-1).to_numpy(), ngram_counts)
    item_ngrams, item_codes = np.divmod(
        distinct((ngram_ids * len(items) + item_codes)[item_codes >= 0]),
        max(1, len(items)),
    )
    item_offsets = lengths_to_offsets(np.bincount(item_ngrams, minlength=len(first)))
    return _NgramIndex(
        words,
        starts[first],
        lengths[first],
        item_codes,
        item_offsets,
        encoded_ids.dictionary,
    )


def _search_shard(
    phrases: _NgramIndex,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> list:
    runs = find_runs(pc.ascii_lower(texts), ALPHANUMERIC)
    ngram_ids, doc_indices, match_starts = _find_occurrences(
        encode_words(runs), phrases
    )

    previous = earlier_spans.flatten()
    doc_offsets = runs.bounds[_list_parent_indices(earlier_spans)]
    starts = np.concatenate(
        [match_starts, doc_offsets + previous.field("start_word").to_numpy()]
    )
    ends = np.concatenate(
        [
            match_starts + phrases.lengths[ngram_ids],
            doc_offsets + previous.field("end_word").to_numpy(),
        ]
    )
    num_offsets = len(runs.starts) + 1
    is_hit = (
        np.cumsum(
            np.bincount(starts, minlength=num_offsets)
            - np.bincount(ends, minlength=num_offsets)
        )[:-1]
        > 0
    )

    item_ids = _collect_matched_items(phrases, ngram_ids, doc_indices, earlier_items)
    return [
        np.diff(runs.bounds),
        count_per_row(is_hit, runs.bounds),
        _merge_spans(runs, is_hit),
        item_ids,
    ]


def _find_occurrences(
    words: EncodedWords, phrases: _NgramIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram ID, document index and starting word offset of every match in the shard."""
    index = FmIndex(
        np.insert(words.symbols + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
    )
    symbol_map = pc.add(
        pc.index_in(phrases.words.vocabulary, words.vocabulary), _SEPARATOR + 1
    ).fill_null(-1)
    first_rows, counts = index.search(
        symbol_map.to_numpy()[phrases.words.symbols], phrases.starts, phrases.lengths
    )
    positions = index.locate(expand_ranges(first_rows, counts))
    documents = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    return parent_indices(lengths_to_offsets(counts)), documents, positions - documents


def _merge_spans(runs: ByteRuns, is_hit: np.ndarray) -> pa.Array:
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_span[runs.bounds] = False
    first = np.flatnonzero(is_hit & ~continues_span[:-1])
    last = np.flatnonzero(is_hit & ~continues_span[1:])
    doc_indices = np.searchsorted(runs.bounds, first, "right") - 1
    spans = {
        "start_word": first - runs.bounds[doc_indices],
        "end_word": last + 1 - runs.bounds[doc_indices],
        "start_byte": runs.starts[first] - runs.text_bounds[doc_indices],
        "end_byte": runs.ends[last] - runs.text_bounds[doc_indices],
    }
    return build_list_array(
        pa.record_batch(spans).to_struct_array(), doc_indices, len(runs.bounds) - 1
    )


def _collect_matched_items(
    phrases: _NgramIndex,
    ngram_ids: np.ndarray,
    doc_indices: np.ndarray,
    earlier_items: pa.Array,
) -> pa.Array:
    """Return each document's item IDs from earlier blocks, followed by those matched in this block."""
    doc_indices, ngram_ids = np.divmod(distinct(doc_indices << 32 | ngram_ids), 2**32)
    counts = np.diff(phrases.holder_bounds)[ngram_ids]
    item_codes = phrases.holders[
        expand_ranges(phrases.holder_bounds[ngram_ids], counts)
    ]
    doc_indices, item_codes = np.divmod(
        distinct(np.repeat(doc_indices, counts) << 32 | item_codes), 2**32
    )

    all_doc_indices = np.concatenate([_list_parent_indices(earlier_items), doc_indices])
    order = np.argsort(all_doc_indices, kind="stable")
    item_ids = pa.concat_arrays(
        [
            earlier_items.flatten(),
            phrases.item_ids.take(item_codes).cast(earlier_items.type.value_type),
        ]
    )
    return build_list_array(
        item_ids.take(order), all_doc_indices[order], len(earlier_items)
    )


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return parent_indices(lists.offsets.to_numpy())
