"""Pack related documents into the same training sequence using BM25 retrieval.

Documents are partitioned by topic into shards of bounded size. In each shard, an inverted index
ranks the unused documents against a seed document, and they fill the seed's window in that
order. The document that overflows is split and its remainder seeds the next window, so only the last
sequence of a shard needs padding. Document frequencies and the mean length are computed over the whole
corpus, so scores don't depend on the shard. They are computed before the texts are shuffled:
counts of common terms are broadcast, and the rest are sent only to the shards that contain those terms.
"""

import itertools
import math
import string
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    inline,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from flowwarden.llm.batches import (
    WorkerCached,
    annotate,
    map_batches,
    map_groups,
    iter_slices,
    sanitize_text,
)
from flowwarden.llm.kernels.arrays import (
    lengths_to_offsets,
    distinct,
    build_list_array,
    parent_indices,
    reduce_rows,
    mix64,
)
from flowwarden.llm.kernels.bm25 import Bm25Index, CorpusStats, document_frequencies
from flowwarden.llm.kernels.words import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    EncodedWords,
    as_strings,
    find_runs,
    normalize_words,
    encode_words,
)
from flowwarden.llm.samples import uniform
from flowwarden.llm.tokenizing import TextEncoder
from flowwarden.session import fetch, materialize

PIECE_FIELDS = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    seed_doc_id bigint, relevance double, ids binary"""

TOPICS = 65_521

# Maximum number of term counts to broadcast, which caps the broadcast at 4 MB regardless of corpus size.
COMMON_TERMS = 250_000

# Common terms are selected from this fraction of the documents, or this many shards' worth of text if that is less.
_SAMPLE_FRACTION = 0.1
_SAMPLED_SHARDS = 4

# Sentinel shard id for the counts of common terms.
_ALL_SHARDS = -1

# Each term bucket aggregates about this many shards' worth of partial counts.
_SHARDS_PER_BUCKET = 4

# Per-row overhead added to each text's size, which also bounds the number of rows per shard.
_ROW_BYTES = 256

# Topics come from word prefixes of this many bytes; shorter words are skipped. The bit mask folds ASCII case.
_STEM_BYTES = 8
_CASE_BITS = np.uint64(0x2020202020202020)


class _TopicPartitioner(NamedTuple):
    """Range partitioner that splits the topics' cumulative byte offsets (`bounds`) into equal-sized shards."""

    bounds: np.ndarray
    shards: int

    def shards_of(self, texts: pa.Array, positions: pa.Array) -> np.ndarray:
        """Return each text's shard id, given its relative position in [0, 1) within its topic."""
        (topic_ids,) = _assign_topics(texts)
        topic_offsets = self.bounds[topic_ids]
        topic_sizes = np.diff(self.bounds)[topic_ids]
        quantiles = (topic_offsets + topic_sizes * positions.to_numpy()) / self.bounds[
            -1
        ]
        return np.minimum(np.floor(quantiles * self.shards), self.shards - 1).astype(
            np.int32
        )


class _GlobalCounts(NamedTuple):
    """Sorted keys and their corpus-wide counts."""

    keys: np.ndarray
    counts: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the token ids into pieces that fill sequences.

    Returns PIECE_FIELDS: `ids` holds `length` little-endian 32-bit token ids, taken from `start` in a document
    of `doc_tokens` tokens and placed at `offset` in the sequence. `relevance` is the BM25 score against the
    window's seed, and null for the seed itself. Sequence ids are unique but not consecutive.

    A null or empty text produces only `end_id`, and a long one spans as many sequences as it needs.
    Every row is packed, including duplicates and rows with a null id. Ties go to the smaller id, so the
    result doesn't depend on input order or partitioning. Other columns are ignored, and empty input
    returns no pieces. Term counts are materialized under `spark.checkpoint.dir`.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    partitioner = _build_topic_partitioner(
        annotate(texts, _assign_topics, "topic int"), shard_bytes
    )
    spark = documents.sparkSession
    n_shards = partitioner.shards
    n_partitions = min(
        n_shards,
        max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    # Give each document a random position within its topic, so a skewed topic spreads over as many shards as it needs.
    position = uniform("doc_id", "text").alias("place")
    common_counts, rare_counts = _corpus_counts(
        texts.select("text", position), partitioner, _find_common_keys(texts, n_shards)
    )
    sharded = annotate(
        texts, lambda *columns: [partitioner.shards_of(*columns)], "shard int", position
    )
    combined = sharded.unionByName(rare_counts, allowMissingColumns=True)
    sorted_rows = combined.repartitionById(n_partitions, "shard").sortWithinPartitions(
        "shard", isnull("keys"), "doc_id", "text"
    )
    pack = partial(
        _pack_partition,
        WorkerCached(spark, TextEncoder(tokenizer_path)),
        common_counts,
        end_id,
        window,
        shard_bytes,
    )
    return map_batches(sorted_rows, pack, PIECE_FIELDS)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, its ordered `doc_ids` and `lengths`, and the concatenated `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def fill_windows(index: Bm25Index, lengths: list[int], window: int) -> Iterator[tuple]:
    """Yield a shard's pieces in order, as (document, start, length, sequence, offset, seed, relevance)."""
    is_packed = np.zeros(len(lengths), bool)
    packed_tokens, seed, scores = 0, 0, None
    for _ in lengths:
        if packed_tokens % window == 0:
            document = int(is_packed.argmin())
            relevance = None
        else:
            if scores is None:
                scores = np.where(is_packed, -1, index.scores(seed))
            document = int(scores.argmax())
            relevance, scores[document] = scores[document], -1
        is_packed[document], start = True, 0
        while start < lengths[document]:
            sequence, offset = divmod(packed_tokens, window)
            if offset == 0:
                seed, scores, relevance = document, None, None
            length = min(lengths[document] - start, window - offset)
            yield document, start, length, sequence, offset, seed, relevance
            start = start + length
            packed_tokens = packed_tokens + length


def _assign_topics(texts: pa.Array) -> list:
    """Assign topics with a single MinHash over word stems, so texts with similar stems tend to share a topic."""
    runs = find_runs(texts, ALPHANUMERIC)
    starts = runs.starts[runs.ends - runs.starts >= _STEM_BYTES]
    stems_by_offset = np.ndarray(
        max(0, len(runs.data) - _STEM_BYTES + 1), "<u8", runs.data, strides=1
    )
    hashes = mix64(stems_by_offset[starts] | _CASE_BITS)
    return [
        reduce_rows(
            np.minimum, hashes, np.searchsorted(starts, runs.text_bounds), np.uint64
        )
        % TOPICS
    ]


def _build_topic_partitioner(
    documents: DataFrame, shard_bytes: int
) -> _TopicPartitioner:
    """Compute topic sizes and build a partitioner with shards of about `shard_bytes`."""
    by_topic = documents.groupBy("topic").agg(
        F.sum(octet_length("text").cast("bigint") + _ROW_BYTES).alias("size")
    )
    collected = fetch(by_topic, TOPICS, "topics")
    sizes = np.zeros(TOPICS, np.int64)
    sizes[collected["topic"].to_numpy()] = collected["size"].to_numpy()
    return _TopicPartitioner(
        lengths_to_offsets(sizes), math.ceil(max(1, int(sizes.sum())) / shard_bytes)
    )


def _hash_terms(words: EncodedWords) -> tuple[EncodedWords, np.ndarray]:
    """Return the normalized terms and count keys: 0 for documents, 1 for words, then each term's 64-bit hash."""
    terms = normalize_words(words, string.punctuation)
    hashes = map(xxhash.xxh3_64_intdigest, as_strings(terms.vocabulary))
    return terms, np.fromiter(itertools.chain([0, 1], hashes), np.uint64).view(np.int64)


def _count_terms(texts: pa.Array) -> tuple[EncodedWords, np.ndarray, np.ndarray]:
    """Return the terms, keys and per-key counts for `texts`."""
    terms, keys = _hash_terms(encode_words(find_runs(texts, NON_WHITESPACE)))
    return (
        terms,
        keys,
        np.concatenate([[len(texts), len(terms.symbols)], document_frequencies(terms)]),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def _find_common_keys(texts: DataFrame, shards: int) -> np.ndarray:
    """Return the sorted keys that many shards likely need. This affects which counts are broadcast, never their values."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in _slice_batches(batches):
            _, keys, counts = _count_terms(batch["text"])
            yield [keys, counts]

    sample = texts.filter(
        uniform("doc_id", "text") < min(_SAMPLE_FRACTION, _SAMPLED_SHARDS / shards)
    )
    partial_counts = map_batches(
        sample.select("text"), count_keys, "key bigint, count bigint"
    )
    ranked = (
        partial_counts.groupBy("key")
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), "key")
    )
    top_keys = fetch(
        ranked.limit(COMMON_TERMS).select("key"), COMMON_TERMS, "common terms"
    )
    return np.union1d([0, 1], top_keys["key"].to_numpy())


def _corpus_counts(
    documents: DataFrame, deal: _TopicPartitioner, common_keys: np.ndarray
) -> tuple[Broadcast[_GlobalCounts], DataFrame]:
    """Compute corpus-wide counts: a broadcast for `common_keys`, and rows of each `shard`'s other `keys` and `counts`.

    Keys with a count of 1 are omitted from the rows.
    """
    sc = documents.sparkSession.sparkContext
    count_keys = partial(_count_partition, deal, sc.broadcast(common_keys))
    array_fields = "keys array<bigint>, counts array<bigint>"
    partial_counts = map_batches(
        documents, count_keys, f"bucket int, {array_fields}, shards array<int>"
    )
    totals = materialize(
        map_groups(
            partial_counts, ["bucket"], _sum_bucket_counts, f"shard int, {array_fields}"
        )
    )

    is_common = col("shard") == _ALL_SHARDS
    common_totals = totals.filter(is_common).select(
        inline(arrays_zip("keys", "counts"))
    )
    collected = fetch(common_totals, len(common_keys), "common terms")
    counts = np.ones(len(common_keys), np.int64)
    counts[np.searchsorted(common_keys, collected["keys"].to_numpy())] = collected[
        "counts"
    ].to_numpy()
    return sc.broadcast(_GlobalCounts(common_keys, counts)), totals.filter(~is_common)


def _count_partition(
    deal: _TopicPartitioner,
    common_keys: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Yield partial counts by bucket: per slice and shard for rare terms, and once at the end for common keys.

    Shard ids are computed here because a separate step would need a second Python worker per task.
    """
    common = common_keys.value
    n_buckets = math.ceil(deal.shards / _SHARDS_PER_BUCKET)
    common_counts = np.zeros(len(common), np.int64)
    for batch in _slice_batches(batches):
        terms, keys, counts = _count_terms(batch["text"])
        is_common, indices = _lookup_keys(keys, common)
        np.add.at(common_counts, indices, counts[is_common])
        shard_ids, term_ids, doc_freqs = _document_frequencies_by_shard(
            terms, ~is_common[2:], deal.shards_of(batch["text"], batch["place"])
        )
        rare_keys = keys[2:][term_ids]
        yield _group_into_lists(rare_keys % n_buckets, rare_keys, doc_freqs, shard_ids)
    nonzero = np.flatnonzero(common_counts)
    yield _group_into_lists(
        common[nonzero] % n_buckets,
        common[nonzero],
        common_counts[nonzero],
        np.full(len(nonzero), _ALL_SHARDS),
    )


def _lookup_keys(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` found in `sorted_keys`, and their indices in `sorted_keys`."""
    # Searching in ascending key order is about twice as fast, including the sort.
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[order] = np.searchsorted(sorted_keys, keys[order])
    is_found = sorted_keys.take(indices, mode="clip") == keys
    return is_found, indices[is_found]


def _document_frequencies_by_shard(
    terms: EncodedWords, term_mask: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-shard document frequencies of the terms in `term_mask`, as (shard, term, count) arrays."""
    is_selected = term_mask[terms.symbols]
    vocab_size = np.int64(len(term_mask))
    doc_indices, term_ids = np.divmod(
        distinct(
            parent_indices(terms.bounds)[is_selected] * vocab_size
            + terms.symbols[is_selected]
        ),
        vocab_size,
    )
    pairs, doc_freqs = np.unique(
        shard_ids[doc_indices] * vocab_size + term_ids, return_counts=True
    )
    return *np.divmod(pairs, vocab_size), doc_freqs


def _sum_bucket_counts(bucket: pa.Table) -> list:
    """Sum the counts per key and return each total for every shard that contains the key, omitting totals of 1."""
    keys, counts, shards = _flatten_lists(
        bucket.to_batches(), "keys", "counts", "shards"
    )
    keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts).astype(np.int64)
    pairs = shards.astype(np.int64) * len(keys) + key_indices
    shard_ids, key_indices = np.divmod(
        distinct(pairs[totals[key_indices] != 1]), len(keys)
    )
    return _group_into_lists(shard_ids, keys[key_indices], totals[key_indices])


def _group_into_lists(groups: np.ndarray, *columns: np.ndarray) -> list:
    """Collect each column into one list per group, which is much cheaper to shuffle than one row per key."""
    order = np.argsort(groups)
    group_ids, group_indices = np.unique(groups[order], return_inverse=True)
    return [
        group_ids,
        *(
            build_list_array(pa.array(values[order]), group_indices, len(group_ids))
            for values in columns
        ),
    ]


def _flatten_lists(
    batches: list[pa.RecordBatch], *column_names: str
) -> list[np.ndarray]:
    """Flatten each named list column into a single array across all batches."""
    return [
        np.concatenate([batch[name].flatten().to_numpy() for batch in batches])
        for name in column_names
    ]


def _build_corpus_stats(
    shard_keys: np.ndarray, common: _GlobalCounts, count_batches: list[pa.RecordBatch]
) -> CorpusStats:
    rare_keys, rare_counts = _flatten_lists(count_batches, "keys", "counts")
    indices = pc.index_in(pa.array(shard_keys), pa.array(rare_keys)).fill_null(
        len(rare_keys)
    )
    counts = np.append(rare_counts, 1)[indices.to_numpy()]
    is_common, indices = _lookup_keys(shard_keys, common.keys)
    counts[is_common] = common.counts[indices]
    return CorpusStats(counts[0], counts[1] / counts[0], counts[2:])


def _pack_partition(
    encoder: WorkerCached[TextEncoder],
    common: Broadcast[_GlobalCounts],
    end_id: int,
    window: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for shard_id, shard_batches in itertools.groupby(
        _split_by_shard(batches), itemgetter(0)
    ):
        first_sequence_id = shard_id << 32
        count_batches, text_batches = _split_counts_and_texts(
            map(itemgetter(1), shard_batches)
        )
        for batch in _rebatch_by_size(text_batches, 2 * shard_bytes):
            pieces, n_sequences = _pack_shard(
                batch,
                common.value,
                count_batches,
                encoder.get(),
                end_id,
                window,
                first_sequence_id,
            )
            first_sequence_id += n_sequences
            yield pieces


def _split_counts_and_texts(
    shard_batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Split a shard into its leading count rows and its text rows. Every shard has at least one text row."""
    count_batches = []
    for batch in shard_batches:
        count_batches.append(batch[: batch["text"].null_count])
        if len(count_batches[-1]) < len(batch):
            break
    text_batches = itertools.chain([batch[len(count_batches[-1]) :]], shard_batches)
    return count_batches, (
        text_batch.drop_columns(["keys", "counts"]) for text_batch in text_batches
    )


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids, starts, counts = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        yield from zip(shard_ids.tolist(), map(batch.slice, starts, counts))


def _rebatch_by_size(
    shard_batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard as one batch, or as several if it is oversized due to duplicate rows, which hash identically."""
    buffer = []
    for batch in shard_batches:
        if sum(buffered.nbytes for buffered in buffer) > max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    yield pa.concat_batches(buffer)


def _pack_shard(
    shard: pa.RecordBatch,
    common: _GlobalCounts,
    count_batches: list[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    window: int,
    first_sequence_id: int,
) -> tuple[list, int]:
    """Pack one shard and return its PIECE_FIELDS columns and the number of sequences."""
    words = encode_words(find_runs(shard["text"], NON_WHITESPACE))
    token_ids, bounds = encoder.encode(shard["text"], words)
    token_ids, bounds = np.insert(token_ids, bounds[1:], end_id).astype(
        "<u4", copy=False
    ), bounds + np.arange(len(bounds))
    doc_lengths = np.diff(bounds)

    terms, keys = _hash_terms(words)
    index = Bm25Index(terms, _build_corpus_stats(keys, common, count_batches))
    *int_columns, relevance = zip(*fill_windows(index, doc_lengths.tolist(), window))
    document, start, length, sequence, offset, seed = map(np.array, int_columns)
    token_bytes = [
        token_ids[first : first + count].tobytes()
        for first, count in zip(bounds[document] + start, length)
    ]
    doc_ids = shard["doc_id"]
    position_columns = [
        start,
        length,
        doc_lengths[document],
        first_sequence_id + sequence,
        offset,
    ]
    return [
        doc_ids.take(document),
        *position_columns,
        doc_ids.take(seed),
        relevance,
        token_bytes,
    ], int(sequence[-1]) + 1
