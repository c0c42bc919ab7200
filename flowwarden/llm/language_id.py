"""Compression-based language identification: pick the language whose Zstandard dictionary compresses a text best.

Each language has a raw-content dictionary of its words with the highest document frequency. The dictionaries
are bounded in number and size and are serialized with the tasks, so texts are classified during the scan.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from flowwarden.llm.batches import annotate, filter_documents, sanitize_text
from flowwarden.llm.kernels.words import as_strings, byte_class
from flowwarden.llm.samples import uniform
from flowwarden.session import fetch

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Texts are compressed in chunks of this size. In larger chunks, matches within the text would outweigh the dictionary.
CHUNK_BYTES = 4096

# Zstandard stores a chunk uncompressed unless it saves enough bytes, so short texts would tie across languages.
# This padding always saves enough and has the same cost for every language.
_COMPRESSIBLE_PADDING = bytes(32)

# Match finder settings as (strategy, search depth). The thorough pass takes three times as long, so it only
# runs on texts whose best language leads by less than this byte count plus this fraction after the quick pass.
_QUICK = (zstandard.STRATEGY_GREEDY, 2)
_THOROUGH = (zstandard.STRATEGY_LAZY2, 6)
_CLEAR_LEAD_BYTES, _CLEAR_LEAD_SHARE = 8, 0.03

# Translation table that replaces every ASCII byte other than a-z with a space.
_NON_LETTERS_TO_SPACE = bytes(
    value if is_letter else 0x20
    for value, is_letter in enumerate(byte_class(rb"[a-z\x80-\xFF]"))
)

_MAX_WORD_BYTES = 256
_MIN_MEAN_WORD_BYTES = 4
_WORDS_PER_PART = 128

# Softmax temperature for the noisy compressed sizes: saving this many bytes makes a language e times as likely.
_BYTES_PER_LOG_ODDS = 2.0


def fit_dictionaries(
    documents: DataFrame, rows_per_language: int = 1_000, dictionary_bytes: int = 2**16
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` value from a sample of about `rows_per_language` documents.

    Languages are ordered by descending frequency. Rows whose `lang` is null or `und`, or whose text has no
    letters, are ignored, and duplicate texts count once. The result is empty if there are no usable rows.
    """
    labelled_df = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text"), "doc_id"
    ).filter((col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    language_counts = fetch(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    sample_df = (
        labelled_df.join(
            broadcast(documents.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .filter(uniform("doc_id", "text") * col("count") < rows_per_language)
        .select("lang", "text")
        .distinct()
    )
    tokenized_df = annotate(sample_df, _distinct_words, "words array<binary>")
    # Rank each language's words within hash buckets. Each bucket fills its share of the dictionary.
    num_buckets = math.ceil(dictionary_bytes / (_MIN_MEAN_WORD_BYTES * _WORDS_PER_PART))
    bucket = pmod(xxhash64("word"), lit(num_buckets))
    rank_window = Window.partitionBy("lang", bucket).orderBy(
        desc("count"), length("word"), "word"
    )
    top_words_df = (
        tokenized_df.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _WORDS_PER_PART)
    )
    # Put the most frequent words last, where match offsets are cheapest to encode.
    entry = struct("count", -length("word"), col("word").cast("string").alias("word"))
    sorted_entries = sort_array(collect_list(entry))
    content = substring(
        array_join(sorted_entries["word"], " ").cast("binary"),
        -dictionary_bytes,
        dictionary_bytes,
    )
    contents = dict(top_words_df.groupBy("lang").agg(content).collect())
    sorted_languages = language_counts.sort_by(
        [("count", "descending"), ("lang", "ascending")]
    )["lang"].to_pylist()
    return {
        language: b" %b " % contents[language]
        for language in sorted_languages
        if language in contents
    }


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.005
) -> DataFrame:
    """Classify each text without truncation, preserving duplicate rows. Adds these columns:

    - `lang_pred`: the language with the smallest compressed size. Ties go to the first in `dictionaries`.
    - `score`: its probability among the candidate languages, from 0 to 1.
    - `margin`: the fraction of bytes saved relative to the runner-up, or 1 if there is only one language.
    - `rejected`: whether the margin is below `least_margin`.

    Texts that are null or have no letters are labelled `und` with score and margin 0 and are rejected.
    If `dictionaries` is empty, all other texts are also `und` but are not rejected. Existing columns
    with these names are overwritten. Empty input produces empty output.
    """
    has_letter = sanitize_text().rlike(r"\p{L}")
    schema = "lang_pred string, score double, margin double"
    classified_df = annotate(
        documents, partial(_classify, dictionaries), schema, has_letter
    )
    return classified_df.withColumn(
        "rejected",
        ~has_letter | (col("margin") < (least_margin if dictionaries else 0)),
    )


def drop_unidentified(
    documents: DataFrame, dictionaries: dict[str, bytes]
) -> DataFrame:
    """Filter out documents rejected by `identify_language` and return the rest unchanged."""
    return filter_documents(
        documents,
        partial(identify_language, dictionaries=dictionaries),
        ~col("rejected"),
    )


def _extract_words(text: str) -> list[bytes]:
    return text.encode().translate(_NON_LETTERS_TO_SPACE).split()


def _distinct_words(texts: pa.Array) -> list:
    word_sets = (set(_extract_words(text)) for text in as_strings(pc.utf8_lower(texts)))
    return [
        [
            [word for word in word_set if len(word) <= _MAX_WORD_BYTES]
            for word_set in word_sets
        ]
    ]


def _build_compressor(
    content: bytes, strategy: int, search_log: int
) -> zstandard.ZstdCompressor:
    """Build a compressor with minimal frame overhead and a window that covers the whole dictionary."""
    window_log = (len(content) + CHUNK_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=strategy,
        window_log=window_log,
        hash_log=window_log,
        chain_log=window_log,
        search_log=search_log,
        min_match=4,
        write_content_size=False,
        write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    dictionaries: dict[str, bytes], texts: pa.Array, match_params: tuple[int, int]
) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per language and one column per text."""
    text_indices, chunks = [], []
    for text_index, text in enumerate(as_strings(pc.utf8_lower(texts))):
        normalized = b" %b " % b" ".join(_extract_words(text))
        for start in range(0, len(normalized), CHUNK_BYTES):
            text_indices.append(text_index)
            chunks.append(
                normalized[start : start + CHUNK_BYTES] + _COMPRESSIBLE_PADDING
            )
    compressed = (
        map(_build_compressor(content, *match_params).compress, chunks)
        for content in dictionaries.values()
    )
    return np.array(
        [np.bincount(text_indices, list(map(len, frames))) for frames in compressed]
    )


def _classify(
    dictionaries: dict[str, bytes], texts: pa.Array, has_letter: pa.Array
) -> list:
    if not dictionaries:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))]
    sizes = _compressed_sizes(dictionaries, texts, _QUICK)
    is_candidate = sizes * (1 - _CLEAR_LEAD_SHARE) - _CLEAR_LEAD_BYTES < sizes.min(
        axis=0
    )
    if len(ambiguous_indices := np.flatnonzero(is_candidate.sum(axis=0) > 1)):
        sizes[:, ambiguous_indices] = _compressed_sizes(
            dictionaries, texts.take(ambiguous_indices), _THOROUGH
        )

    sorted_sizes = np.sort(sizes, axis=0)
    is_valid = has_letter.to_numpy(zero_copy_only=False)
    margins = 1 - sorted_sizes[0] / sorted_sizes[1] if len(sizes) > 1 else 1.0
    scores = 1 / np.exp((sorted_sizes[0] - sizes) / _BYTES_PER_LOG_ODDS).sum(axis=0)
    languages = pa.array([*dictionaries, UNDETERMINED]).take(
        np.where(is_valid, sizes.argmin(axis=0), len(sizes))
    )
    return [languages, scores * is_valid, margins * is_valid]
