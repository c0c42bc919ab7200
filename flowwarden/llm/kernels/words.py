"""Vectorized tokenization of a text column that avoids creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.kernels.arrays import lengths_to_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches the character class `pattern`."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Both classes include all non-ASCII bytes, so they never split a UTF-8 character.
NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class ByteRuns(NamedTuple):
    """The maximal runs of a byte class in the texts concatenated in `data`."""

    data: np.ndarray
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: text i is `vocabulary[symbols[bounds[i] : bounds[i + 1]]]`."""

    symbols: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array. The array must not contain nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(values: pa.Array) -> list[str]:
    """Convert the values to Python strings. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def in_byte_class(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(class_table), bool)


def find_runs(texts: pa.Array, class_table: bytes) -> ByteRuns:
    """Find the runs of a `byte_class`. Runs never cross text boundaries."""
    data, text_bounds = raw_bytes(texts)
    in_class = in_byte_class(data, class_table)
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_class[1:] & in_class[:-1]
    continues_run[text_bounds] = False
    starts = np.flatnonzero(in_class & ~continues_run[:-1])
    ends = np.flatnonzero(in_class & ~continues_run[1:]) + 1
    return ByteRuns(
        data, text_bounds, in_class, starts, ends, np.searchsorted(starts, text_bounds)
    )


def encode_words(runs: ByteRuns) -> EncodedWords:
    """Dictionary-encode the runs, treating each run as a word."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(runs.ends - runs.starts)),
        pa.py_buffer(runs.data[runs.inside]),
    ]
    encoded = pc.dictionary_encode(
        pa.Array.from_buffers(pa.large_string(), len(runs.starts), buffers)
    )
    return EncodedWords(encoded.indices.to_numpy(), runs.bounds, encoded.dictionary)


def tokenize_lowercase(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return encode_words(find_runs(pc.ascii_lower(texts), NON_WHITESPACE))


def normalize_words(words: EncodedWords, trim_chars: str) -> EncodedWords:
    """Merge words that differ only in case or in leading and trailing `trim_chars`."""
    encoded = pc.dictionary_encode(
        pc.utf8_lower(pc.utf8_trim(words.vocabulary, trim_chars))
    )
    return EncodedWords(
        encoded.indices.to_numpy()[words.symbols], words.bounds, encoded.dictionary
    )
