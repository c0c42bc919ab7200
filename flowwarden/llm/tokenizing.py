"""Load tokenizer files and encode batches of text as token IDs.

A tokenizer is read once on the driver and serialized with the tasks, so executors don't need the file.
"""

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowwarden.llm.kernels.words import EncodedWords, as_strings, raw_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACING_PROBE = " It's  a\ttest,\r\n\n 12 é. "

# The cache never evicts: frequent stems are among the first seen, so eviction would only displace them.
_STEM_CACHE_SIZE = 300_000

# Most words are a stem of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(
    chr(code_point)
    for code_point in (*range(0x41, 0x7B), *range(0xC0, 0x100))
    if chr(code_point).isalpha()
)
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class TextEncoder:
    """Encodes text using a `tokenizers` JSON file, without special tokens, truncation or padding."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        full_text_ids, *per_word_ids = map(
            self._encode_text, [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        return full_text_ids == b"".join(per_word_ids)

    @cached_property
    def _encode_stem(self) -> Callable[[str], bytes] | None:
        """A fast path that calls the tokenizer's model directly, or None if unsupported.

        Requires each stem to form a single pre-token whose letters are mapped independently.
        """
        tokenizer = self._tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not tokenizer.pre_tokenizer or any(
            not content.strip(_LETTERS + _PUNCTUATION) for content in added_tokens
        ):
            return None

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
        tokenize = tokenizer.model.tokenize
        if any(
            pre_tokenize(_LETTERS + mark)
            != [_LETTERS.translate(char_map), *pre_tokenize(mark)]
            for mark in _PUNCTUATION
        ):
            return None
        cache: dict[str, bytes] = {}

        def encode_stem(stem: str) -> bytes:
            if (ids := cache.get(stem)) is None:
                ids = array(
                    "I", [token.id for token in tokenize(stem.translate(char_map))]
                ).tobytes()
                if len(cache) < _STEM_CACHE_SIZE:
                    cache[stem] = ids
            return ids

        return encode_stem

    def encode(
        self, texts: pa.Array, words: EncodedWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. `words` is `texts` split on ASCII whitespace.

        If the tokenizer drops whitespace, a word's token IDs don't depend on its neighbours, so each
        distinct word is encoded only once.
        """
        if self._drops_white_space:
            data, offsets = raw_bytes(
                self._encode_words(words.vocabulary).take(words.symbols)
            )
            return data.view(np.uint32), offsets[words.bounds] // 4
        data, offsets = raw_bytes(_encode_distinct(self._encode_text, texts))
        return data.view(np.uint32), offsets // 4

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        if self._encode_stem is None:
            return _encode_distinct(self._encode_text, vocabulary)
        stems, punctuation = pc.extract_regex(vocabulary, _PLAIN_WORD).flatten()
        stem_ids = _encode_distinct(self._encode_stem, stems.fill_null(""))
        remainder_ids = _encode_distinct(
            self._encode_text, pc.coalesce(punctuation, vocabulary)
        )
        return pc.binary_join_element_wise(
            stem_ids, remainder_ids, pa.scalar(b"", pa.large_binary())
        )


def _encode_distinct(encode: Callable[[str], bytes], texts: pa.Array) -> pa.Array:
    """Return each text's token IDs as bytes, encoding each distinct text only once."""
    distinct = pc.dictionary_encode(texts)
    return pa.array(
        list(map(encode, as_strings(distinct.dictionary))), pa.large_binary()
    ).take(distinct.indices)
