"""Incremental token counting that avoids re-encoding the full text after an edit.

Each document has a segment tree whose leaves are short runs of complete pre-tokens. An edit
re-encodes only the affected leaves, with one character of context on each side, and updates their
ancestors' sums. The tree is a plain binary column, so it can be stored with the text and reused by
later jobs. Counting and editing run in the scan stage, without a shuffle.
"""

import base64
import re
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, transform

from flowwarden.llm.batches import annotate
from flowwarden.llm.kernels.segment_tree import SegmentTree
from flowwarden.llm.kernels.words import as_strings

SEGMENT_CHARACTERS = 256

# Byte-level BPE pre-tokenizer. Matching long whitespace runs in blocks keeps the regex stack small.
PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{999})*\s+(?!\S)|\s+"""

# Matches a character that ends a pre-token in any context: the last one before whitespace, or the
# last one in a word before CJK punctuation (for scripts written without spaces).
_SAFE_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[，。、])")

_COUNT_FIELDS = "n_tokens bigint, token_tree binary"


class SegmentCounter:
    """Counts tokens using a byte-level BPE vocabulary loaded from a `.tiktoken` ranks file."""

    def __init__(self, ranks_path: str):
        self._ranks = Path(ranks_path).read_bytes()
        self._seed = xxhash.xxh3_64_intdigest(self._ranks)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "segments",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def leaves(self, text: str, min_chars: int) -> list[tuple[int, int]]:
        """Split text at safe boundaries and return the character and token counts of each segment."""
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + min_chars - 1)
            end = boundary.end() if boundary else len(text)
            leaves.append(
                (end - start, len(self._encoding.encode_ordinary(text[start:end])))
            )
            start = end
        return leaves

    def store(self, tree: SegmentTree, text: str) -> bytes:
        """Serialize the tree, prefixed with a checksum of its text and vocabulary."""
        return self._seal(text) + tree.to_bytes()

    def load(self, stored: bytes | None, text: str) -> SegmentTree | None:
        """Deserialize the tree, or return None if it is missing or was built for another text or vocabulary."""
        checksum = self._seal(text)
        return (
            SegmentTree.from_bytes(stored.removeprefix(checksum))
            if stored and stored.startswith(checksum)
            else None
        )

    def _seal(self, text: str) -> bytes:
        return xxhash.xxh3_64_digest(text.encode(), self._seed)


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add the full-text token count `n_tokens` and the `token_tree` maintained by `apply_edits`.

    Null or empty text has 0 tokens. Special token strings are treated as ordinary text. Rows are
    counted independently, without truncation or deduplication. Existing output columns are
    overwritten, and empty input returns no rows.
    """
    return annotate(
        documents, partial(_count_slice, SegmentCounter(ranks_path)), _COUNT_FIELDS
    )


def apply_edits(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Apply each row's `edits` and update `text`, `n_tokens` and `token_tree`.

    `edits` is an array of (`start`, `end`, `replacement`). Positions are zero-based code point offsets
    into the result of the preceding edits, so edits may overlap or repeat. Offsets are clamped to the
    text bounds. A null start skips the edit, a null end inserts, and a null replacement deletes.

    Also adds `n_tokens_before` and `encoded_chars`, the number of characters encoded. Null text
    becomes empty. A tree that is missing, or was built for another text or vocabulary, is rebuilt
    first.
    """
    trees = (
        col("token_tree")
        if ("token_tree", "binary") in documents.dtypes
        else lit(None).cast("binary")
    )
    edits = transform(
        "edits", lambda edit: struct(edit["start"], edit["end"], edit["replacement"])
    )
    typed_edits = edits.cast(
        "array<struct<start: bigint, end: bigint, replacement: string>>"
    )
    schema = (
        f"text string, {_COUNT_FIELDS}, n_tokens_before bigint, encoded_chars bigint"
    )
    return annotate(
        documents,
        partial(_edit_slice, SegmentCounter(ranks_path)),
        schema,
        trees,
        typed_edits,
    )


def edit_text(
    counter: SegmentCounter, text: str, stored: bytes | None, edits: list[dict] | None
) -> tuple:
    """Apply one row's edits and return (text, n_tokens, token_tree, n_tokens_before, encoded_chars)."""
    tree = counter.load(stored, text)
    encoded_chars = 0
    if tree is None:
        tree = SegmentTree.of_leaves(counter.leaves(text, SEGMENT_CHARACTERS))
        encoded_chars = len(text)
    tokens_before = tree.tokens
    for edit in edits or ():
        if edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(max(edit["end"] or 0, start), len(text))
        # Include the characters adjacent to the edit so both region boundaries remain safe.
        (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.locate(
            start - 1
        ), tree.locate(end)
        region = (
            text[region_start:start]
            + (edit["replacement"] or "")
            + text[end:region_end]
        )
        # Let leaves grow to twice the target size before adding more.
        chars_per_leaf = -(-len(region) // (last_leaf - first_leaf + 1))
        min_chars = (
            max(chars_per_leaf, SEGMENT_CHARACTERS)
            if chars_per_leaf <= 2 * SEGMENT_CHARACTERS
            else SEGMENT_CHARACTERS
        )
        tree.replace(first_leaf, last_leaf, counter.leaves(region, min_chars))
        text = text[:region_start] + region + text[region_end:]
        encoded_chars = encoded_chars + len(region)
    return text, tree.tokens, counter.store(tree, text), tokens_before, encoded_chars


def _count_slice(counter: SegmentCounter, texts: pa.Array) -> list:
    strings = as_strings(texts)
    trees = [
        SegmentTree.of_leaves(counter.leaves(text, SEGMENT_CHARACTERS))
        for text in strings
    ]
    return [[tree.tokens for tree in trees], list(map(counter.store, trees, strings))]


def _edit_slice(
    counter: SegmentCounter, texts: pa.Array, trees: pa.Array, edits: pa.Array
) -> list:
    return list(
        zip(
            *map(
                partial(edit_text, counter),
                as_strings(texts),
                trees.to_pylist(),
                edits.to_pylist(),
            )
        )
    )
