"""Shingling, MinHash signatures and nearest-neighbour search in an LSH forest (Bawa et al., 2005)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from flowwarden.llm.kernels.arrays import (
    lengths_to_offsets,
    distinct,
    parent_indices,
    reduce_rows,
    mix64,
    rolling_hashes,
)
from flowwarden.llm.kernels.words import as_strings, tokenize_lowercase

# Target upper bound on the probability that a pair exactly at the threshold shares no bucket in any tree.
_MISS_PROBABILITY = 2e-5

# A candidate pair is dropped without an exact comparison only if its sketch mismatches exceed
# the expected count by this many standard deviations.
_SKETCH_DEVIATIONS = 5

_COLUMNS_PER_PRODUCT = 4096
_PAIRS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class Forest:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Each of the `trees` sorts documents by `depth` one-byte MinHashes. A bucket is split on a
    longer prefix while it holds more than `width` documents.
    """

    shingle_words: int = 5
    least_percent: int = 80
    trees: int = 16
    depth: int = 16
    width: int = 32

    def __post_init__(self):
        if not (0 < self.least_percent <= 100 and 0 < self.trees < 256):
            raise ValueError(
                "the similarity must be from 1 to 100 percent, with 1 to 255 trees"
            )
        if min(self.shingle_words, self.depth, self.width) < 1:
            raise ValueError("shingle_words, depth and width must be positive")

    @property
    def least_depth(self) -> int:
        """The longest prefix length that misses a near-duplicate pair with at most _MISS_PROBABILITY (minimum 1)."""
        miss_probabilities = [
            (1 - (self.least_percent / 100) ** depth) ** self.trees
            for depth in range(1, self.depth + 1)
        ]
        return max(
            1,
            sum(probability <= _MISS_PROBABILITY for probability in miss_probabilities),
        )

    @property
    def most_mismatches(self) -> float:
        """The maximum number of positions at which the two-bit sketches of near-duplicates may differ."""
        num_hashes = self.trees * self.depth
        mismatch_probability = 0.75 * (1 - self.least_percent / 100)
        return num_hashes * mismatch_probability + _SKETCH_DEVIATIONS * math.sqrt(
            num_hashes * mismatch_probability * (1 - mismatch_probability)
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than `shingle_size` is padded to a single shingle.
    """
    words = tokenize_lowercase(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_strings(words.vocabulary)), np.uint64
    )[words.symbols]
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    shingles = rolling_hashes(
        np.insert(hashes, np.repeat(words.bounds[1:], padding), 0), shingle_size
    )
    starts = lengths_to_offsets(word_counts + padding)[:-1]
    counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def compute_signatures(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of `num_hashes` bytes for each set.

    The fraction of positions at which two signatures match approximates the Jaccard similarity of their sets.
    """
    values = np.concatenate(sets).astype(np.uint32)
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    multipliers = mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
    min_hashes = [
        reduce_rows(np.minimum, values * multiplier, offsets, np.uint32)
        for multiplier in multipliers
    ]
    return mix64(np.stack(min_hashes, axis=1)).astype(np.uint8)


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the two lowest bits of each MinHash into two bit planes of 64-bit blocks per signature."""
    padded = np.pad(signatures, ((0, 0), (0, -signatures.shape[1] % 64)))
    return np.packbits(np.stack([padded & 1, padded & 2], axis=1), axis=2).view(
        np.uint64
    )


def count_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the positions at which each pair of sketches differs."""
    diff_bits = left ^ right
    return np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)


def find_close_sketch_pairs(
    left: np.ndarray, right: np.ndarray, forest: Forest
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (`left`, `right`) row indices for all pairs of sketches within the mismatch limit."""
    right_planes = np.ascontiguousarray(right.T)
    chunk_size = max(1, _PAIRS_PER_CHUNK // max(1, len(right)))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        mismatch_counts = np.zeros((len(chunk), len(right)), np.int32)
        for (left_low, left_high), (right_low, right_high) in zip(
            chunk.T[..., None], right_planes
        ):
            mismatch_counts += np.bitwise_count(
                (left_low ^ right_low) | (left_high ^ right_high)
            )
        left_rows, right_rows = np.divmod(
            np.flatnonzero(mismatch_counts <= int(forest.most_mismatches)), len(right)
        )
        if len(left_rows):
            yield start + left_rows, right_rows


def find_prefix_neighbours(
    keys: np.ndarray, forest: Forest
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs from sorted keys, each a tree index followed by that tree's signature slice.

    A row's depth adapts to its bucket: it is the length of the longest prefix that the row shares with
    `width` others, and at least `least_depth`. Its neighbours are the nearest rows that share that prefix.
    This pairs all rows within a leaf, and chains together oversized buckets that no prefix can split.
    """
    matches_next = np.pad(keys[1:] == keys[:-1], ((0, 0), (0, 1)))
    prefix_lengths_by_distance = [(matches_next.argmin(axis=1) - 1).astype(np.int16)]
    for distance in range(1, forest.width):
        prefix_lengths_by_distance.append(
            np.minimum(
                prefix_lengths_by_distance[-1][:-1],
                prefix_lengths_by_distance[0][distance:],
            )
        )

    depths = np.full(len(keys), forest.least_depth, np.int16)
    for offset in range(forest.width + 1):
        window_depths = depths[offset : offset + len(prefix_lengths_by_distance[-1])]
        np.maximum(window_depths, prefix_lengths_by_distance[-1], out=window_depths)

    for distance, prefix_lengths in enumerate(prefix_lengths_by_distance, start=1):
        rows = np.flatnonzero(
            prefix_lengths >= np.minimum(depths[:-distance], depths[distance:])
        )
        yield rows, rows + distance


def find_similar_pairs(
    sets: list[np.ndarray], min_similarity_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets whose exact Jaccard similarity is at least `min_similarity_percent`."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    rows = parent_indices(lengths_to_offsets(sizes))[is_shared[shingle_ids]]
    chunk_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]],
        _COLUMNS_PER_PRODUCT,
    )

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        intersection_sizes += incidence @ incidence.T
    return np.nonzero(
        np.triu(
            100 * intersection_sizes
            >= min_similarity_percent * (sizes[:, None] + sizes - intersection_sizes),
            1,
        )
    )
