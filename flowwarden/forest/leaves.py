"""Find each row's leaf in every tree using bitmasks instead of tree traversal.

Each leaf is a box in feature space and is assigned one bit. A lookup table per feature maps a value
to the leaves whose bounds contain it; a bitwise AND over all features leaves one set bit per tree.
Based on Lucchese et al., "QuickScorer" (SIGIR 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flowwarden.forest.arrays import Forest

_WORD_BITS = 64

# Each word has one slot per bit, plus a sentinel slot for "no bit set" (no matching leaf).
_SLOTS = _WORD_BITS + 1

# Cap words per table to keep memory linear in forest size, and rows per chunk to keep masks in cache.
_BLOCK_WORDS = 256
_CHUNK_ROWS = 256


class Boxes(NamedTuple):
    """Leaf bounds in tree order. A flow reaches a leaf if `lower < value <= upper` for every feature."""

    tree: np.ndarray
    p_malicious: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    @classmethod
    def of_forest(cls, forest: Forest) -> "Boxes":
        """Compute leaf bounds by propagating split thresholds down from the roots."""
        lower = np.full((len(forest.feature), len(forest.columns)), -np.inf)
        upper = -lower
        for splits in forest.levels():
            left = forest.left[splits]
            right = forest.right[splits]
            split_features = forest.feature[splits]
            lower[left] = lower[right] = lower[splits]
            upper[left] = upper[right] = upper[splits]
            upper[left, split_features] = np.minimum(
                upper[splits, split_features], forest.threshold[splits]
            )
            lower[right, split_features] = np.maximum(
                lower[splits, split_features], forest.threshold[splits]
            )
        leaves = forest.leaves()
        return cls(
            forest.tree_of(leaves),
            forest.p_malicious[leaves],
            lower[leaves],
            upper[leaves],
        )


class LeafIndex:
    """Bitmask index that computes scores and leaf counts for a matrix of shape (features, flows)."""

    def __init__(self, boxes: Boxes) -> None:
        bit_idx = (
            np.arange(len(boxes.tree)) - np.searchsorted(boxes.tree, boxes.tree)
        ) % _WORD_BITS
        word_idx = np.cumsum(bit_idx == 0) - 1
        self._trees = len(np.unique(boxes.tree))
        self._leaf_slots = word_idx * _SLOTS + bit_idx
        self._slot_values = np.zeros((word_idx[-1] + 1) * _SLOTS)
        self._slot_values[self._leaf_slots] = boxes.p_malicious

        self._blocks = []
        for start in range(0, word_idx[-1] + 1, _BLOCK_WORDS):
            block = slice(*np.searchsorted(word_idx, [start, start + _BLOCK_WORDS]))
            tables = [
                _build_leaf_masks(
                    lower[block], upper[block], word_idx[block] - start, bit_idx[block]
                )
                for lower, upper in zip(boxes.lower.T, boxes.upper.T, strict=True)
            ]
            self._blocks.append((np.unique(word_idx[block]) * _SLOTS, tables))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each flow's leaf value averaged over the trees."""
        sums = np.zeros(features.shape[1])
        for rows, slots in self._reached(features):
            sums[rows] += self._slot_values.take(slots).sum(axis=1)
        return sums / self._trees

    def visits(self, features: np.ndarray) -> np.ndarray:
        """Count the flows that reach each leaf, in `Forest.leaves` order."""
        counts = np.zeros(len(self._slot_values), dtype=np.int64)
        for _, slots in self._reached(features):
            counts += np.bincount(slots.ravel(), minlength=len(counts))
        return counts[self._leaf_slots]

    def _reached(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for slot_offsets, tables in self._blocks:
            lookups = [
                (masks, np.searchsorted(thresholds, values))
                for (thresholds, masks), values in zip(tables, features, strict=True)
            ]
            for start in range(0, features.shape[1], _CHUNK_ROWS):
                rows = slice(start, start + _CHUNK_ROWS)
                feature_masks = (
                    masks.take(bins[rows], axis=0) for masks, bins in lookups
                )
                leaf_mask = next(feature_masks)
                for mask in feature_masks:
                    leaf_mask &= mask
                yield rows, slot_offsets + np.bitwise_count(leaf_mask - np.uint64(1))


def _build_leaf_masks(
    lower: np.ndarray, upper: np.ndarray, word_idx: np.ndarray, bit_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature's sorted thresholds and a bitmask of matching leaves for each interval between them."""
    thresholds = np.unique(np.concatenate([lower, upper]))
    start = np.searchsorted(thresholds, lower) + 1
    stop = np.maximum(np.searchsorted(thresholds, upper) + 1, start)
    toggles = np.zeros((len(thresholds) + 1, word_idx[-1] + 1), dtype=np.uint64)
    for edge in (start, stop):
        np.bitwise_xor.at(
            toggles, (edge, word_idx), np.uint64(1) << bit_idx.astype(np.uint64)
        )
    return thresholds, np.bitwise_xor.accumulate(toggles)
