"""Histogram subtraction: count the smaller child of each split and derive the larger as parent minus sibling.

This requires histograms for all features, not just a node's candidates, but it skips most rows at
each depth, and features counted for every node can share one increment per row.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowwarden.forest.arrays import LEAF
from flowwarden.forest.histograms import (
    MAX_BOOTSTRAP_COUNT,
    TreeLevel,
    bootstrap_counts,
    unpack_blocks,
)
from flowwarden.forest.walks import traverse_trees

# Each tree counts only a fraction of a block's rows, so blocks are larger than for a plain `TreeLevel`.
SIBLING_BLOCK_ROWS = 200_000

# Features share a joint histogram only if their bin combinations fit in the CPU cache.
_MAX_COMBINATIONS = 4_096

# A block also needs this many rows per split and combination to amortize marginalizing the joint histogram.
_ROWS_PER_COMBINATION = 4

_OVERFLOW_MARKER = 255


def pack_counts(counts: np.ndarray) -> bytes:
    """Serialize counts as one byte each, followed by the int64 values of those that reach the overflow marker."""
    clipped = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    return (
        clipped.tobytes()
        + counts[clipped == _OVERFLOW_MARKER].astype(np.int64).tobytes()
    )


def unpack_counts(packed: bytes, shape: Sequence[int]) -> np.ndarray:
    """Deserialize the output of `pack_counts` into an int64 array."""
    clipped = np.frombuffer(packed, np.uint8, math.prod(shape))
    counts = clipped.astype(np.int64)
    counts[clipped == _OVERFLOW_MARKER] = np.frombuffer(
        packed, np.int64, offset=len(clipped)
    )
    return counts.reshape(shape)


class _FeatureGroup(NamedTuple):
    """Features sharing a joint histogram by bins, label and node. `first_cells` is each row's flat index for node 0."""

    features: list[int]
    shape: tuple[int, ...]
    first_cells: np.ndarray


@dataclass(frozen=True, eq=False)
class SiblingSubtractionLevel(TreeLevel):
    """A `TreeLevel` that finds the same splits from fewer rows. Histogram axes are feature, bin, label and node.

    `right_is_smaller` is indexed by tree and parent node; roots are treated as smaller children.
    `used_bins` holds the number of bins defined by each feature's thresholds.
    `is_last` marks the final level, whose histograms are not needed for subtraction.
    """

    right_is_smaller: np.ndarray
    used_bins: Sequence[int]
    is_last: bool

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition of `row_blocks` into one histogram of the smaller children per tree."""
        histograms = np.zeros((len(self.multipliers), *self._shape()), dtype=np.int32)
        for block in unpack_blocks(batches, self.bins):
            self._add_rows(histograms, *block)
        for tree, histogram in enumerate(histograms):
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "of_parents": [False],
                    "counts": [pack_counts(histogram)],
                }
            )

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Choose one tree's splits. Unless `is_last`, the first output row holds the `counts` for all nodes."""
        smaller, parents = np.zeros((2, *self._shape()), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                tree = row["tree"]
                total = parents if row["of_parents"] else smaller
                total += unpack_counts(row["counts"], total.shape)

        histogram = smaller
        if self.splits:
            parents *= self.splits[-1][0][tree] != LEAF
            left = np.where(self.right_is_smaller[tree], parents - smaller, smaller)
            histogram = np.concatenate([left, parents - left], axis=3)
        num_nodes = histogram.shape[3]
        best_splits = self._best(
            tree,
            histogram[self.candidates[tree], :, :, np.arange(num_nodes)].swapaxes(2, 3),
        )
        counts = [None if self.is_last else pack_counts(histogram)] + [None] * (
            num_nodes - 1
        )
        yield best_splits.append_column("counts", pa.array(counts, pa.binary()))

    def _shape(self) -> tuple[int, int, int, int]:
        return len(self.used_bins), self.bins, 2, self.right_is_smaller.shape[1]

    def _add_rows(
        self,
        histograms: np.ndarray,
        draws: np.ndarray,
        labels: np.ndarray,
        bin_ids: np.ndarray,
    ) -> None:
        num_parents, groups = histograms.shape[4], []
        for features in self._groups(
            min(_MAX_COMBINATIONS, len(draws) // (num_parents * _ROWS_PER_COMBINATION))
        ):
            shape = (*(self.used_bins[feature] for feature in features), 2, num_parents)
            base_indices = np.ravel_multi_index((*bin_ids[features], labels, 0), shape)
            groups.append(
                _FeatureGroup(
                    features,
                    shape,
                    base_indices.astype(np.min_scalar_type(math.prod(shape))),
                )
            )

        group_counts = (
            self._child_counts(groups, draws, bin_ids)
            if self.splits
            else self._root_counts(groups, draws)
        )
        for tree, features, joint in group_counts:
            for feature in features[:-1]:
                by_feature_bin = joint.reshape(len(joint), -1, 2, num_parents)
                histograms[tree, feature, : len(joint)] += np.einsum(
                    "boln->bln", by_feature_bin
                )
                joint = np.einsum("b...->...", joint)
            histograms[tree, features[-1], : len(joint)] += joint

    def _root_counts(
        self, groups: Sequence[_FeatureGroup], draws: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (tree, features, counts) for the roots. A row has one index in all roots, so trees are bit-packed."""
        bits = (MAX_BOOTSTRAP_COUNT * len(draws)).bit_length()
        indices = [group.first_cells.astype(np.intp) for group in groups]
        for start in range(0, len(self.multipliers), 63 // bits):
            multipliers = self.multipliers[start : start + 63 // bits]
            weights = np.zeros(len(draws), dtype=np.int64)
            for multiplier in reversed(multipliers):
                weights <<= bits
                weights += bootstrap_counts(draws, multiplier)
            for group, group_indices in zip(groups, indices, strict=True):
                joint = np.zeros(group.shape, dtype=np.int64)
                np.add.at(joint.ravel(), group_indices, weights)
                for offset in range(len(multipliers)):
                    yield start + offset, group.features, (joint >> offset * bits) & (
                        2**bits - 1
                    )

    def _child_counts(
        self, groups: Sequence[_FeatureGroup], draws: np.ndarray, bin_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (tree, features, counts) for the smaller children."""
        for tree, (rows, nodes) in enumerate(self._smaller_children(bin_ids)):
            sample_counts = bootstrap_counts(
                draws.take(rows, mode="wrap"), self.multipliers[tree]
            )
            in_bag = np.flatnonzero(sample_counts > 0)
            rows, nodes, sample_counts = (
                values.take(in_bag, mode="wrap")
                for values in (rows, nodes, sample_counts)
            )
            weights = sample_counts.astype(np.int32)
            for features, shape, base_indices in groups:
                joint = np.zeros(shape, dtype=np.int32)
                np.add.at(
                    joint.ravel(),
                    (base_indices.take(rows, mode="wrap") + nodes).astype(np.intp),
                    weights,
                )
                yield tree, features, joint

    def _groups(self, max_combinations: int) -> list[list[int]]:
        """Group features so that each group has a single feature or at most `max_combinations` bin combinations."""
        groups: list[list[int]] = []
        for feature in np.argsort(self.used_bins)[::-1]:
            for group in groups:
                if (
                    math.prod(self.used_bins[member] for member in (*group, feature))
                    <= max_combinations
                ):
                    group.insert(0, feature)
                    break
            else:
                groups.append([feature])
        return groups

    def _smaller_children(
        self, bin_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree, yield the rows that reach the smaller child of a split and each row's parent node."""
        (num_trees, num_parents), size = self.right_is_smaller.shape, bin_ids.shape[1]
        test_bitsets, tests = self._tests(bin_ids)
        # Invert the last tests where needed so the smaller child is on the right. No row exceeds the last bin.
        oriented_tests = tests[-1] + len(test_bitsets) * ~self.right_is_smaller
        tests[-1] = np.where(self.splits[-1][0] == LEAF, self.bins - 1, oriented_tests)
        for nodes in traverse_trees(
            np.concatenate([test_bitsets, ~test_bitsets]), tests, num_trees, size
        ):
            rows = np.flatnonzero(nodes >= num_parents)
            yield rows, nodes.take(rows, mode="wrap") - num_parents
