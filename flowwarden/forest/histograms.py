"""Build per-task histograms by tree node, feature bin and label, and select splits from the merged counts.

Node assignments and bootstrap counts are recomputed on every pass, so no state is stored per row
and tree. Counts are integers, so the totals do not depend on aggregation order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowwarden.forest.arrays import LEAF
from flowwarden.forest.walks import traverse_trees

# Lookup table from a random 16-bit value to a row's bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
_COPIES = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16).astype(
    np.uint8
)
MAX_BOOTSTRAP_COUNT = int(_COPIES.max())

# Large enough to amortize per-tree call overhead, small enough for a tree's bitsets to fit in the CPU cache.
BLOCK_ROWS = 40_000

_BLOCK_COLUMNS = ("draw", "label", "bins")


def weighted_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return midpoints between adjacent values that split them into at most `bins` bins of similar weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    weight_fractions = np.bincount(inverse, weights) / weights.sum()
    steps = np.arange(bins - 1)
    nearest = np.searchsorted(
        (np.cumsum(weight_fractions) - weight_fractions / 2)[1:], (steps + 1) / bins
    )
    # Shift thresholds that collide on a frequent value to the following midpoints.
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


def binned_pieces(
    batches: Iterator[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    bins: int,
    tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of draws, labels and binned features into one row per `task`, partitioned by draw alone.

    For each feature, `bins` holds the flow's bin index: the number of thresholds its value exceeds.
    """
    for batch in filter(len, batches):
        draws, labels, *features = (column.to_numpy() for column in batch.columns)
        bin_ids = np.array(
            list(map(np.searchsorted, thresholds, features)),
            dtype=np.min_scalar_type(bins),
        ).T
        order = np.argsort(draws % tasks)
        task_ids, starts = np.unique(draws[order] % tasks, return_index=True)
        columns = zip(
            _BLOCK_COLUMNS,
            (draws[order], labels[order].astype(np.uint8), bin_ids[order]),
            strict=True,
        )
        chunks = {
            name: [chunk.tobytes() for chunk in np.split(values, starts[1:])]
            for name, values in columns
        }
        yield pa.record_batch({"task": task_ids.astype(np.int32), **chunks})


def row_blocks(
    batches: Iterator[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's `draw`, `label` and `bins` bytes into one row per block of up to `size` flows."""
    size, buffers = size or BLOCK_ROWS, {name: bytearray() for name in _BLOCK_COLUMNS}

    def count_buffered_flows() -> int:
        return len(buffers["draw"]) // np.dtype(np.int64).itemsize

    def pop_block() -> pa.RecordBatch:
        block, num_buffered = {}, count_buffered_flows()
        for name, buffer in buffers.items():
            end = len(buffer) // num_buffered * size
            block[name] = [bytes(buffer[:end])]
            del buffer[:end]
        return pa.record_batch(block)

    for batch in batches:
        for name, buffer in buffers.items():
            buffer.extend(b"".join(batch[name].to_numpy(zero_copy_only=False)))
        while count_buffered_flows() >= size:
            yield pop_block()
    if count_buffered_flows():
        yield pop_block()


def unpack_blocks(
    batches: Iterator[pa.RecordBatch], bins: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Decode each block from `row_blocks` into draws, labels and bin indices of shape (features, rows)."""
    dtypes = (np.int64, np.uint8, np.min_scalar_type(bins))
    for batch in batches:
        for block in zip(batch["draw"], batch["label"], batch["bins"], strict=True):
            draws, labels, bin_ids = map(
                np.frombuffer, (column.as_py() for column in block), dtypes
            )
            yield draws, labels, bin_ids.reshape(len(draws), -1).T.copy()


def bootstrap_counts(draws: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Compute each row's bootstrap count by hashing its random 64-bit draw with the tree's odd multiplier."""
    return _COPIES.take(
        ((draws.view(np.uint64) * multiplier) >> np.uint64(48)).view(np.int64),
        mode="wrap",
    )


@dataclass(frozen=True, eq=False)
class TreeLevel:
    """Training state for one depth of all trees. Node n at depth d has children n and n + 2**d.

    `splits` holds the split feature and last left-side bin for each previous depth, indexed by (tree, node).
    `candidates` holds this depth's candidate features, indexed by (tree, candidate, node).
    Entries for nodes below a leaf are undefined.
    """

    splits: Sequence[tuple[np.ndarray, np.ndarray]]
    candidates: np.ndarray
    multipliers: np.ndarray
    class_weights: np.ndarray
    bins: int
    min_leaf_rows: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition of `row_blocks` output into one sparse histogram per tree."""
        num_trees, num_candidates, num_nodes = self.candidates.shape
        histograms = np.zeros(
            (num_trees, num_candidates, num_nodes * 2 * self.bins), dtype=np.int64
        )
        for block in unpack_blocks(batches, self.bins):
            self._add_rows(histograms, *block)
        for tree, histogram in enumerate(histograms):
            cells = np.flatnonzero(histogram)
            sparse = {"cells": cells.astype(np.int32), "counts": histogram.take(cells)}
            columns = {
                name: pa.ListArray.from_arrays([0, len(cells)], values)
                for name, values in sparse.items()
            }
            yield pa.record_batch({"tree": [tree], **columns})

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge one tree's partial histograms and select each node's split with the highest positive Gini gain."""
        _, num_candidates, num_nodes = self.candidates.shape
        histogram = np.zeros(num_candidates * num_nodes * 2 * self.bins, dtype=np.int64)
        for batch in batches:
            tree = batch["tree"][0].as_py()
            np.add.at(
                histogram,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        yield self._best(tree, histogram.reshape(num_candidates, num_nodes, 2, -1))

    def _best(self, tree: int, histogram: np.ndarray) -> pa.RecordBatch:
        """Return each node's best split, if any, from counts indexed by (candidate, node, label, bin)."""
        num_nodes = histogram.shape[1]
        # Axes: node, flattened (candidate, last left-side bin), label.
        left = histogram.cumsum(axis=3).transpose(1, 0, 3, 2).reshape(num_nodes, -1, 2)
        right = left[:, -1:] - left
        gains = self._gains(left, right)
        node = np.arange(num_nodes)
        best = gains.argmax(axis=1)
        candidate, last_bin = np.divmod(best, self.bins)
        child_counts = np.hstack([left[node, best], right[node, best]])
        return pa.record_batch(
            {
                "tree": np.full(num_nodes, tree),
                "node": node,
                "feature": np.where(
                    gains[node, best] > 0, self.candidates[tree, candidate, node], LEAF
                ).astype(np.int32),
                "last_bin": last_bin.astype(np.int32),
                "sides": pa.ListArray.from_arrays(
                    np.arange(num_nodes + 1) * child_counts.shape[1],
                    child_counts.ravel(),
                ),
            }
        )

    def _add_rows(
        self,
        histograms: np.ndarray,
        draws: np.ndarray,
        labels: np.ndarray,
        bin_ids: np.ndarray,
    ) -> None:
        """Add one block's counts to `histograms` in place. `bin_ids` has shape (features, rows)."""
        cell_dtype = np.min_scalar_type(histograms.shape[2])
        for tree, nodes in enumerate(
            traverse_trees(*self._tests(bin_ids), len(histograms), len(draws))
        ):
            sample_counts = bootstrap_counts(draws, self.multipliers[tree])
            rows = np.flatnonzero(sample_counts > 0)
            weights = sample_counts.take(rows, mode="wrap").astype(np.int64)
            node_and_label = (2 * nodes + labels).take(rows, mode="wrap")
            cell_offsets = node_and_label.astype(cell_dtype) * self.bins
            node_label_ids = node_and_label.astype(np.intp)
            feature_offsets = self.candidates[tree].repeat(2, axis=1).astype(
                np.intp
            ) * len(draws)
            for counts, offsets in zip(histograms[tree], feature_offsets, strict=True):
                row_bins = bin_ids.take(
                    offsets.take(node_label_ids, mode="wrap") + rows, mode="wrap"
                )
                np.add.at(counts, (cell_offsets + row_bins).astype(np.intp), weights)

    def _tests(self, bin_ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return bitsets of the rows above each (feature, bin), and the bitset index of each previous split."""
        last_bins = np.arange(self.bins, dtype=bin_ids.dtype)[:, None]
        bitsets = np.concatenate(
            [np.packbits(column > last_bins, axis=1) for column in bin_ids]
        )
        return bitsets, [
            feature.astype(np.intp) * self.bins + last_bin
            for feature, last_bin in self.splits
        ]

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weighted impurity decrease up to a per-node factor, or 0 if either child has too few rows."""
        is_valid = np.minimum(left.sum(axis=2), right.sum(axis=2)) >= self.min_leaf_rows
        weighted_counts = (
            np.stack([left[is_valid], right[is_valid]]) * self.class_weights
        )
        covers = weighted_counts.sum(axis=2)
        p_malicious = weighted_counts[:, :, 1] / covers
        gains = np.zeros(is_valid.shape)
        gains[is_valid] = covers.prod(axis=0) * (p_malicious[0] - p_malicious[1]) ** 2
        return gains
