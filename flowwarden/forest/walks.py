"""Vectorized tree traversal. Bitsets represent the rows in each node and the rows that pass each test."""

from collections.abc import Iterator, Sequence

import numpy as np

from flowwarden.forest.arrays import LEAF, MAX_DEPTH, Forest

# Traversal is faster when trees average at least this many leaves and at most this many distinct comparisons.
_MIN_LEAVES = 96
_MAX_COMPARISONS = 32


def traverse_trees(
    test_bitsets: np.ndarray, tests: Sequence[np.ndarray], num_trees: int, size: int
) -> Iterator[np.ndarray]:
    """For each tree, yield the node that each of `size` rows reaches. Node n at depth d has children n and n + 2**d.

    `tests` maps depth, tree and node to the index in `test_bitsets` of the rows that would go right.
    """
    node_bitsets = np.empty((2 ** len(tests), test_bitsets.shape[1]), np.uint8)
    for tree in range(num_trees):
        node_bitsets[0], nodes = 0xFF, np.zeros(size, np.uint8)
        for depth, test in enumerate(tests):
            left = node_bitsets[: 2**depth]
            right = node_bitsets[2**depth : 2 ** (depth + 1)]
            test_bitsets.take(test[tree], axis=0, out=right, mode="wrap")
            right &= left
            if depth + 1 < len(tests):
                left ^= right
            nodes += np.unpackbits(np.bitwise_or.reduce(right), count=size) * 2**depth
        yield nodes


class TraversalScorer:
    """Scores a matrix with one column per flow and one row per feature, reusing comparisons across trees."""

    def __init__(self, forest: Forest) -> None:
        is_split = forest.feature != LEAF
        self._comparisons = _comparisons(forest)
        # Treat each leaf as its own child, with a test that is always false.
        test_of_node = np.full(len(is_split), len(self._comparisons))
        test_of_node[is_split] = [
            self._comparisons[split] for split in _iter_splits(forest)
        ]
        nodes, self._tests = forest.roots[:, None], []
        while is_split[nodes].any():
            self._tests.append(test_of_node[nodes])
            nodes = np.hstack(
                [
                    np.where(is_split[nodes], child[nodes], nodes)
                    for child in (forest.left, forest.right)
                ]
            )
        self._values = forest.p_malicious[nodes]

    @staticmethod
    def suits(forest: Forest) -> bool:
        """Return whether traversal outperforms a `LeafIndex`, as for full trees fit on large, binned datasets."""
        num_trees = len(forest.roots)
        return (
            len(forest.leaves()) >= _MIN_LEAVES * num_trees
            and len(list(forest.levels())) <= MAX_DEPTH
            and len(_comparisons(forest)) <= _MAX_COMPARISONS * num_trees
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each flow's mean leaf value across the trees."""
        num_trees = len(self._values)
        size = features.shape[1]
        test_bitsets = np.zeros(
            (len(self._comparisons) + 1, (size + 7) // 8), dtype=np.uint8
        )
        for (feature, threshold), index in self._comparisons.items():
            test_bitsets[index] = np.packbits(features[feature] > threshold)
        sums = np.zeros(size)
        for values, nodes in zip(
            self._values,
            traverse_trees(test_bitsets, self._tests, num_trees, size),
            strict=True,
        ):
            sums += values.take(nodes, mode="wrap")
        return sums / num_trees


def _iter_splits(forest: Forest) -> Iterator[tuple[int, float]]:
    is_split = forest.feature != LEAF
    return zip(
        forest.feature[is_split].tolist(),
        forest.threshold[is_split].tolist(),
        strict=True,
    )


def _comparisons(forest: Forest) -> dict[tuple[int, float], int]:
    """Map each distinct (feature, threshold) pair to an index."""
    return {
        split: index for index, split in enumerate(sorted(set(_iter_splits(forest))))
    }
