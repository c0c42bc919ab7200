"""Exact path-dependent Shapley values of a forest's score (Lundberg et al., 2018).

A leaf's effect on a flow's contributions depends only on the flow's decisions at the splits above
that leaf: a bitmask of at most eight bits. Lookup tables for all 256 masks are precomputed once per
task and shared by the leaves along a branch, so each flow needs only comparisons and lookups.
In dense subtrees, flows are deduplicated by decision pattern to avoid repeating those lookups.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from flowwarden.forest.arrays import LEAF, MAX_DEPTH, Forest

_ByFeature = list[np.ndarray] | dict[int, np.ndarray]

_CASES = np.arange(2**MAX_DEPTH, dtype=np.uint8)

# Process leaves in chunks to limit temporary arrays to a few megabytes.
_CHUNK_LEAVES = 256

# Flows are deduplicated in subtrees rooted at these depths, whose splits fit into a 64-bit pattern.
_SUBTREE_DEPTHS = (2, 4)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# With fewer branches in a subtree, deduplication costs more than it saves.
_LEAST_BRANCHES = 4


class _Paths:
    """The path from the root to each node, with one slot per distinct feature tested on it.

    `turns` has bit d set if the path goes right at depth d. Per slot, `tests` has bit d set if the
    feature is tested at depth d, and `share` is the fraction of the cover that passes those tests.
    """

    def __init__(self, forest: Forest) -> None:
        num_nodes = len(forest.feature)
        self.turns = np.zeros(num_nodes, dtype=np.uint8)
        self.feature = np.full((num_nodes, MAX_DEPTH), LEAF)
        self.tests = np.zeros((num_nodes, MAX_DEPTH), dtype=np.uint8)
        self.share = np.ones((num_nodes, MAX_DEPTH))
        for depth, splits in enumerate(forest.levels()):
            if depth == MAX_DEPTH:
                raise ValueError(
                    f"contributions need trees of depth {MAX_DEPTH} at most"
                )
            path_features = self.feature[splits]
            split_features = forest.feature[splits]
            slot = np.argmax(
                (path_features == split_features[:, None]) | (path_features == LEAF),
                axis=1,
            )
            for direction, child in enumerate(
                (forest.left[splits], forest.right[splits])
            ):
                for field in (self.turns, self.feature, self.tests, self.share):
                    field[child] = field[splits]
                self.turns[child] |= direction << depth
                self.feature[child, slot] = split_features
                self.tests[child, slot] |= 1 << depth
                self.share[child, slot] *= forest.cover[child] / forest.cover[splits]


def base_value(forest: Forest) -> float:
    """Return the forest's expected score when no feature is known."""
    leaves = forest.leaves()
    leaf_weights = _Paths(forest).share[leaves].prod(axis=1)
    return float((leaf_weights * forest.p_malicious[leaves]).sum() / len(forest.roots))


class ShapleyTables:
    """Computes contributions for a matrix with one column per flow and one row per feature."""

    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        self._tables = _branch_tables(forest)
        self._bushy = {
            root: splits
            for depth in _SUBTREE_DEPTHS
            for root, splits in _subtree_splits(forest, depth).items()
            if sum(split in self._tables for split in splits)
            >= _LEAST_BRANCHES * 2 ** (_SUBTREE_DEPTHS[-1] - depth)
        }
        # Compare values and thresholds by their ranks among the thresholds, which use less memory.
        self._cuts = []
        ranks = np.zeros(len(forest.feature), dtype=np.intp)
        for feature in range(len(forest.columns)):
            uses_feature = forest.feature == feature
            thresholds, ranks[uses_feature] = np.unique(
                forest.threshold[uses_feature], return_inverse=True
            )
            self._cuts.append(thresholds)
        fields = (forest.feature, ranks, forest.left, forest.right)
        self._nodes = list(zip(*(field.tolist() for field in fields), strict=True))

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each flow's score, in the same shape as `features`."""
        # Map NaN to -inf: searchsorted would rank it last, but it exceeds no threshold.
        ranks = [
            np.searchsorted(thresholds, np.fmax(values, -np.inf)).astype(
                np.min_scalar_type(len(thresholds))
            )
            for thresholds, values in zip(self._cuts, features, strict=True)
        ]
        sums = [np.zeros(features.shape[1]) for _ in features]
        for root in self._forest.roots:
            self._add_below(sums, ranks, root, 0, np.uint8(0))
        return np.array(sums) / len(self._forest.roots)

    def _add_below(
        self,
        sums: _ByFeature,
        ranks: _ByFeature,
        root: int,
        depth: int,
        masks: np.ndarray,
    ) -> None:
        """Add the contributions of the leaves below `root`. `masks` holds each flow's decisions above it."""
        stack = [(root, depth, masks)]
        while stack:
            node, depth, masks = stack.pop()
            feature, rank, left, right = self._nodes[node]
            if node != root and node in self._bushy:
                self._add_by_pattern(sums, ranks, node, depth, masks)
            elif feature != LEAF:
                masks = masks + (ranks[feature] > rank).view(np.uint8) * np.uint8(
                    1 << depth
                )
                if node in self._tables:
                    self._add_branch(sums, node, masks)
                stack += [(left, depth + 1, masks), (right, depth + 1, masks)]

    def _add_branch(self, sums: _ByFeature, end: int, masks: np.ndarray) -> None:
        index = masks.astype(np.intp)
        for feature, table in self._tables[end]:
            sums[feature] += table.take(index, mode="wrap")

    def _add_by_pattern(
        self,
        sums: _ByFeature,
        ranks: _ByFeature,
        root: int,
        depth: int,
        masks: np.ndarray,
    ) -> None:
        """Like `_add_below`, but deduplicate flows by decision pattern before the lookups."""
        tests = [self._nodes[split][:2] for split in self._bushy[root]]
        patterns = np.zeros((len(masks), 8), dtype=np.uint8)
        for start in range(0, len(tests), 8):
            byte = np.zeros(len(masks), dtype=np.uint8)
            for feature, rank in tests[start : start + 8]:
                byte += byte
                byte += (ranks[feature] > rank).view(np.uint8)
            patterns[:, start // 8] = byte
        selected, inverse = _deduplicate_patterns(
            patterns.view(np.uint64).ravel(), masks
        )

        selected_ranks = {
            feature: ranks[feature].take(selected, mode="wrap")
            for feature in dict(tests)
        }
        selected_sums = defaultdict(lambda: np.zeros(len(selected)))
        self._add_below(
            selected_sums, selected_ranks, root, depth, masks.take(selected)
        )
        for feature, contribution in selected_sums.items():
            sums[feature] += contribution.take(inverse, mode="wrap")


def _deduplicate_patterns(
    patterns: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate flows by `patterns` and `masks`, returning representative indices and the inverse mapping.

    Duplicates may remain: a flow that loses its hash slot to another pattern is its own representative.
    """
    indices = np.arange(len(patterns))
    hash_bits = len(patterns).bit_length() + 1
    slots = (
        (patterns * _HASH_MULTIPLIER + masks) * _HASH_MULTIPLIER
        >> np.uint64(64 - hash_bits)
    ).view(np.int64)
    hash_table = np.empty(2**hash_bits, dtype=np.intp)
    hash_table[slots] = indices
    matches = hash_table.take(slots, mode="wrap")
    matches = np.where(
        (patterns.take(matches, mode="wrap") == patterns)
        & (masks.take(matches, mode="wrap") == masks),
        matches,
        indices,
    )
    selected = np.flatnonzero(matches == indices)
    positions = np.empty_like(indices)
    positions[selected] = indices[: len(selected)]
    return selected, positions.take(matches, mode="wrap")


def _subtree_splits(forest: Forest, depth: int) -> dict[int, list[int]]:
    """Map each split at `depth` to all splits in its subtree, including itself."""
    roots = np.arange(len(forest.feature))
    splits_by_root = defaultdict(list)
    for splits in list(forest.levels())[depth:]:
        roots[forest.left[splits]] = roots[forest.right[splits]] = roots[splits]
        for root, split in zip(roots[splits].tolist(), splits.tolist(), strict=True):
            splits_by_root[root].append(split)
    return splits_by_root


def _branch_tables(forest: Forest) -> dict[int, list[tuple[int, np.ndarray]]]:
    """Map each branch's last split to the features tested on the branch and their values per decision mask."""
    paths, leaves = _Paths(forest), forest.leaves()
    ends, branch_of_leaf = np.unique(_branch_ends(forest)[leaves], return_inverse=True)
    branch_features = paths.feature[forest.left[ends]]

    # One table row per branch and slot. A leaf's slots are a prefix of its branch's slots.
    branch, slot = np.nonzero(branch_features != LEAF)
    tables = np.zeros((len(branch), len(_CASES)))
    row_offsets = np.searchsorted(branch, branch_of_leaf)
    widths = (paths.feature[leaves] != LEAF).sum(axis=1)
    for width in range(1, MAX_DEPTH + 1):
        leaf_indices = np.flatnonzero(widths == width)
        for start in range(0, len(leaf_indices), _CHUNK_LEAVES):
            chunk = leaf_indices[start : start + _CHUNK_LEAVES]
            leaf_tables = _leaf_tables(
                paths, leaves[chunk], width, forest.p_malicious[leaves[chunk]]
            )
            for row, leaf_table in zip(row_offsets[chunk], leaf_tables, strict=True):
                tables[row : row + width] += leaf_table

    tables_by_end = defaultdict(list)
    for end, feature, table in zip(
        ends[branch].tolist(),
        branch_features[branch, slot].tolist(),
        tables,
        strict=True,
    ):
        tables_by_end[end].append((feature, table))
    return tables_by_end


def _branch_ends(forest: Forest) -> np.ndarray:
    """Map each leaf to a terminal split whose path from the root includes all of the leaf's ancestors."""
    end = np.arange(len(forest.feature))
    is_split = forest.feature != LEAF
    for splits in reversed(list(forest.levels())):
        left = forest.left[splits]
        right = forest.right[splits]
        end[splits] = np.select(
            [is_split[left], is_split[right]], [end[left], end[right]], splits
        )
        for child in (left, right):
            end[child] = np.where(is_split[child], end[child], end[splits])
    return end


def _leaf_tables(
    paths: _Paths, leaves: np.ndarray, width: int, values: np.ndarray
) -> np.ndarray:
    """Compute contributions by leaf, slot and decision mask for leaves with `width` distinct path features.

    A known feature weights the leaf by 1 if the flow satisfies its tests and 0 otherwise; an unknown
    one by its cover fraction. The Shapley value in this product game is the feature's weight difference
    times the integral over t in [0, 1] of the other factors, each interpolated from unknown to known by t.
    The integrand is a polynomial of degree below 8, which four Gauss-Legendre points integrate exactly.
    """
    follows_path = (np.arange(2**width)[:, None] >> np.arange(width)) & 1
    cover_fraction = paths.share[leaves, None, :width]
    difference = follows_path - cover_fraction
    integral = 0.0
    for point, weight in zip(
        *np.polynomial.legendre.leggauss(MAX_DEPTH // 2), strict=True
    ):
        factors = cover_fraction + difference * ((point + 1) / 2)
        integral += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
    by_pattern = values[:, None, None] * difference * integral

    mismatches = _CASES ^ paths.turns[leaves, None]
    pattern = sum(
        (mismatches & paths.tests[leaves, slot, None] == 0).view(np.uint8) << slot
        for slot in range(width)
    )
    return by_pattern[np.arange(len(leaves))[:, None], pattern].transpose(0, 2, 1)
