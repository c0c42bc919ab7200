"""Flat array representation of a forest, with one entry per node."""

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_DEPTH = 8
LEAF = -1


@dataclass(frozen=True, eq=False)
class Forest:
    """Node arrays for all trees, concatenated in tree order. `roots` holds each tree's start offset."""

    tree_ids: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    p_malicious: np.ndarray
    fill_values: np.ndarray
    columns: np.ndarray
    headers: np.ndarray

    @classmethod
    def from_trees(
        cls, trees: pa.Table, fill_values: list[float], features: Mapping[str, str]
    ) -> "Forest":
        """Build a forest from rows of `tree_id` and `nodes`. `features` maps column names to CSV headers."""
        node_counts = pc.list_value_length(trees["nodes"]).to_numpy()
        roots = np.cumsum(node_counts) - node_counts
        root_offsets = np.repeat(roots, node_counts)
        nodes = trees["nodes"].combine_chunks().flatten()
        return cls(
            tree_ids=trees["tree_id"].to_numpy(),
            roots=roots,
            feature=pc.index_in(nodes.field("feature"), pa.array(list(features)))
            .fill_null(LEAF)
            .to_numpy(),
            threshold=nodes.field("threshold").fill_null(0.0).to_numpy(),
            left=nodes.field("left_child").fill_null(0).to_numpy() + root_offsets,
            right=nodes.field("right_child").fill_null(0).to_numpy() + root_offsets,
            cover=nodes.field("cover").to_numpy(),
            p_malicious=nodes.field("p_malicious").to_numpy(),
            fill_values=np.array(fill_values, dtype=float),
            columns=np.array(list(features)),
            headers=np.array(list(features.values())),
        )

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the arrays keyed by field name."""
        return dict(vars(self))

    def to_bytes(self) -> bytes:
        """Serialize the model to a deterministic NumPy archive whose bytes depend only on the forest."""
        buffer = io.BytesIO()
        np.savez(buffer, **self.arrays())
        return buffer.getvalue()

    def leaves(self) -> np.ndarray:
        """Return the leaf node indices in tree order."""
        return np.flatnonzero(self.feature == LEAF)

    def tree_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of the tree containing each node."""
        return np.searchsorted(self.roots, nodes, side="right") - 1

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the split node indices of all trees breadth-first, one array per depth."""
        nodes = self.roots
        while len(splits := nodes[self.feature[nodes] != LEAF]):
            yield splits
            nodes = np.concatenate([self.left[splits], self.right[splits]])
