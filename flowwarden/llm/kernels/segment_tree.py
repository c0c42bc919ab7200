"""A segment tree that sums character and token counts over the segments of one text."""

from collections.abc import Sequence

import numpy as np


class SegmentTree:
    """An array-backed complete binary tree: node 1 is the root, and the leaves are the second half.

    Every node holds (character count, token count). Leaves may be empty, providing capacity for later edits.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def of_leaves(cls, leaves: Sequence[Sequence[int]]) -> "SegmentTree":
        """Build a tree from the (character count, token count) of each segment."""
        level_size = 1 << max(0, len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * level_size, 2), "<i4")
        nodes[level_size : level_size + len(leaves)] = np.reshape(leaves, (-1, 2))
        while level_size > 1:
            nodes[level_size // 2 : level_size] = (
                nodes[level_size : 2 * level_size : 2]
                + nodes[level_size + 1 : 2 * level_size : 2]
            )
            level_size //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        """Deserialize a tree from the output of `to_bytes`."""
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        """Serialize the nodes as little-endian 32-bit integers."""
        return self._nodes.tobytes()

    @property
    def characters(self) -> int:
        """The character count of the text."""
        return self._nodes.item(1, 0)

    @property
    def tokens(self) -> int:
        """The token count of the text."""
        return self._nodes.item(1, 1)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (node index, start offset, end offset) of the leaf containing `position`, clamped to the text."""
        node = 1
        start = 0
        position = min(max(position, 0), self.characters - 1)
        while 2 * node < len(self._nodes):
            node *= 2
            if position >= start + (left_length := self._nodes.item(node, 0)):
                node, start = node + 1, start + left_length
        return node, start, start + self._nodes.item(node, 0)

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> None:
        """Replace leaf nodes `first` to `last` (inclusive) with `leaves` and update their ancestors' sums.

        If the new leaves don't fit, the tree is rebuilt from its stored counts without retokenizing any text.
        """
        nodes, capacity = self._nodes, last - first + 1
        if len(leaves) > capacity:
            updated_leaves = [
                *nodes[len(nodes) // 2 : first].tolist(),
                *leaves,
                *nodes[last + 1 :].tolist(),
            ]
            self._nodes = self.of_leaves(
                [leaf for leaf in updated_leaves if leaf[0]]
            )._nodes
            return
        nodes[first : last + 1] = leaves + [(0, 0)] * (capacity - len(leaves))
        while first > 1:
            first, last = first // 2, last // 2
            children = nodes[2 * first : 2 * last + 2]
            nodes[first : last + 1] = children[::2] + children[1::2]
