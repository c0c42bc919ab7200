"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence

_NO_ITEM = -1


def partition(sizes: Sequence[int], initial_loads: Sequence[float]) -> list[int]:
    """Return a bin index for each item so that bins starting at `initial_loads` end up nearly balanced.

    Each item starts as its own partial partition, and the initial loads form one more. The two with
    the largest spread are merged, pairing the heaviest subset of one with the lightest of the other,
    until one remains. A subset is stored as (load, union-find root); bins are the roots numbered
    after the items.
    """
    num_items = len(sizes)
    num_bins = len(initial_loads)
    parent = list(range(num_items + num_bins))
    initial_subsets = sorted(
        ((load, num_items + bin_index) for bin_index, load in enumerate(initial_loads)),
        reverse=True,
    )
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        (initial_subsets[-1][0] - initial_subsets[0][0], num_items, initial_subsets)
    )
    heapq.heapify(heap)

    def pop_largest_spread() -> tuple[int, list[tuple[float, int]]]:
        _, tie_break, subsets = heapq.heappop(heap)
        return tie_break, subsets + [(0, _NO_ITEM)] * (num_bins - len(subsets))

    while len(heap) > 1:
        (tie_break, first), (_, second) = pop_largest_spread(), pop_largest_spread()
        merged = []
        for (load, root), (other_load, other_root) in zip(first, reversed(second)):
            child, merged_root = (
                (root, other_root) if root < other_root else (other_root, root)
            )
            if child != _NO_ITEM:
                parent[child] = merged_root
            merged.append((load + other_load, merged_root))
        merged.sort(reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], tie_break, merged))

    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return [merged_root - num_items for merged_root in parent[:num_items]]
