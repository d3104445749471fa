"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

# A window's total load and the indices of its items.
Window = tuple[int, list[int]]
_MAX_SWAPS_PER_ITEM = 4


@dataclass
class _PartialPartition:
    """A partition of a subset of the items. Non-empty windows form a min-heap; empty windows are implicit."""

    windows: list[Window]
    heaviest: int

    def imbalance(self, num_windows: int) -> int:
        return self.heaviest - (
            self.windows[0][0] if len(self.windows) == num_windows else 0
        )

    def absorb(self, other: _PartialPartition, num_windows: int) -> None:
        """Merge the heaviest windows of ``other`` into this partition's lightest so the imbalances cancel."""
        num_empty = min(num_windows - len(self.windows), len(other.windows))
        lightest = [(0, []) for _ in range(num_empty)]
        lightest += [
            heapq.heappop(self.windows) for _ in range(len(other.windows) - num_empty)
        ]
        for (load, items), (other_load, other_items) in zip(
            lightest, sorted(other.windows, reverse=True)
        ):
            items.extend(other_items)
            heapq.heappush(self.windows, (load + other_load, items))
            self.heaviest = max(self.heaviest, load + other_load)


def partition(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` windows of near-equal load, sorted by descending load.

    Each item starts in its own partition, and the two most imbalanced partitions are merged
    until one remains. Ties are broken by lowest item index.
    """
    partials = [
        _PartialPartition([(size, [item])], size) for item, size in enumerate(sizes)
    ]
    heap = [(-size, item) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        smaller, larger = sorted(pair, key=lambda index: len(partials[index].windows))
        partials[larger].absorb(partials[smaller], num_windows)
        heapq.heappush(heap, (-partials[larger].imbalance(num_windows), larger))
    return sorted(partials[heap[0][1]].windows, reverse=True) if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into windows of the given ``capacity`` and return each window's item indices.

    The window count starts near a lower bound. On overflow, it grows by one plus a quarter of its
    excess over that bound, so inputs that pack poorly need few retries.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item is larger than the capacity of {capacity}")
    # A window holds at most n items larger than capacity / (n + 1).
    cardinality_bounds = (
        -(-sum(size * (n + 1) > capacity for size in sizes) // n) for n in range(1, 9)
    )
    lower_bound = max(1, -(-sum(sizes) // capacity), *cardinality_bounds)
    # Attempts with less than 0.25% slack are slow and usually fail.
    num_windows = lower_bound + lower_bound // 400
    while not _rebalance_windows(
        windows := partition(sizes, num_windows), sizes, capacity
    ):
        num_windows += 1 + (num_windows - lower_bound) // 4
    return [items for _, items in windows]


def _rebalance_windows(
    windows: list[Window], sizes: Sequence[int], capacity: int
) -> bool:
    """Rebalance overflowing windows in place with a bounded number of swaps. Return whether all windows fit."""
    remaining_swaps = _MAX_SWAPS_PER_ITEM * len(sizes)
    finalized_windows = []
    while remaining_swaps > 0 and len(windows) > 1 and windows[0][0] > capacity:
        for target in range(len(windows) - 1, 0, -1):
            remaining_swaps -= 1
            if windows[target][0] < capacity:
                windows[0], windows[target] = _find_balanced_split(
                    windows[0][1] + windows[target][1], sizes, capacity
                )
            if windows[0][0] <= capacity:
                break
        else:
            # The items are too large for swaps to help, so move the smallest out and finalize this window.
            (load, items), (other_load, other_items) = windows.pop(0), windows[-1]
            items.sort(key=sizes.__getitem__, reverse=True)
            while load > capacity:
                other_items.append(items.pop())
                load, other_load = (
                    load - sizes[other_items[-1]],
                    other_load + sizes[other_items[-1]],
                )
            finalized_windows.append((load, items))
            windows[-1] = other_load, other_items
        windows.sort(reverse=True)
    windows += finalized_windows
    return all(load <= capacity for load, _ in windows)


def _find_balanced_split(
    items: list[int], sizes: Sequence[int], capacity: int
) -> tuple[Window, Window]:
    """Return the most balanced two-way split whose lighter side fits within ``capacity``.

    Uses subset-sum bitmasks: bit n of ``masks[i]`` is set if a subset of the first i items sums to n.
    """
    masks = list(
        accumulate(
            (sizes[item] for item in items),
            lambda mask, size: mask | mask << size,
            initial=1,
        )
    )
    total_load = masks[-1].bit_length() - 1
    remaining_load = light_load = (
        masks.pop() % (2 << min(total_load // 2, capacity))
    ).bit_length() - 1
    heavy_items, light_items = [], []
    for item in reversed(items):
        if masks.pop() >> remaining_load & 1:
            heavy_items.append(item)
        else:
            light_items.append(item)
            remaining_load -= sizes[item]
    return (total_load - light_load, heavy_items), (light_load, light_items)
