"""Bin packing within one shard: best-fit decreasing, followed by local search over item exchanges."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, offsets_to_row_indices

MAX_SWEEPS = 40


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


class _UnderfullBinIndex:
    """Index from item size to the underfull bins that contain it, sorted by ascending load."""

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins, self.capacity = bins, capacity
        self.fills = [sum(sizes) for sizes in bins]
        self._holders = defaultdict(list)
        self._lowest_fill = np.full(capacity + 1, capacity)
        for bin_id in self.underfull():
            self._list(bin_id, True)

    def underfull(self) -> list[int]:
        """Return the ids of bins that are neither full nor empty, fullest first."""
        bin_ids = [
            bin_id for bin_id, load in enumerate(self.fills) if 0 < load < self.capacity
        ]
        return sorted(bin_ids, key=self.fills.__getitem__, reverse=True)

    def _list(self, bin_id: int, insert: bool) -> None:
        entry = self.fills[bin_id], bin_id
        for size in set(self.bins[bin_id]):
            entries = self._holders[size]
            if insert:
                insort(entries, entry)
            else:
                del entries[bisect_left(entries, entry)]
            self._lowest_fill[size] = entries[0][0] if entries else self.capacity

    def _best(self, bin_id: int) -> tuple[tuple[int, ...], int] | None:
        """Return the exchange (up to two items out, one in) that most increases the sum of squared loads, if any."""
        sizes = self.bins[bin_id]
        load = self.fills[bin_id]
        distinct_sizes = sorted(set(sizes))
        equal_pairs = [(size, size) for size in distinct_sizes if sizes.count(size) > 1]
        candidates = [
            (),
            *zip(distinct_sizes),
            *combinations(distinct_sizes, 2),
            *equal_pairs,
        ]
        load_deltas = np.arange(1, self.capacity - load + 1)
        incoming_sizes = (
            np.array([sum(candidate) for candidate in candidates])[:, None]
            + load_deltas
        )
        gains = load_deltas * (load + load_deltas - self._lowest_fill[incoming_sizes])
        row, col = divmod(int(gains.argmax()), len(load_deltas))
        return (
            (candidates[row], int(incoming_sizes[row, col]))
            if gains[row, col] > 0
            else None
        )

    def _move(self, sizes: tuple[int, ...], source: int, target: int) -> None:
        for size in sizes:
            self.bins[source].remove(size)
            self.bins[target].append(size)
            self.fills[source] -= size
            self.fills[target] += size

    def fill_up(self, bin_id: int) -> bool:
        """Apply all improving exchanges for one bin and return whether any were made."""
        initial_load = self.fills[bin_id]
        if not initial_load:
            return False
        self._list(bin_id, False)
        while self.fills[bin_id] < self.capacity and (exchange := self._best(bin_id)):
            outgoing_sizes, incoming_size = exchange
            _, donor_id = self._holders[incoming_size][0]
            self._list(donor_id, False)
            self._move(outgoing_sizes, bin_id, donor_id)
            self._move((incoming_size,), donor_id, bin_id)
            self._list(donor_id, True)
        if self.fills[bin_id] < self.capacity:
            self._list(bin_id, True)
        return self.fills[bin_id] > initial_load


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Move items, or swap them one-for-one or two-for-one, while the sum of squared bin loads increases.

    This concentrates free space in fewer bins until they are empty. The search stops at a local
    optimum, when the bin count reaches its lower bound, or after ``MAX_SWEEPS`` passes over all bins.
    """
    bin_index = _UnderfullBinIndex([list(sizes) for sizes in bins], capacity)
    min_bins = -(-sum(bin_index.fills) // capacity)
    for _ in range(MAX_SWEEPS):
        if np.count_nonzero(bin_index.fills) == min_bins or not sum(
            map(bin_index.fill_up, bin_index.underfull())
        ):
            break
    return [sizes for sizes in bin_index.bins if sizes]


def pack_bins(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items of positive ``sizes`` and return their indices, bin ids and in-bin offsets, in packed order."""
    bins = improve_packing(best_fit_decreasing(sizes.tolist(), capacity), capacity)
    packed_sizes = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(contents) for contents in bins])
    item_indices = np.empty(len(sizes), np.int64)
    item_indices[np.argsort(packed_sizes, kind="stable")] = np.argsort(
        sizes, kind="stable"
    )
    bin_ids = offsets_to_row_indices(bin_offsets)
    item_offsets = lengths_to_offsets(packed_sizes)
    return item_indices, bin_ids, item_offsets[:-1] - item_offsets[bin_offsets[bin_ids]]
