"""A compressed full-text index (FM-index) over integer sequences, with batched pattern search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000).
"""

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, run_start_mask

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree over two or more symbols, using at most two bits per symbol above the sequence's entropy.

    Splits are balanced by symbol frequency rather than alphabet size, so frequent symbols have short
    paths. Each node is identified by its split symbol, and all nodes share one bit vector.
    """

    def __init__(self, sequence: np.ndarray, cum_counts: np.ndarray):
        """Build the tree. ``cum_counts[s]`` is the number of symbols in the sequence less than ``s``."""
        alphabet_size = len(cum_counts) - 1
        self._starts = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        self._depths = np.zeros(alphabet_size, np.uint8)
        low = np.array([0])
        high = np.array([alphabet_size])
        child_slots = np.array([0])
        levels = []
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            middle = cum_counts[low] + sizes // 2
            nodes = np.searchsorted(cum_counts, middle)
            nodes = np.clip(
                nodes - (middle - cum_counts[nodes - 1] < cum_counts[nodes] - middle),
                low + 1,
                high - 1,
            )
            self._children[child_slots] = nodes
            self._starts[nodes] = sum(map(len, levels)) + lengths_to_offsets(sizes)[:-1]
            is_right = sequence >= np.repeat(nodes.astype(sequence.dtype), sizes)
            levels.append(is_right)
            low = np.append(low, nodes)
            high = np.append(nodes, high)
            child_slots = np.append(2 * nodes, 2 * nodes + 1)
            is_internal = high - low > 1
            self._depths[low[~is_internal]] = len(levels)
            sequence = np.append(
                sequence.compress(~is_right), sequence.compress(is_right)
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            child_slots = child_slots[is_internal]
        bits = np.concatenate(
            [*levels, np.zeros(64 - sum(map(len, levels)) % 64, bool)]
        )
        self._blocks = np.packbits(bits, bitorder="little").view("<u8")
        self._block_ones = lengths_to_offsets(np.bitwise_count(self._blocks))
        self._node_ones = self._ones_before(self._starts)

    @property
    def bits(self) -> int:
        """The length of the bit vector."""
        return 64 * len(self._blocks)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        masked_blocks = self._blocks.take(block_indices) & _LOW_BIT_MASKS.take(
            positions & 63
        )
        return self._block_ones.take(block_indices) + np.bitwise_count(masked_blocks)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        nodes = np.full(len(symbols), self._children[0])
        for num_finished in np.cumsum(np.bincount(depths))[:-1]:
            active_nodes = nodes[num_finished:]
            local_positions = positions[:, num_finished:]
            is_right = symbols[num_finished:] >= active_nodes
            ones = self._ones_before(
                self._starts.take(active_nodes) + local_positions
            ) - self._node_ones.take(active_nodes)
            local_positions[:] = np.where(is_right, ones, local_positions - ones)
            active_nodes[:] = self._children.take(2 * active_nodes + is_right)
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


def _sorted_rotations(text: np.ndarray, min_prefix_len: int) -> np.ndarray:
    """Return the start indices of a text's rotations, sorted by at least their first ``min_prefix_len`` symbols."""
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        bit_width = int(ranks.max()).bit_length()
        keys = np.zeros(len(text), np.int64)
        for step in range(63 // bit_width):
            keys = keys << bit_width | np.roll(ranks, -step * prefix_len)
        order = np.argsort(keys)
        prefix_len *= 63 // bit_width
        if prefix_len >= min_prefix_len:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]))


class FMIndex:
    """The Burrows-Wheeler transform of a set of sequences, stored in a wavelet tree. The originals are not kept."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        """Index a ragged array of positive symbols. A zero sentinel ends each sequence, so no match spans two."""
        text = np.insert(symbols, offsets[1:], 0)
        order = _sorted_rotations(text, np.diff(offsets).max() + 1)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self.tree = WaveletTree(text[order - 1], self._smaller)

    def _search_backward(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        min_starts: np.ndarray,
        min_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the start of the longest match ending before each of ``ends``, bounded below by ``min_starts``."""
        starts = ends.copy()
        active = np.flatnonzero(starts > min_starts)
        suffix_ranges = np.tile([[0], [self._smaller[-1]]], len(active))
        while len(active):
            symbol = symbols[starts[active] - 1]
            suffix_ranges = self._smaller[symbol] + self.tree.rank(
                symbol, suffix_ranges
            )
            matched = (suffix_ranges[1] - suffix_ranges[0] >= min_counts[active]) & (
                symbol > 0
            )
            starts[active] -= matched
            can_extend = matched & (starts[active] > min_starts[active])
            active = active[can_extend]
            suffix_ranges = suffix_ranges.compress(can_extend, axis=1)
        return starts

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each symbol of the given patterns.

        A match for pattern ``i`` must occur in the index at least ``min_counts[i]`` times. The start of
        the longest match is non-decreasing in its end position. If two ends share a start, so do all
        ends between them, and only the remaining intervals are bisected and searched again.
        """
        symbols = np.where(symbols < len(self._smaller) - 1, symbols, 0)
        starts = np.zeros(len(symbols) + 1, np.int64)
        low, low_start, high = offsets[:-1], offsets[:-1], offsets[1:]
        high_start = self._search_backward(symbols, high, low_start, min_counts)
        while len(low):
            resolved = (high - low <= 1) | (low_start == high_start)
            resolved_nonempty = resolved & (high > low)
            starts[low[resolved_nonempty]] = high_start[resolved_nonempty]
            low, low_start, high, high_start, min_counts = (
                values[~resolved]
                for values in (low, low_start, high, high_start, min_counts)
            )
            middle = (low + high) // 2
            middle_start = self._search_backward(symbols, middle, low_start, min_counts)
            low, low_start = np.append(low, middle), np.append(low_start, middle_start)
            high, high_start = np.append(middle, high), np.append(
                middle_start, high_start
            )
            min_counts = np.tile(min_counts, 2)
        return np.arange(1, len(symbols) + 1) - np.maximum.accumulate(starts[:-1])
