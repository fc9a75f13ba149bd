"""Vectorized tokenization and word hashing for batches of texts."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Any odd number works as the polynomial hash base, since it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def byte_to_char_positions(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return positions - np.searchsorted(
        np.flatnonzero(is_continuation_byte(data)), positions
    )


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with its character's class, calling ``classify`` once per distinct character."""
    ascii_classes = bytes(classify(chr(code_point)) for code_point in range(128))
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = classify(chr(code_point))
    classes[non_ascii] = class_lookup[code_points][
        np.cumsum(~is_continuation_byte(data[non_ascii])) - 1
    ]
    return classes


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = splitmix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(hashes, span_indices, splitmix64(tail_chunks ^ splitmix64(offsets)))
    return splitmix64(hashes)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``offsets[t]:offsets[t + 1]``
    and bytes ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, is_word_character: Callable[[str], bool] | None = None
    ):
        self.data, self.bounds = flat_bytes(texts)
        if is_word_character is None:
            is_word_byte = (self.data != 0x20) & (
                (self.data < 0x09) | (self.data > 0x0D)
            )
        else:
            is_word_byte = classify_bytes(self.data, is_word_character).view(bool)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word range, in constant time per range."""
        prefix_sums, inverse_powers = self._polynomial
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and per-text offsets. A text with fewer than ``n`` words yields one n-gram."""
        ngram_counts = np.maximum(self.counts - n + 1, 1)
        starts = concat_ranges(self.offsets[:-1], ngram_counts)
        ends = starts + np.repeat(np.minimum(self.counts, n), ngram_counts)
        return self.run_hashes(starts, ends), lengths_to_offsets(ngram_counts)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(self) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
