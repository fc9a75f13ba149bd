"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Removing the last token of an encoding leaves the encoding of the shorter prefix. So among the tokens
that end at a position, exactly one can follow the last token of the preceding prefix without BPE
merging across their boundary. The count at that position is that prefix's count plus one.
"""

import json
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from playtally.llm.tokenizer import RaggedArray, map_distinct_words
from playtally.llm.words import (
    byte_to_char_positions,
    classify_bytes,
    is_continuation_byte,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Suffixes that form a separate word together with a leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_WHITESPACE = 0
_ID_BITS = 24


@cache
def _classify_char(character: str) -> int:
    """Classify as whitespace, letter, digit or other via ``tokenizers``, whose Unicode tables differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    same_class = [
        len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1 for sample in "a1!"
    ]
    return same_class.index(True) + 1 if any(same_class) else _WHITESPACE


class _BoundedCache(dict):
    """Memoization cache for a function of one integer, cleared entirely when it is full."""

    def __init__(self, func: Callable[[int], object], max_size: int):
        self._compute, self._limit = func, max_size

    def __missing__(self, key: int):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def _common_prefix_lengths(words: pa.Array) -> np.ndarray:
    """Return the number of leading bytes each word shares with the previous one. Words must be sorted and distinct."""
    data, offsets = flat_bytes(words)
    lengths = np.diff(offsets)
    positions = concat_ranges(0, lengths)
    prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_mismatch = (positions >= prev_lengths) | (
        data != data[np.arange(len(data)) - prev_lengths]
    )
    mismatches = np.flatnonzero(is_mismatch)
    return mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1]


class PrefixCounter:
    """Counts prefix tokens from a tokenizer's merge rules, without encoding the text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        self._specials = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            reverse=True,
        )
        self._ranks, self._parts = {}, {}
        reachable = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right])
            ):
                reachable[left + right] = vocabulary[left + right]
                self._ranks[reachable[left], reachable[right]] = rank
                self._parts[reachable[left + right]] = (
                    rank,
                    reachable[left],
                    reachable[right],
                )
        byte_vocab = {
            token.translate(_UNICODE_TO_BYTE).encode("latin-1"): token_id
            for token, token_id in reachable.items()
        }
        self._tokens = {
            token: (token_id, len(token)) for token, token_id in byte_vocab.items()
        }
        self._stems = sorted(
            {token[:length] for token in byte_vocab for length in range(len(token) + 1)}
        )
        self._states = {prefix: idx << 8 for idx, prefix in enumerate(self._stems)}
        self._moves = _BoundedCache(self._move, 1 << 18)
        self._follows = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, 1 << _ID_BITS)), 1 << 20
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that BPE never merges across two adjacent tokens, by undoing their merges in reverse order."""
        rank_limit = math.inf
        single_byte = (-1, None, None)
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._parts.get(left, single_byte)
            right_rank, right_prefix, _ = self._parts.get(right, single_byte)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _move(self, state_and_byte: int) -> tuple[int, tuple]:
        """Return the automaton's next state and the tokens that end at this byte, longest first."""
        text = self._stems[state_and_byte >> 8] + bytes([state_and_byte & 0xFF])
        suffixes = [text[start:] for start in range(len(text))]
        state = next(
            self._states[suffix] for suffix in suffixes if suffix in self._states
        )
        return state, tuple(
            self._tokens[suffix] for suffix in suffixes if suffix in self._tokens
        )

    def _word_tables(self, words: pa.Array) -> RaggedArray:
        """Return the token count at each byte of each word. Words are sorted to reuse work on common prefixes."""
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        lengths = pc.binary_length(words).to_numpy()
        buffer_size = int(lengths.max(initial=0)) + 1
        states = [0] * buffer_size
        last_tokens = [-1 << _ID_BITS] * buffer_size
        counts = array("i", [0]) * buffer_size
        tables = array("i")
        transitions = self._moves
        can_follow = self._follows
        for word, pos in zip(
            sorted_words.to_pylist(), _common_prefix_lengths(sorted_words).tolist()
        ):
            for byte in word[pos:]:
                pos += 1
                states[pos], candidates = transitions[states[pos - 1] + byte]
                for token, length in candidates:
                    if can_follow[last_tokens[pos - length] + token]:
                        last_tokens[pos], counts[pos] = (
                            token << _ID_BITS,
                            counts[pos - length] + 1,
                        )
                        break
            tables += counts[1 : pos + 1]
        starts = lengths_to_offsets(lengths[order])[:-1][np.argsort(order)]
        values = np.frombuffer(tables, np.intc)[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        is_special = pc.is_in(words, pa.array(self._specials, words.type)).to_numpy(
            zero_copy_only=False
        )
        values[offsets[1:][is_special] - 1] = 1
        return values, offsets

    def _special_spans(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pattern = re.compile(b"|".join(map(re.escape, self._specials)) or b"(?!)")
        spans = [
            match.span()
            for text_span in pairwise(bounds.tolist())
            for match in pattern.finditer(data, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _split(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word boundaries and the ends of *unstable* prefixes, which pre-tokenize differently on their own."""
        classes = classify_bytes(data, _classify_char)
        special_starts, special_ends = self._special_spans(data, bounds)
        is_hard_split = np.zeros(len(data) + 1, bool)
        is_hard_split[np.concatenate([bounds, special_starts, special_ends])] = True
        is_split = is_hard_split.copy()
        is_split[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != 0x20)
        # Split off the last character of a whitespace run that is followed by non-whitespace.
        whitespace_ends = (
            np.flatnonzero(
                (classes[:-1] == _WHITESPACE)
                & (classes[1:] != _WHITESPACE)
                & ~is_hard_split[1:-1]
            )
            + 1
        )
        last_whitespace = whitespace_ends - 1
        while (is_continuation := is_continuation_byte(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        unstable_ends = [whitespace_ends[~is_split[last_whitespace]]]
        is_split[last_whitespace] = True
        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes[apostrophes + len(suffix) < len(data)]
            for offset, byte in enumerate(suffix, 1):
                starts = starts[
                    (data[starts + offset] == byte) & ~is_hard_split[starts + offset]
                ]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
            unstable_ends.append(starts + len(suffix))
        in_specials = concat_ranges(
            special_starts + 1, special_ends - special_starts - 1
        )
        is_split[in_specials] = False
        return np.flatnonzero(is_split), np.concatenate([*unstable_ends, in_specials])

    def _running_counts(
        self, batches: list[RaggedArray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per batch, the running token count before each byte across all texts, plus the ``_split`` result."""
        splits = [self._split(*batch) for batch in batches]
        words = [
            to_binary_array(data, word_bounds)
            for (data, _), (word_bounds, _) in zip(batches, splits)
        ]
        for (word_bounds, unstable_ends), (local_counts, _) in zip(
            splits, map_distinct_words(words, self._word_tables)
        ):
            base_counts = lengths_to_offsets(local_counts[word_bounds[1:] - 1])[
                :-1
            ].astype(np.int32)
            yield np.insert(
                local_counts + np.repeat(base_counts, np.diff(word_bounds)), 0, 0
            ), word_bounds, unstable_ends

    def count(self, texts: list[pa.Array]) -> Iterator[RaggedArray]:
        """Yield, per batch, the token count of every non-empty character prefix of each text."""
        batches = [flat_bytes(batch) for batch in texts]
        for (data, bounds), (counts, word_bounds, unstable_ends) in zip(
            batches, self._running_counts(batches)
        ):
            # An unstable prefix differs only in its last two words, so recount those as a standalone text.
            prev_word_starts = word_bounds[
                np.maximum(np.searchsorted(word_bounds, unstable_ends) - 2, 0)
            ]
            starts = np.maximum(
                prev_word_starts, bounds[np.searchsorted(bounds, unstable_ends) - 1]
            )
            tail_bounds = lengths_to_offsets(unstable_ends - starts)
            [(tail_counts, _, _)] = self._running_counts(
                [(data[concat_ranges(starts, unstable_ends - starts)], tail_bounds)]
            )
            counts[unstable_ends] = counts[starts] + np.diff(tail_counts[tail_bounds])
            offsets = byte_to_char_positions(data, bounds)
            counts_after_char = counts[np.append(~is_continuation_byte(data), True)][1:]
            yield counts_after_char - np.repeat(
                counts[bounds[:-1]], np.diff(offsets)
            ), offsets


@lru_cache(maxsize=1)
def counter_for(definition: str) -> PrefixCounter:
    """Return the counter cached for this process, so its memoized results are reused."""
    return PrefixCounter(definition)
