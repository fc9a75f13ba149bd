"""Build and diff Merkle trees of texts. Equal roots mean equal texts, and differing branches locate edits.

The levels below the root are sections (ending at a blank line), paragraphs (ending at a line break)
and sentences (the leaves). Whitespace belongs to the preceding node, so every byte is hashed.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from playtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    offsets_to_row_indices,
    positions_in_runs,
    run_start_mask,
    splitmix64,
)
from playtally.llm.frames import sanitize_text
from playtally.llm.tasks import apply_arrow_udf
from playtally.llm.words import Words, byte_to_char_positions

_LEVELS = ("sections", "paragraphs", "sentences")
_NODE_FIELDS = "digest: long, start: int, end: int"
_TREE_SCHEMA = (
    f"root string, sections array<struct<{_NODE_FIELDS}, paragraphs: array<struct<{_NODE_FIELDS},"
    f" sentences: array<struct<{_NODE_FIELDS}>>>>>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _segment_offsets(words: Words) -> list[np.ndarray]:
    """Return the byte offsets of all sentences, paragraphs and sections."""
    after_newline, newline_counts = np.unique(
        np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A)),
        return_counts=True,
    )
    after_terminator = (
        np.flatnonzero(np.isin(words.data[words.ends - 1], list(b".!?"))) + 1
    )
    first_words_by_level = (
        np.union1d(after_terminator, after_newline),
        after_newline,
        after_newline[newline_counts > 1],
    )
    return [
        np.union1d(words.starts[np.setdiff1d(first_words, words.offsets)], words.bounds)
        for first_words in first_words_by_level
    ]


def _hash_level(depth: int, content: bytes, offsets: np.ndarray) -> list[bytes]:
    """Hash each segment with a depth prefix for domain separation, so leaves cannot collide with internal nodes."""
    prefix = bytes([depth])
    return [
        sha256(prefix + content[start:end]).digest()
        for start, end in pairwise(offsets.tolist())
    ]


def _build_trees(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    levels = _segment_offsets(words)
    digests, children = _hash_level(0, words.data.tobytes(), levels[0]), {}
    for depth, (boundaries, parent_boundaries) in enumerate(
        pairwise([*levels, words.bounds]), 1
    ):
        char_positions = byte_to_char_positions(words.data, boundaries)
        first_nodes = np.searchsorted(boundaries, words.bounds)
        text_starts = char_positions[first_nodes][offsets_to_row_indices(first_nodes)]
        content = b"".join(digests)
        nodes = to_struct_array(
            digest=np.frombuffer(content, "<i8")[::4],
            start=char_positions[:-1] - text_starts,
            end=char_positions[1:] - text_starts,
            **children,
        )
        offsets = np.searchsorted(boundaries, parent_boundaries)
        digests, children = _hash_level(depth, content, 32 * offsets), {
            _LEVELS[-depth]: to_list_array(nodes, offsets)
        }
    return to_struct_array(
        root=pa.array([root.hex() for root in digests], pa.string()), **children
    )


def merkle_tree(df: DataFrame, text: str | Column = "text") -> Column:
    """Build the Merkle tree of a text column of ``df``, with a hex ``root`` and nested ``sections``.

    Each node stores 64 bits of its SHA-256 ``digest`` and covers the code points from ``start`` to
    ``end`` (exclusive). Null is treated as empty text, which has a root and no sections. A tree depends
    only on its own text, regardless of length, so duplicate rows have equal trees and no shuffle is required.
    """
    return apply_arrow_udf(df, _build_trees, _TREE_SCHEMA, sanitize_text(text))


def _expand_children(
    nodes: pa.Array, row_indices: np.ndarray, level: str
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return child nodes, their row indices, and join keys that pair duplicate siblings by occurrence number."""
    children, offsets = flatten_lists(nodes.field(level))
    row_indices = row_indices[offsets_to_row_indices(offsets)]
    keys = splitmix64(row_indices) + children.field("digest").to_numpy().view(np.uint64)
    order = np.argsort(keys, kind="stable")
    keys[order] += positions_in_runs(keys[order]).view(np.uint64)
    return children, row_indices, pa.array(keys)


def _nodes_to_spans(
    nodes: pa.Array, row_indices: np.ndarray, num_rows: int
) -> tuple[pa.Array, np.ndarray]:
    """Merge adjacent nodes into spans and return each row's spans and their total character count."""
    starts = nodes.field("start").to_numpy()
    ends = nodes.field("end").to_numpy()
    is_span_start = run_start_mask(row_indices) | (starts != np.roll(ends, 1))
    spans = to_struct_array(
        start=starts[is_span_start], end=ends[np.roll(is_span_start, -1)]
    )
    offsets = np.searchsorted(row_indices[is_span_start], np.arange(num_rows + 1))
    return to_list_array(spans, offsets), np.bincount(
        row_indices, ends - starts, num_rows
    )


def _compare_trees(old: pa.Array, new: pa.Array) -> pa.Array:
    num_rows = len(old)
    roots_differ = pc.not_equal(
        pc.struct_field(old, "root"), pc.struct_field(new, "root")
    )
    row_indices = np.flatnonzero(
        roots_differ.fill_null(False).to_numpy(zero_copy_only=False)
    )
    sides = [(tree.take(row_indices), row_indices) for tree in (old, new)]
    total_chars = sum(
        _nodes_to_spans(*_expand_children(*side, _LEVELS[0])[:2], num_rows)[1]
        for side in sides
    )
    for level in _LEVELS:
        children = [_expand_children(*side, level) for side in sides]
        sides = []
        for (nodes, row_indices, keys), (_, _, other_keys) in zip(
            children, reversed(children)
        ):
            unmatched = ~pc.is_in(keys, other_keys).to_numpy(zero_copy_only=False)
            sides.append((nodes.filter(unmatched), row_indices[unmatched]))
    (removed, removed_chars), (added, added_chars) = (
        _nodes_to_spans(*side, num_rows) for side in sides
    )
    similarity = 1 - (removed_chars + added_chars) / np.maximum(total_chars, 1)
    return pc.if_else(
        roots_differ.is_valid(),
        to_struct_array(likeness=similarity, removed=removed, added=added),
        None,
    )


def diff_trees(df: DataFrame, old: str | Column, new: str | Column) -> Column:
    """Diff two Merkle tree columns of ``df`` without reading the source texts.

    Only branches whose digest is missing from the other tree are traversed, so a moved paragraph does
    not count as an edit. ``removed`` holds the spans deleted from the old text, ``added`` holds those
    inserted in the new text, and ``likeness`` is the unchanged fraction of both texts. Two empty texts
    have a ``likeness`` of 1, and the result is null if either tree is null.
    """
    return apply_arrow_udf(
        df,
        _compare_trees,
        f"likeness double, removed {_SPANS_SCHEMA}, added {_SPANS_SCHEMA}",
        old,
        new,
    )
