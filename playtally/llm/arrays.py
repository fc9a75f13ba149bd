"""Ragged arrays in NumPy and Arrow, stored as flat values plus ``offsets`` that mark row boundaries."""

import numpy as np
import pyarrow as pa

_MATRIX_COLUMNS = 4096


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def positions_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys."""
    return concat_ranges(0, np.diff(run_offsets(*keys)))


def pairwise_intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct values shared by each pair of rows, as the incidence matrix times its transpose."""
    num_rows = len(offsets) - 1
    values = values[offsets[0] : offsets[-1]]
    order = np.argsort(values, kind="stable")
    values = values[order]
    rows = offsets_to_row_indices(offsets)[order]
    is_distinct = run_start_mask(values, rows)
    is_run_start = run_start_mask(values[is_distinct])
    rows = rows[is_distinct]
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    shared_rows = rows[is_shared]
    intersection_sizes = np.zeros((num_rows, num_rows))
    for block_start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            columns, [block_start, block_start + _MATRIX_COLUMNS]
        )
        incidence = np.zeros((num_rows, columns[end - 1] + 1 - block_start), np.float32)
        incidence[shared_rows[start:end], columns[start:end] - block_start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, np.bincount(rows, minlength=num_rows))
    return intersection_sizes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of a list array. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and its byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
