"""Tests for bin-packing local search and document packing round trips."""

import random
import struct
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm import jobs
from playtally.llm.bins import best_fit_decreasing, improve_packing
from playtally.llm.packing import pack_documents, sequences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_tokenizer_path,
    documents,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "bins, expected",
    [
        pytest.param([[6], [4]], [[4, 6]], id="move"),
        pytest.param([[6, 3], [4, 5], [2]], [[2, 3, 5], [4, 6]], id="one for one"),
        pytest.param(
            [[5, 2, 2], [5, 3], [3]], [[2, 2, 3, 3], [5, 5]], id="two for one"
        ),
    ],
)
def test_moves_and_swaps_eliminate_a_bin(bins, expected):
    assert sorted(map(sum, improve_packing(bins, 10))) == sorted(map(sum, expected))


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([40, 40, 30, 30, 30, 30] * 50, 100)
    assert (len(initial_bins), len(improve_packing(initial_bins, 100))) == (117, 100)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_local_search_preserves_items_and_never_reduces_squared_fill(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert len(bins) <= len(initial_bins) and all(
        0 < sum(contents) <= 30 for contents in bins
    )
    assert sum(sum(contents) ** 2 for contents in bins) >= sum(
        sum(contents) ** 2 for contents in initial_bins
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = [
        *(prose(rng, rng.randrange(40)) for _ in range(150)),
        prose(rng, 5000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(7, "a hot row")] * 100]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    max(end - 64, 0),
                    tuple(token_ids[max(end - 64, 0) : end]),
                )
            )
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(),
        64,
        shard_documents=50,
    )
    sequences_by_id = dict(sequences(packed_df).select("sequence_id", "ids").collect())
    chunks = packed_df.collect()
    actual = [
        (
            *row[:3],
            struct.unpack_from(
                f"<{row.length}I", sequences_by_id[row.sequence_id], 4 * row.offset
            ),
        )
        for row in chunks
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert max(map(len, sequences_by_id.values())) == 4 * 64
    assert sum(map(len, sequences_by_id.values())) == 4 * sum(
        row.length for row in chunks
    )
    assert len({(row.sequence_id, row.offset) for row in chunks}) == len(chunks)
    reordered_df = pack_documents(
        documents(spark, rows[::-1]), get_tokenizer_path(), 64, shard_documents=50
    )
    assert to_sorted_tuples(reordered_df) == to_sorted_tuples(chunks)


def test_skewed_ids_are_distributed_across_all_shards(spark):
    rows = [
        *[(7, "a hot row")] * 400,
        *[(None, None)] * 400,
        *((doc_id, "a single row") for doc_id in range(100, 500)),
    ]
    chunks = pack_documents(
        documents(spark, rows), get_tokenizer_path(), 64, shard_documents=200
    ).collect()
    assert Counter(row.doc_id for row in chunks) == Counter(
        doc_id for doc_id, _ in rows
    )
    for hot_id in (7, None):
        rows_per_shard = Counter(
            row.sequence_id >> 32 for row in chunks if row.doc_id == hot_id
        )
        assert len(rows_per_shard) == 6 and max(rows_per_shard.values()) < 100


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).collect() == []


def test_packing_job_uses_near_optimal_sequence_count(spark, sample_dir):
    chunks = jobs.packed_pieces(spark, sample_dir).collect()
    assert (
        len({row.sequence_id for row in chunks})
        <= sum(row.length for row in chunks) / 2048 + 2
    )
    assert all(0 <= row.ids_crc32 < 2**32 for row in chunks)
