"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import jobs
from playtally.llm.arrays import lengths_to_offsets
from playtally.llm.fm_index import FMIndex
from playtally.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    prose,
    query_duckdb_rows,
    with_conflicting_columns,
    split_words,
)


def to_ragged_array(texts: list[str]):
    return np.array(
        [ord(letter) - 96 for letter in "".join(texts)], int
    ), lengths_to_offsets([len(text) for text in texts])


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abd", min_size=1), min_size=1),
    st.lists(st.text("abcde")),
    st.integers(1, 3),
)
def test_matching_statistics(indexed_texts, query_texts, min_occurrences):
    def count_occurrences(pattern):
        return sum(
            text.startswith(pattern, i)
            for text in indexed_texts
            for i in range(len(text))
        )

    query_texts = query_texts + indexed_texts
    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or count_occurrences(text[end - size : end]) >= min_occurrences
        )
        for text in query_texts
        for end in range(1, len(text) + 1)
    ]
    actual = FMIndex(*to_ragged_array(indexed_texts)).matching_statistics(
        *to_ragged_array(query_texts), np.full(len(query_texts), min_occurrences)
    )
    assert actual.tolist() == expected


def test_index_size_is_close_to_entropy_bound():
    _, symbols, counts = np.unique(
        np.random.default_rng(1).zipf(1.3, 50_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert FMIndex(symbols + 1, np.arange(0, 50_001, 500)).tree.bits < entropy + len(
        symbols
    )


def reference_remove_substrings(rows: list[tuple], min_words: int) -> list:
    word_lists = [split_words(text) for _, text in rows]
    windows = [
        [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in word_lists
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, word_lists, windows):
        repeated_positions = {
            i + offset
            for i, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(min_words)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(repeated_positions),
                [word for i, word in enumerate(words) if i not in repeated_positions],
            )
        )
    return to_sorted_tuples(results)


@pytest.mark.parametrize("min_words, crowd", [(35, 1000), (35, 3), (6, 1000), (1, 3)])
def test_remove_repeats_matches_brute_force(spark, min_words, crowd):
    rng = random.Random(4)
    base_text = prose(rng, 300)
    at_threshold = prose(rng, 35)
    below_threshold = prose(rng, 34)
    phrase = prose(rng, 20)
    intra_doc_repeat = prose(rng, 50)
    texts = [
        *(replace_random_words(rng, base_text, rng.randrange(6)) for _ in range(20)),
        *(
            f"{prose(rng, n)} {passage}\n{prose(rng, 9 - n)}"
            for passage in (at_threshold, below_threshold)
            for n in (0, 4, 9)
        ),
        *(f"{prose(rng, 30)} {phrase} {prose(rng, 30)}" for _ in range(20)),
        *(prose(rng, 300, vocabulary=2) for _ in range(5)),
        *(
            f"{intra_doc_repeat} between {intra_doc_repeat}",
            "ha " * 35,
            "ho " * 36,
            "a b c " * 200,
            base_text.replace(" ", " \t"),
        ),
        f"{prose(rng, 40_000)} {at_threshold}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, prose(rng, 40))] * 2]
    deduplicated = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_words, crowd
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated
    ]
    assert to_sorted_tuples(actual) == reference_remove_substrings(rows, min_words)
    assert {row.key for row in deduplicated} == {"mine"}


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a  b\nx y z\tc ", "x y z\nd", "e\n x y z\n", " x y z ", "\tf  g\n", None]
    deduplicated = (
        remove_repeats(documents(spark, list(enumerate(texts))), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduplicated] == [
        " a  b\nc ",
        "d",
        "e",
        "",
        "\tf  g\n",
        None,
    ]
    assert [list(map(tuple, row.repeated_spans)) for row in deduplicated] == [
        [(2, 5)],
        [(0, 3)],
        [(1, 4)],
        [(0, 3)],
        [],
        [],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_text(spark, rows):
    actual_df = remove_repeats(documents(spark, rows)).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert to_sorted_tuples(actual_df) == [(*row, 0, 0) for row in rows]


def test_repeated_passages_job_matches_reference_sql(spark, sample_dir):
    assert to_sorted_tuples(
        jobs.repeated_passages(spark, sample_dir)
    ) == query_duckdb_rows("repeated_passages", sample_dir)
