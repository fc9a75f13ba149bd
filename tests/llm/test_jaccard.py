"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from playtally.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from playtally.llm.minhash import Banding
from playtally.llm.tasks import map_small_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    base_text = prose(rng, 150)
    long_text = prose(rng, 30_000)
    edit_chain = [prose(rng, 100)]
    for _ in range(8):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    nine_words = "a b c d e f g h i"
    texts = [
        *(replace_random_words(rng, base_text, rng.randrange(5)) for _ in range(90)),
        *(prose(rng, 60) for _ in range(40)),
        *edit_chain,
        *(
            long_text,
            replace_random_words(rng, long_text, 300),
            long_text[: len(long_text) // 2],
        ),
        *(
            nine_words,
            nine_words[:-2],
            nine_words.replace(" ", "\n"),
            "la " * 50,
            "la " * 9,
            "short one",
            "one short",
        ),
    ]
    return [
        *zip(rng.sample(range(500), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, base_text),
    ]


@pytest.fixture(scope="module")
def links(rows):
    """Return the Jaccard similarity of each pair of rows that meets the threshold."""
    word_lists = [split_words(text) for _, text in rows]
    ngrams = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    intersection_sizes = {
        (a, b): len(ngrams[a] & ngrams[b])
        for a, b in itertools.permutations(range(len(rows)), 2)
    }
    scores = {
        (a, b): n / (len(ngrams[a]) + len(ngrams[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def get_min_id(rows, row_indices):
    return min(
        (rows[i][0] for i in row_indices if rows[i][0] is not None), default=None
    )


def find_connected_components(rows, edges):
    components = {i: frozenset([i]) for i in range(len(rows))}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("block_texts", [256, 9])
def test_classes_and_link_counts_match_reference_with_and_without_tiling(
    spark, rows, links, block_texts
):
    components = find_connected_components(rows, links)
    actual_df = similarity_classes(
        with_conflicting_columns(documents(spark, rows)),
        SimilarityConfig(block_texts=block_texts),
    )
    assert to_sorted_tuples(
        actual_df.select("doc_id", "class_id", "n_links", "key")
    ) == to_sorted_tuples(
        (rows[i][0], get_min_id(rows, component), sum(a == i for a, _ in links), "mine")
        for i, component in components.items()
    )


def test_similar_pairs_returns_each_pair_of_distinct_texts_once(spark, rows, links):
    canonical_ids = [
        get_min_id(
            rows, [i for i, row in enumerate(rows) if (row[1] or "") == (text or "")]
        )
        for _, text in rows
    ]
    expected = {
        (canonical_ids[a], canonical_ids[b], score)
        for (a, b), score in links.items()
        if canonical_ids[a] < canonical_ids[b]
    }
    assert 0.8 in {score for _, _, score in expected}
    assert to_sorted_tuples(
        similar_pairs(documents(spark, rows), SimilarityConfig(block_texts=20))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("block_texts", [256, 9])
def test_drop_near_duplicates_keeps_one_row_per_class(spark, rows, links, block_texts):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(
        docs, SimilarityConfig(block_texts=block_texts)
    )
    assert deduplicated_df.columns == docs.columns
    expected = [
        (get_min_id(rows, component),)
        for component in set(find_connected_components(rows, links).values())
    ]
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        expected
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows that each join sends to its tiles."""
    counts = []

    def spy_map_small_groups(tiles_df, *args):
        counts.append(tiles_df.count())
        return map_small_groups(tiles_df, *args)

    monkeypatch.setattr("playtally.llm.jaccard.map_small_groups", spy_map_small_groups)
    return counts


def test_counts_links_in_dense_cluster_without_enumerating_pairs(spark, tile_rows):
    base_text = prose(random.Random(16), 104)
    # The longer texts have Jaccard similarities of 100/121 and 100/131 to each copy, and 120/130 to each other.
    longer_texts = [
        " ".join([base_text, *(f"more{i}" for i in range(extra_words))])
        for extra_words in (20, 30)
    ]
    texts = [*(f"{base_text} copy{i % 1000}" for i in range(1200)), *longer_texts]
    actual_df = similarity_classes(
        documents(spark, list(enumerate(texts))), SimilarityConfig(block_texts=20)
    )
    expected = [*((i, 0, 1200) for i in range(1200)), (1200, 0, 1201), (1201, 0, 1)]
    assert to_sorted_tuples(
        actual_df.select("doc_id", "class_id", "n_links")
    ) == to_sorted_tuples(expected)
    assert sum(tile_rows) < 5 * len(texts)


def test_deduplicates_star_cluster_without_enumerating_pairs(spark, tile_rows):
    rng = random.Random(17)
    base_text = prose(rng, 104)
    # Every fifth text differs from the base only in whitespace. Any two of the others share 100 of 140 n-grams.
    texts = [
        base_text + " " * i if i % 5 == 0 else f"{base_text} {prose(rng, 20)}"
        for i in range(1, 1001)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, list(enumerate(texts))), SimilarityConfig(block_texts=40)
    )
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(tile_rows) < 5 * len(texts)


def test_handles_empty_input(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityConfig().banding == Banding(bands=31, rows=6)
    assert Banding(31, 6).recall_at(0.8) >= 0.9999 > Banding(30, 6).recall_at(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)
