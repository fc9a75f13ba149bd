"""Tests for source mixing: word targets, ordering and output text."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from playtally.llm import jobs
from playtally.llm.mixing import mix_sources
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import setting

# The budget is 4,500 words. "tiny" is capped at 200, and the others split the remaining 4,300 in a 2:1:1 ratio.
TARGETS = {"hot": 2150, "plain": 1075, "tiny": 200, "unwanted": 0, None: 1075}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sizes_by_source = {
        "hot": [900, *[20] * 30],
        "plain": [30] * 20,
        "tiny": [99, 1],
        "unwanted": [100],
        None: [300, 300],
    }
    texts = [
        (prose(rng, size).replace(" ", "\n ", 1), source)
        for source in sizes_by_source
        for size in sizes_by_source[source]
    ]
    edge_cases = [
        (None, None, "hot"),
        (99, "", None),
        *[(98, prose(rng, 10), "plain")] * 10,
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)] + edge_cases


def build_mix_plan(spark, docs):
    weights = [("hot", 1.5), ("hot", 0.5), ("plain", 1.0), ("tiny", 5.0), (None, 1.0)]
    weights += [("absent", 9.0), ("unwanted", None)]
    return mix_sources(
        docs,
        spark.createDataFrame(weights, "source string, weight double"),
        1.5,
        block_words=16,
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(spark, with_conflicting_columns(documents(spark, rows)))


@pytest.fixture(scope="module")
def spans(mix):
    return sorted(mix.spans.collect())


def test_sources_meet_targets_using_each_document_at_most_twice(mix, rows):
    usage = mix.usage().collect()
    assert to_sorted_tuples(row[:2] for row in usage) == to_sorted_tuples(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in usage} == TARGETS
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in TARGETS
    } == TARGETS
    assert all(row.taken <= 2 * row.size for row in usage)


def test_slots_follow_van_der_corput_sequence_over_cumulative_targets(spans):
    boundaries = list(accumulate(-(-target // 16) for target in TARGETS.values()))
    points = {slot: int(f"{slot:09b}"[::-1], 2) for slot in range(512)}
    expected = {
        slot: list(TARGETS)[bisect_right(boundaries, point)]
        for slot, point in points.items()
        if point < boundaries[-1]
    }
    assert {span.slot: span.source for span in spans} == expected
    cumulative_hot_counts = accumulate(source == "hot" for source in expected.values())
    assert all(
        abs(count - num_slots * 2150 / 4500) < 3
        for num_slots, count in enumerate(cumulative_hot_counts, 1)
    )


def test_blocks_are_contiguous_and_only_last_block_per_source_is_partial(spans):
    words_per_slot = Counter()
    for span in spans:
        assert span.offset == words_per_slot[span.slot]
        words_per_slot[span.slot] += span.length
    assert {
        slot for slot, num_words in words_per_slot.items() if num_words != 16
    } == set({s.source: s.slot for s in spans}.values())


def test_output_texts_are_document_prefixes_matching_word_targets(mix, rows):
    originals = {row[0]: row[1] for row in rows}
    texts = mix.texts().collect()
    assert all(
        originals[row.doc_id].startswith(row.text) and row.size == "mine"
        for row in texts
    )
    assert {
        source: sum(len(split_words(row.text)) for row in texts if row.source == source)
        for source in TARGETS
    } == TARGETS


def test_duplicate_rows_are_distributed_across_partitions(spark):
    rows = [*[(1, "same old words", "hot")] * 1000, (2, "something else", "hot")]
    mix = jobs.weighted_mix(with_conflicting_columns(documents(spark, rows)))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        texts = mix.texts(crowd=20).withColumn("task", F.spark_partition_id()).collect()
    assert to_sorted_tuples(row[:-1] for row in texts) == to_sorted_tuples(mix.texts())
    assert sum(len(split_words(row.text)) for row in texts) == 1.5 * 3002
    assert max(Counter(row.task for row in texts).values()) < len(texts) / 3


def test_mix_is_independent_of_input_order(spark, rows, spans):
    reordered_spans = build_mix_plan(
        spark, documents(spark, rows[::-1])
    ).spans.collect()
    assert [span[:7] for span in sorted(reordered_spans)] == [
        span[:7] for span in spans
    ]


def test_weighted_mix_assigns_weights_in_code_point_order_with_nulls_last(spark):
    rows = [
        (doc_id, "word " * 50, source)
        for doc_id, source in enumerate(["b", None, "Z", "a", "é"])
    ]
    usage_df = jobs.weighted_mix(documents(spark, rows)).usage()
    assert dict(usage_df.select("source", "taken").collect()) == {
        "Z": 100,
        "a": 70,
        "b": 35,
        "é": 100,
        None: 70,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert to_sorted_tuples(jobs.weighted_mix(documents(spark, rows)).usage()) == [
        (1, 0, 0, 0, 0, None)
    ] * len(rows)
