"""Tests for word splitting, prefix sums, batching and connected components."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm.components import connected_components
from playtally.llm.frames import (
    Workspace,
    bounded_sample,
    replicate_rows,
    sanitize_text,
    with_prefix_sum,
)
from playtally.llm.tasks import BATCH_BYTES_SETTING, map_small_groups, rebatch
from playtally.llm.words import Words
from tests.llm.corpus import to_sorted_tuples, split_words
from tests.support import setting


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1c\0aé\xa0😀", max_size=30)))
def test_words_match_reference_and_hash_without_collisions(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    assert (
        spark.range(1).select(sanitize_text(F.lit(b"a\xff").cast("string"))).first()[0]
        == "a�"
    )


def test_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(100).withColumn("odd", F.col("id") % 2)
    totals_df = with_prefix_sum(
        df, "before", F.col("id"), ["odd"], ["id"], F.floor(F.col("id") / 7)
    )
    assert dict(totals_df.select("id", "before").collect()) == {
        n: sum(range(n % 2, n, 2)) for n in range(100)
    }


def test_replicate_rows_distributes_large_counts_across_partitions(spark):
    replicated_df = replicate_rows(
        spark.createDataFrame([(0,), (500_000,)], "n long"), "n", "number"
    )
    with_partition_df = replicated_df.withColumn("task", F.spark_partition_id())
    count, total, num_partitions = with_partition_df.agg(
        F.count("*"), F.sum("number"), F.count_distinct("task")
    ).first()
    assert (count, total) == (500_000, sum(range(500_000))) and num_partitions > 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        to_sorted_tuples(
            bounded_sample(spark.range(0, 1000, 1, num_partitions), 1000, 40)
        )
        for num_partitions in (1, 5)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]


def test_rebatch_yields_requested_batch_size():
    batches = [pa.record_batch({"n": range(size)}) for size in (3, 9, 1)]
    assert [len(batch) for batch in rebatch(batches, 5)] == [5, 5, 3]


def test_small_groups_are_not_split_across_batches(spark):
    def count_group_sizes(batch):
        counts = batch["key"].value_counts()
        return pa.record_batch(
            {"size": counts.field("counts"), "beside": [len(counts)] * len(counts)}
        )

    with setting(spark, BATCH_BYTES_SETTING, "100"):
        df = spark.range(1400).select((F.col("id") % 200).alias("key"))
        actual = map_small_groups(
            df, ["key"], count_group_sizes, "size long, beside long", size=200
        ).collect()
    assert [row.size for row in actual] == [7] * 200 and max(
        row.beside for row in actual
    ) < 10


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    with Workspace() as workspace:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), workspace
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(range(101, 200), 100)
