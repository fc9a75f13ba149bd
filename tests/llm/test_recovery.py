"""Tests that multi-stage operators return the same rows after task failures and shuffle output loss."""

import random

import pytest
from pyspark import TaskContext

from playtally.llm import jobs
from playtally.llm.jaccard import similarity_classes
from playtally.llm.substrings import remove_repeats
from tests.llm.corpus import documents, replace_random_words, to_sorted_tuples, prose


def mixed_texts(docs):
    return jobs.weighted_mix(docs).texts()


@pytest.mark.parametrize("operator", [similarity_classes, remove_repeats, mixed_texts])
def test_results_are_unchanged_after_task_failures_and_shuffle_loss(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed by the test")

    rng = random.Random(15)
    originals = [prose(rng, 120) for _ in range(10)]
    docs = documents(
        spark,
        [
            (i, replace_random_words(rng, originals[i % 10], i % 4), "ab"[i % 2])
            for i in range(30)
        ],
    )
    actual_df = operator(docs.mapInArrow(fail_first_attempt, docs.schema))
    # Simulate executor loss by unregistering its map outputs, as Spark does. Local mode has only one executor.
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(operator(docs))
