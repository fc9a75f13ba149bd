"""Test the pivot index against brute-force vector search."""

import numpy as np
import pytest

from playtally.llm import jobs
from playtally.llm.annuli import NO_SCORE, Shard
from playtally.llm.vector_search import build_index, quantize
from tests.llm.corpus import (
    to_sorted_tuples,
    query_duckdb_rows,
    with_conflicting_columns,
)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def reference_top_k(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return to_sorted_tuples(neighbors)


@pytest.mark.parametrize("shards", [1, 12])
def test_top_k_matches_brute_force(spark, shards):
    rng = np.random.default_rng(2)
    clustered = rng.integers(-200, 200, (6, 8))[
        rng.integers(6, size=1000)
    ] + rng.integers(-9, 9, (1000, 8))
    edge_cases = [[0] * 8, [], [5, 5], [2**31 + 1, 0], [2**31, 1], [2**31 + 1, 1]]
    rows = [
        *enumerate([*clustered.tolist(), *[[90] * 8] * 500, *edge_cases], -20),
        (3, clustered[23].tolist()),
    ]
    invalid_rows = [
        (None, [999] * 8),
        (2000, None),
        (2001, [999, None]),
        (2002, [2**40]),
    ]
    queries = rows[::40] + rows[-7:] + [rows[23], (5000, [1] * 20)]
    index = build_index(create_vectors_df(spark, rows + invalid_rows), shards=shards)
    assert to_sorted_tuples(
        index.top_k(create_vectors_df(spark, queries + invalid_rows))
    ) == reference_top_k(rows, queries, 5)


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-3]), (3, [2])]])
def test_top_k_handles_fewer_than_k_candidates(spark, rows):
    neighbors_df = build_index(create_vectors_df(spark, rows)).top_k(
        create_vectors_df(spark, [(1, [1])])
    )
    assert to_sorted_tuples(neighbors_df) == reference_top_k(rows, [(1, [1])], 5)


def test_bounds_prune_most_candidates_in_clustered_shard():
    rng = np.random.default_rng(3)
    pivots = np.eye(16) * 250
    pivot_ids = np.repeat(np.arange(16), 600)
    noise = rng.integers(-9, 9, (9600, 16))
    noise = noise[np.lexsort((np.linalg.norm(noise, axis=1), pivot_ids))]
    vectors = pivots[pivot_ids].astype(int) + noise
    ids = np.arange(9600)
    shard = Shard(ids, vectors, pivot_ids, np.linalg.norm(noise, axis=1), pivots)
    scores, _ = shard.search(vectors[::100], -1 - ids[::100], np.full(96, NO_SCORE), 3)
    assert (scores == -np.sort(-vectors[::100] @ vectors.T)[:, :3]).all()
    assert shard.scored < 0.1 * 96 * 9600


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), 1e30, None]
    df = spark.createDataFrame([(values,)], "v array<float>")
    assert df.select(quantize("v")).first()[0] == [128, -1, None, None, None, None]


def test_nearest_embeddings_job_matches_reference_sql(spark, large_dir):
    assert to_sorted_tuples(
        jobs.nearest_embeddings(spark, large_dir)
    ) == query_duckdb_rows("nearest_embeddings", large_dir)
