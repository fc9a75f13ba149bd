"""Exact top-k inner product search over an index keyed by nearest pivot and distance to that pivot.

The index is range-partitioned by this key into equal-sized shards, so heavy skew (even a third of all
vectors being identical) just spreads a key over more shards. A query first searches its home shard,
which covers its own key. The ``k``-th best score there is a lower bound, and any other shard whose
upper bound falls below it is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.annuli import (
    VECTORS_PER_ANNULUS,
    NO_SCORE,
    Annuli,
    Shard,
    pivot_distances,
)
from playtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)
from playtally.llm.frames import bounded_sample, materialize, with_struct_fields
from playtally.llm.tasks import apply_arrow_udf, map_large_groups, rebatch

# Maximum number of shard directory entries, not counting one extra entry per pivot.
DIRECTORY_ZONES = 4096
SHARD_COMPONENTS = 1 << 22
_QUERY_BLOCK_SIZE = 512
_RESULTS_SCHEMA = "shard int, query long, vec_id long, vector array<long>, hits array<struct<vec_id: long, score: long>>"
# Just below sqrt(2**63).
_MAX_NORM = 3.037e9


def quantize(vector: str | Column, scale: float = 256) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite or overflowing components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a null-free vector whose norm is small enough for 64-bit inner products."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return df.withColumn("norm", F.sqrt(squared_norm)).filter(
        F.col("vec_id").isNotNull() & (F.col("norm") < _MAX_NORM)
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dim`` components."""
    values, offsets = flatten_lists(vectors)
    columns = concat_ranges(0, np.diff(offsets))
    in_bounds = columns < dim
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[offsets_to_row_indices(offsets)[in_bounds], columns[in_bounds]] = (
        values.to_numpy()[in_bounds]
    )
    return matrix


def _blocks(count: int) -> list[slice]:
    return [
        slice(start, start + _QUERY_BLOCK_SIZE)
        for start in range(0, count, _QUERY_BLOCK_SIZE)
    ]


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            pivot_distances(matrix[block], pivots).argmin(axis=1)
            for block in _blocks(len(matrix))
        ]
    )


def _choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose pivots with a few k-means iterations. Pivot quality affects search speed, not correctness."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:max_pivots], axis=0).astype(float)
    for _ in range(5):
        nearest = _nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        cluster_sizes = np.bincount(nearest, minlength=len(pivots))
        pivots = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return pivots


def _compute_pivot_keys(pivots: np.ndarray, vectors: pa.Array) -> pa.Array:
    matrix = _to_matrix(vectors, pivots.shape[1])
    nearest = _nearest_pivots(matrix, pivots)
    return to_struct_array(
        pivot=nearest, radius=np.linalg.norm(matrix - pivots[nearest], axis=1)
    )


@dataclass(frozen=True)
class _ShardDirectory:
    """A mapping from each annulus to the contiguous range of shards that stores it."""

    annuli: Annuli
    first_shard: np.ndarray
    shards: np.ndarray

    def home(self, vectors: pa.Array, ids: pa.Array) -> pa.Array:
        """Return the shard that covers each query's key, using the query id to break ties."""
        matrix = _to_matrix(vectors, self.annuli.centres.shape[1])
        draws = splitmix64(ids.to_numpy()) / 2.0**64
        home_shards = []
        for block in _blocks(len(matrix)):
            distances = pivot_distances(matrix[block], self.annuli.centres)
            costs = distances + self.annuli.gaps(distances)
            tie_counts = np.cumsum(
                np.isclose(costs, costs.min(axis=1, keepdims=True), atol=1e-3), axis=1
            )
            entry = np.argmax(
                tie_counts > draws[block, None] * tie_counts[:, -1:], axis=1
            )
            home_shards.append(
                self.first_shard[entry] + ids.to_numpy()[block] % self.shards[entry]
            )
        return pa.array(np.concatenate(home_shards), pa.int32())

    def within_reach(self, vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
        """Return the candidate shards whose upper bound is at least each query's minimum score."""
        matrix = _to_matrix(vectors, self.annuli.centres.shape[1])
        candidates = []
        for block in _blocks(len(matrix)):
            for is_candidate in (
                self.annuli.score_bounds(matrix[block])
                >= min_scores.to_numpy()[block, None]
            ):
                candidates.append(
                    np.unique(
                        concat_ranges(
                            self.first_shard[is_candidate], self.shards[is_candidate]
                        )
                    )
                )
        return to_list_array(
            np.concatenate(candidates),
            lengths_to_offsets([len(shards) for shards in candidates]),
        )


def _search_shard(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's vectors, then run its queries in blocks. Vectors must precede queries in ``batches``."""
    index_batches = []
    for batch in batches:
        num_vectors = batch["query"].null_count
        index_batches.append(batch[:num_vectors])
        if num_vectors < len(batch):
            break
    else:
        return
    index_rows = pa.concat_batches(index_batches)
    dim = pivots.shape[1]
    ids, nearest, radii = (
        index_rows[name].to_numpy() for name in ("vec_id", "pivot", "radius")
    )
    shard = Shard(ids, _to_matrix(index_rows["vector"], dim), nearest, radii, pivots)
    for queries in rebatch(chain([batch[num_vectors:]], batches), _QUERY_BLOCK_SIZE):
        query_ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        scores, ids = shard.search(
            _to_matrix(queries["vector"], dim), query_ids, min_scores, k
        )
        is_hit = scores != NO_SCORE
        hits = to_list_array(
            to_struct_array(vec_id=ids[is_hit], score=scores[is_hit]),
            lengths_to_offsets(is_hit.sum(axis=1)),
        )
        yield queries.select(["shard", "query", "vec_id", "vector"]).append_column(
            "hits", hits
        )


@dataclass(frozen=True)
class PivotIndex:
    """Indexed vectors with their keys and shard ids, plus a small directory for routing queries."""

    rows: DataFrame
    pivots: np.ndarray
    directory: _ShardDirectory

    def _ask(self, probes: DataFrame, k: int) -> DataFrame:
        rows = self.rows.drop("norm").unionByName(probes, allowMissingColumns=True)
        search = partial(_search_shard, self.pivots, k)
        return map_large_groups(
            rows, "shard", search, _RESULTS_SCHEMA, ["query", "pivot", "radius"]
        )

    def top_k(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top ``k`` vectors for each query row.

        Queries have the same schema and validity rules as indexed rows. Vectors with the query's own
        id are excluded, and ties go to the smaller id. If there are fewer than ``k`` candidates, all
        are returned. Duplicate rows are separate candidates, and each duplicate query gets its own results.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        valid_queries = materialize(
            _filter_valid_vectors(queries).select(
                F.monotonically_increasing_id().alias("query"), "vec_id", "vector"
            )
        )
        home_shard = apply_arrow_udf(
            queries, self.directory.home, "int", "vector", "vec_id"
        )
        home_results = materialize(
            self._ask(
                valid_queries.withColumns(
                    {"shard": home_shard, "floor": F.lit(NO_SCORE)}
                ),
                k,
            )
        )
        candidate_shards = apply_arrow_udf(
            queries, self.directory.within_reach, "array<int>", "vector", "floor"
        )
        probes = (
            home_results.withColumn(
                "floor", F.coalesce(F.get("hits", k - 1)["score"], F.lit(NO_SCORE))
            )
            .withColumn("reach", candidate_shards)
            .withColumn("shard", F.explode(F.array_remove("reach", F.col("shard"))))
        )
        results = home_results.union(self._ask(probes.drop("hits", "reach"), k))
        hits = results.select(
            "query", F.col("vec_id").alias("query_id"), F.inline("hits")
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    max_sample: int = 16_384,
    shards: int | None = None,
) -> PivotIndex:
    """Index rows of ``vec_id`` and integer ``vector``, fitting pivots on at most ``max_sample`` of them.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows
    64 bits. Shorter vectors are zero-padded, and other columns are ignored.
    An empty index returns no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    num_vectors, dim = valid_df.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = (
        bounded_sample(valid_df.drop("norm"), num_vectors, max_sample)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = _choose_pivots(
        _to_matrix(sample, dim), min(num_vectors // VECTORS_PER_ANNULUS + 1, max_pivots)
    )
    parallelism = min(
        num_vectors // (4 * VECTORS_PER_ANNULUS),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    shards = shards or max(num_vectors * dim // SHARD_COMPONENTS + 1, parallelism)
    keyed_df = with_struct_fields(
        valid_df,
        apply_arrow_udf(
            valid_df,
            partial(_compute_pivot_keys, pivots),
            "pivot int, radius double",
            "vector",
        ),
    )
    partitioned_df = keyed_df.repartitionByRange(shards, "pivot", "radius", "vec_id")
    rows = materialize(partitioned_df.withColumn("shard", F.spark_partition_id()))
    zones = rows.groupBy(
        "pivot", F.floor(F.col("shard") / (shards // DIRECTORY_ZONES + 1))
    )
    zone_bounds = zones.agg(
        F.min("shard"), F.max("shard"), F.min("radius"), F.max("radius"), F.max("norm")
    )
    entries = np.array(sorted(zone_bounds.collect()) or [[0] * 7], float).T
    pivot, _, first, last = entries[:4].astype(np.int64)
    return PivotIndex(
        rows,
        pivots,
        _ShardDirectory(Annuli(pivots[pivot], *entries[4:]), first, last - first + 1),
    )
