"""Exact maximum inner-product search within one shard, with vectors partitioned into annuli around pivots."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from playtally.llm.arrays import positions_in_runs, run_offsets

NO_SCORE = np.iinfo(np.int64).min
VECTORS_PER_ANNULUS = 256
_WAVE_GROWTH = 8


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=float).sum(axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    squared_distances = (
        squared_norms(vectors)[:, None]
        - 2 * (vectors @ pivots.T)
        + squared_norms(pivots)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors between an ``inner`` and ``outer`` radius of a centre, with maximum norm ``longest``."""

    centres: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def gaps(self, centre_distances: np.ndarray) -> np.ndarray:
        """Return triangle-inequality lower bounds on query-to-member distances, given query-to-centre distances."""
        return np.maximum(
            np.maximum(centre_distances - self.outer, self.inner - centre_distances), 0
        )

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an inner-product upper bound for each query and annulus, with a margin for rounding error."""
        sq_norms = squared_norms(queries)[:, None]
        distance_bound = (
            sq_norms
            + self.longest**2
            - self.gaps(pivot_distances(queries, self.centres)) ** 2
        ) / 2
        centre_bound = queries @ self.centres.T + np.sqrt(sq_norms) * self.outer
        margin = 1e-6 * (sq_norms + self.longest**2 + squared_norms(self.centres))
        return (
            np.minimum(
                np.minimum(distance_bound, centre_bound),
                np.sqrt(sq_norms) * self.longest,
            )
            + margin
        )


class Shard:
    """Integer vectors sorted by nearest pivot, then by distance to that pivot."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivot_ids: np.ndarray,
        radii: np.ndarray,
        pivots: np.ndarray,
    ):
        starts = np.flatnonzero(positions_in_runs(pivot_ids) % VECTORS_PER_ANNULUS == 0)
        self._ids = ids
        self._vectors = vectors
        self._offsets = np.append(starts, len(ids))
        max_norms = np.sqrt(np.maximum.reduceat(squared_norms(vectors), starts))
        self._annuli = Annuli(
            pivots[pivot_ids[starts]],
            radii[starts],
            radii[self._offsets[1:] - 1],
            max_norms,
        )
        self.scored = 0

    def _scores(
        self, queries: np.ndarray, query_ids: np.ndarray, annulus: int
    ) -> tuple[np.ndarray, np.ndarray]:
        members = slice(*self._offsets[annulus : annulus + 2])
        # Doubles are much faster than int64, and exact as long as no sum can exceed 2**53.
        fits_in_double = (
            np.sqrt(squared_norms(queries).max()) * self._annuli.longest[annulus]
            < 2**52
        )
        dtype = float if fits_in_double else np.int64
        scores = (
            queries.astype(dtype) @ self._vectors[members].T.astype(dtype)
        ).astype(np.int64)
        scores[query_ids[:, None] == self._ids[members]] = NO_SCORE
        self.scored += scores.size
        return scores, np.broadcast_to(self._ids[members], scores.shape)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores and ids, replacing scores below its minimum with ``NO_SCORE``.

        Each query probes the annuli in descending order of upper bound, in batches of increasing size,
        and stops at the first annulus whose bound is strictly below its ``k``-th best score.
        """
        bounds = self._annuli.score_bounds(queries)
        probe_order = np.argsort(-bounds, axis=1)
        top_scores = np.full((len(queries), k), NO_SCORE)
        top_ids = np.zeros((len(queries), k), np.int64)
        num_probed, batch_size = 0, 1
        while True:
            batch = probe_order[:, num_probed : num_probed + batch_size]
            thresholds = np.maximum(top_scores[:, -1], min_scores)
            query_rows, batch_cols = np.nonzero(
                np.take_along_axis(bounds, batch, axis=1) >= thresholds[:, None]
            )
            if not len(query_rows):
                return (
                    np.where(top_scores >= min_scores[:, None], top_scores, NO_SCORE),
                    top_ids,
                )
            annulus_order = np.argsort(batch[query_rows, batch_cols])
            query_rows, annuli = (
                query_rows[annulus_order],
                batch[query_rows, batch_cols][annulus_order],
            )
            for start, end in pairwise(run_offsets(annuli)):
                rows = query_rows[start:end]
                scores, ids = self._scores(
                    queries[rows], query_ids[rows], annuli[start]
                )
                can_improve = scores.max(axis=1) >= np.maximum(
                    top_scores[rows, -1], min_scores[rows]
                )
                rows = rows[can_improve]
                scores = np.hstack([top_scores[rows], scores[can_improve]])
                ids = np.hstack([top_ids[rows], ids[can_improve]])
                top_k = np.lexsort((ids, ~scores))[:, :k]
                top_scores[rows], top_ids[rows] = np.take_along_axis(
                    scores, top_k, 1
                ), np.take_along_axis(ids, top_k, 1)
            num_probed = num_probed + batch_size
            batch_size = batch_size * _WAVE_GROWTH
