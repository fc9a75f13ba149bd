"""MinHash signatures and banding for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass

import numpy as np

from playtally.llm.arrays import splitmix64


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets share a bucket if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs exactly at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall_at(threshold) >= recall:
                candidates = (cls(bands, rows) for bands in range(1, max_hashes + 1))
                return next(
                    banding
                    for banding in candidates
                    if banding.recall_at(threshold) >= recall
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each non-empty set of 64-bit hashes."""
        # An odd multiplier permutes the odd 32-bit integers, which suffices as the inputs are already random.
        multipliers = (
            splitmix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        values = hashes.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, m, out=permuted), offsets[:-1])
            for m in multipliers
        ]
        buckets = splitmix64(np.arange(1, self.bands + 1))[:, None]
        for row in np.reshape(minhashes, (self.rows, self.bands, -1)):
            buckets = splitmix64(buckets + row)
        return buckets.T.astype(np.int64)
