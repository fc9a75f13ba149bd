"""Find the maximal scoring segments of a sequence and estimate their statistical significance.

Uses the algorithm of Ruzzo and Tompa (1999) and the statistics of Karlin and Altschul (1990).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate that starts at a lower running total, or -1.
    lower: int


def maximal_segments(
    hits: Iterable[tuple[int, float]], cost: float
) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every segment that cannot be improved by trimming or extending.

    ``hits`` are (position, score) pairs with positive scores, in ascending position order. Every
    other position scores ``-cost``. Runs in time linear in the number of hits.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in hits:
        start = position
        total_before = total - cost * (position - end)
        total = total_before + score
        end = position + 1
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(start, end, total_before, total, lower))
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null model: ``n`` positions average ``rate * n * exp(-decay * s)`` segments scoring ``least + s`` or more."""

    rate: float
    decay: float
    least: float

    @classmethod
    def fit(
        cls,
        num_segments: int,
        total_score: float,
        num_positions: int,
        least: float = 0.0,
    ) -> "ExtremeValues":
        """Fit to background segments by maximum likelihood, with a pseudo-segment scoring ``least + 1`` as a prior."""
        return cls(
            (num_segments + 1) / (num_positions + 1),
            (num_segments + 1) / (total_score - num_segments * least + 1),
            least,
        )

    def surprise(self, scores: np.ndarray, num_positions: np.ndarray) -> np.ndarray:
        """Return the negative log probability that any segment in ``num_positions`` reaches each score by chance."""
        log_expected = np.log(self.rate * num_positions) - self.decay * (
            scores - self.least
        )
        # Below this bound, the probability equals the expected count to floating-point precision.
        clipped = np.maximum(log_expected, -40)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
