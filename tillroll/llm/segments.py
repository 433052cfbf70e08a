"""Find the maximal-scoring segments of a score sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` of a score sequence and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    low: float  # cumulative score before the segment
    high: float  # cumulative score at the end of the segment
    lower: int  # index of the nearest preceding candidate with a smaller ``low``, or -1


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Find all maximal segments in linear time: the highest-scoring one, then recursively those on either side.

    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences", 1999. Every
    non-empty prefix and suffix of a segment has a positive sum.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start, low, total = position, total, total + score
        if score <= 0:
            continue
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].high >= total:
                break
            merged = candidates[prev_idx]
            del candidates[prev_idx:]
            start = merged.start
            low = merged.low
            prev_idx = merged.lower
        candidates.append(_Candidate(start, position + 1, low, total, prev_idx))
    return [
        Segment(segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]


@dataclass(frozen=True)
class ChanceSegments:
    """Gumbel null distribution of the maximum segment score; see Karlin and Altschul, 1990.

    ``rate`` is the expected number of segments per element that score at least ``threshold``. It falls by a factor
    of e ** ``decay`` for each additional point of score.
    """

    threshold: float
    rate: float
    decay: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, num_elements: int, least_score: float
    ) -> "ChanceSegments":
        """Fit the distribution to the upper half of the segment scores found in ``num_elements`` background elements.

        One pseudo-observation smooths the estimate for small samples. Its decay of 1 matches true log-odds scores.
        """
        threshold = float(np.median([least_score, *scores]))
        excess = scores[scores >= threshold] - threshold
        return cls(
            threshold,
            (len(excess) + 1) / (num_elements + 1),
            (len(excess) + 1) / (math.fsum(excess) + 1),
        )

    def log_p_value(self, score: float, num_elements: int) -> float:
        """Return the natural log of the probability that a sequence of this length has a segment reaching ``score``."""
        log_expected = math.log(self.rate * num_elements) - self.decay * (
            score - self.threshold
        )
        return (
            log_expected
            if log_expected < -20
            else math.log(-math.expm1(-math.exp(min(log_expected, 20))))
        )
