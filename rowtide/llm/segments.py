"""Find the maximal scoring segments of a score sequence and estimate their statistical significance."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(
    prefix_sums: Iterable[tuple[float, float]],
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, ISMB 1999).

    ``prefix_sums`` holds the cumulative sum before and after each positive score. Each segment is
    returned as the indices of its first and last positive score, followed by its total score.
    """
    # Entries are (first, last, sum before, sum after, index of the nearest entry with a lower starting sum).
    stack: list[tuple[int, int, float, float, int]] = []
    for last, (sum_before, sum_after) in enumerate(prefix_sums):
        first, lower_index = last, len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= sum_before:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= sum_after:
                break
            first, _, sum_before, _, next_lower_index = stack[lower_index]
            del stack[lower_index:]
            lower_index = next_lower_index
        stack.append((first, last, sum_before, sum_after, lower_index))
    return [
        (first, last, sum_after - sum_before)
        for first, last, sum_before, sum_after, _ in stack
    ]


@dataclass(frozen=True)
class ChanceSegments:
    """Extreme-value null model for segment scores in benign text (Karlin and Altschul, PNAS 1990).

    In a text of n words, the expected number of segments scoring at least s is
    ``rate * n * exp(-decay * (s - floor))``, where ``floor`` is the minimum segment score.
    """

    rate: float
    decay: float
    floor: float = 0.0

    @classmethod
    def fit(
        cls, scores: Sequence[float], n_words: int, floor: float = 0.0
    ) -> "ChanceSegments":
        """Fit by maximum likelihood to the segment scores observed in ``n_words`` words of benign text.

        A pseudo-observation 1 above the floor, the theoretical expectation for log-odds scores,
        keeps the estimates finite when there are no segments.
        """
        excess = float(np.sum(np.subtract(scores, floor)))
        return cls(
            (len(scores) + 1) / (n_words + 1000),
            (len(scores) + 1) / (excess + 1),
            floor,
        )

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log E-value (expected number of chance segments) for each score and text length."""
        return self.decay * (scores - self.floor) - np.log(self.rate * word_counts)

    @staticmethod
    def p_value(surprise: np.ndarray) -> np.ndarray:
        return -np.expm1(-np.exp(-surprise))
