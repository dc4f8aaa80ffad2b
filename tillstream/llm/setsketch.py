"""SetSketch (Ertl, 2021): compact, mergeable sketches for estimating set similarity.

Each element draws an exponentially distributed value for every register. A register stores the
minimum over all elements, quantized to an integer exponent of ``BASE``. The sketch of a union is
the element-wise maximum of the input sketches, and the probability that two sets collide in a
register is at least their Jaccard similarity.
"""

import math

import numpy as np

from tillstream.llm.words import splitmix64

# With these parameters, 16-bit registers support cardinalities from 1 to 10**18.
BASE = 1.001
RATE = 20.0

_GRID = np.linspace(0, 1, 129)[:-1]


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of registers per segment of 64-bit ``elements``. Empty sets are all zeros.

    Each element draws ascending values with exponential spacings, each for a random register.
    Sampling stops once they exceed all of the set's register minima, typically after a few draws.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    values = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = 1 + num_drawn // 4
        bits = splitmix64(
            elements[:, None] ^ splitmix64(np.arange(num_drawn, num_drawn + batch_size))
        )
        spacings = -np.log(((bits >> np.uint64(24)) + 0.5) / 2**40) / (
            RATE * num_registers
        )
        samples = values[:, None] + np.cumsum(spacings, axis=1)
        register_indices = (bits & np.uint64(2**24 - 1)).astype(
            np.int64
        ) * num_registers >> 24
        flat_indices = set_indices[:, None] * num_registers + register_indices
        np.minimum.at(minima.ravel(), flat_indices.ravel(), samples.ravel())
        is_active = samples[:, -1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        values = samples[is_active, -1]
        num_drawn += batch_size
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, 2**16 - 1
    ).astype(np.uint16)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


def choose_band_width(num_registers: int, threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at the similarity threshold."""
    for width in range(num_registers, 0, -1):
        if (1 - threshold**width) ** (num_registers // width) <= miss_rate:
            return width
    raise ValueError(
        f"{num_registers} registers cannot keep the miss rate under {miss_rate}"
    )


class JointLikelihood:
    """Likelihood model of Jaccard similarity for sketch pairs with known set cardinalities.

    Using the direction of register differences is more informative than counting only matches.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(first > second, axis=1)[:, None]
        self._less = np.count_nonzero(first < second, axis=1)[:, None]
        self._equal = first.shape[1] - self._greater - self._less
        self._share = (first_sizes / (first_sizes + second_sizes))[:, None]
        size_ratio = np.minimum(first_sizes, second_sizes) / np.maximum(
            first_sizes, second_sizes
        )
        self._possible = size_ratio[:, None] * _GRID

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's Jaccard similarity."""
        best_indices = self._log_likelihood(self._possible).argmax(axis=1)
        return self._possible[np.arange(len(best_indices)), best_indices]

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False for pairs that a likelihood ratio test places below ``threshold``."""
        estimates = self.estimate()[:, None]
        log_ratio = self._log_likelihood(estimates) - self._log_likelihood(threshold)
        return ((estimates >= threshold) | (log_ratio <= -math.log(miss_rate))).ravel()

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def probability_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return np.maximum(
                -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE),
                1e-12,
            )

        p_greater = probability_greater(self._share)
        p_less = probability_greater(1 - self._share)
        mismatch_term = self._greater * np.log(p_greater) + self._less * np.log(p_less)
        return mismatch_term + self._equal * np.log(1 - p_greater - p_less)
