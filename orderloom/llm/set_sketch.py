"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set.

Each element is hashed to an exponentially distributed value per register. A register stores the minimum,
quantized on a logarithmic scale of base `BASE` to fit in 16 bits. Lower values map to higher register values.
"""

import math

import numpy as np

from orderloom.llm.arrays import splitmix64_hash

BASE = 1.001
RATE = 20.0

_ELEMENTS_PER_BATCH = 1024


class SetSketcher:
    """Builds sketches of `size` registers from sets of well-mixed 64-bit hashes."""

    def __init__(self, size: int):
        self._multipliers = (splitmix64_hash(np.arange(1, size + 1)) | 1).astype(
            np.uint32
        )[:, None]

    def sketch(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per set. An empty set yields all zeros."""
        elements = elements.astype(np.uint32) | 1
        min_hashes = np.full(
            (len(offsets) - 1, len(self._multipliers)), 0xFFFFFFFF, np.uint32
        )
        for row, start, stop in zip(min_hashes, offsets.tolist(), offsets[1:].tolist()):
            for batch_start in range(start, stop, _ELEMENTS_PER_BATCH):
                uniform = (
                    self._multipliers
                    * elements[
                        batch_start : min(stop, batch_start + _ELEMENTS_PER_BATCH)
                    ]
                )
                np.minimum(row, uniform.min(axis=1), out=row)
        # The exponential inverse CDF is increasing, so it only needs to be applied to the minimum hash.
        exponential = -np.log1p(-(min_hashes / 2.0**32)) / RATE
        return np.clip(
            np.floor(1 - np.log(exponential) / math.log(BASE)), 0, 0xFFFF
        ).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the number of distinct elements in each sketched set."""
    return (1 - 1 / BASE) / (
        RATE * math.log(BASE) * np.mean(BASE ** -registers.astype(np.float64), axis=-1)
    )


class JointEstimate:
    """Estimates Jaccard similarity from pairs of sketches with known set sizes.

    The counts of registers where the left sketch is higher, lower or equal follow a multinomial distribution. Using
    all three gives a more precise estimate than the fraction of equal registers alone.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = (left > right).sum(axis=-1, dtype=np.uint16).astype(np.float64)
        self._lower = (left < right).sum(axis=-1, dtype=np.uint16).astype(np.float64)
        self._registers = left.shape[-1]
        self._u = left_sizes / (left_sizes + right_sizes)
        self._v = 1 - self._u

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood similarity. With `BASE` close to 1, this is the root of a quadratic."""
        a = self._u**2 * (self._registers - self._higher)
        b = self._v**2 * (self._registers - self._lower)
        root = np.sqrt(
            (a - b) ** 2 + 4 * self._higher * self._lower * (self._u * self._v) ** 2
        )
        return (a + b - root) / (2 * self._registers * self._u * self._v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        outcomes = (
            (self._higher, self._u - self._v * similarity),
            (self._lower, self._v - self._u * similarity),
            (self._registers - self._higher - self._lower, similarity),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in outcomes
        )

    def may_reach(self, threshold: float, max_log_ratio: float = 14.0) -> np.ndarray:
        """Return whether the similarity could reach `threshold`, using a likelihood-ratio test.

        By default, the false negative rate for a pair exactly at the threshold is about one in ten million.
        """
        mle = self.most_likely()
        plausible = (mle >= threshold) | (
            self.log_likelihood(mle) - self.log_likelihood(threshold) <= max_log_ratio
        )
        return plausible & (
            np.minimum(self._u, self._v)
            >= (threshold - 1e-9) * np.maximum(self._u, self._v)
        )
