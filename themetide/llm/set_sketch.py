"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Every element of a set draws an exponentially distributed value for each register. A register stores the minimum,
quantised to 16 bits on a logarithmic scale. The probability that two sets match in a register is approximately their
Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

from dataclasses import dataclass

import numpy as np

from themetide.llm.arrays import GOLDEN, RaggedArray, mix
from themetide.llm.corpus import require

# The paper's base and rate for 16-bit registers. Unrelated sets then collide in about 1 in 4,000 registers.
_BASE, _RATE = 1.001, 20.0


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the registers of the union of two sets."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class SetSketch:
    """A sketch with ``n_bands`` LSH bands of ``band_size`` registers each."""

    n_bands: int = 48
    band_size: int = 5

    def __post_init__(self):
        require(
            self.n_bands >= 1 and self.band_size >= 1,
            "A sketch needs at least one band of one register.",
        )

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_size

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.band_size) ** self.n_bands

    def registers(self, sets: RaggedArray) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

        Each element's values are drawn in ascending order with exponential spacing and assigned to random registers.
        Sampling stops once they exceed all of the set's register minima, so a large set costs about one draw per element.
        """
        n_registers = self.n_registers
        minima = np.full((len(sets), n_registers), np.inf)
        seeds = sets.values
        set_ids = sets.owners()
        last_points = np.zeros(len(sets.values))
        n_drawn = 0
        while len(seeds):
            draws = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
            random_bits = mix(seeds + draws[:, None] * GOLDEN)
            points = last_points - np.cumsum(
                np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32), axis=0
            )
            register_ids = ((random_bits & 0xFFFFFFFF) * n_registers >> 32).view(
                np.int64
            )
            np.minimum.at(
                minima.ravel(),
                (set_ids * n_registers + register_ids).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            seeds = seeds[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn = n_drawn + len(draws)
        quantised = np.floor(1 - np.log(minima / (n_registers * _RATE)) / np.log(_BASE))
        return np.clip(quantised, 0, 0xFFFF).astype(np.uint16)

    def bands(self, registers: np.ndarray) -> np.ndarray:
        """Hash each row of registers into one LSH bucket key per band."""
        keys = mix(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for offset in range(self.band_size):
            keys = mix(keys + registers[:, offset :: self.band_size])
        return keys.view(np.int64)


class JointEstimate:
    """Maximum likelihood estimates of the Jaccard similarity of one set to several others, from registers and sizes.

    In addition to counting equal registers, this uses which side is higher in the rest, which reduces the variance.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._higher = (registers > other_registers).sum(axis=1)
        self._lower = (registers < other_registers).sum(axis=1)
        self._equal = len(registers) - self._higher - self._lower
        self._own = size / (size + other_sizes)
        self._other = 1 - self._own

        # The likelihood is maximised at the smaller root of a quadratic.
        ratio_product = self._own * self._other
        linear_coef = self._own**2 * (
            self._equal + self._lower
        ) + self._other**2 * (self._equal + self._higher)
        sqrt_discriminant = np.sqrt(
            np.maximum(
                linear_coef**2 - 4 * len(registers) * self._equal * ratio_product**2, 0
            )
        )
        self.similarity = (linear_coef - sqrt_discriminant) / (
            2 * len(registers) * ratio_product
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        probabilities = (
            self._own - self._other * similarity,
            self._other - self._own * similarity,
            similarity,
        )
        counts = (self._higher, self._lower, self._equal)
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in zip(counts, probabilities)
        )

    def may_reach(self, threshold: float, risk: float) -> np.ndarray:
        """Return False where the estimate is below ``threshold`` and their likelihood ratio is below ``risk``."""
        log_likelihood_ratio = self.log_likelihood(threshold) - self.log_likelihood(
            self.similarity
        )
        return (self.similarity >= threshold) | (log_likelihood_ratio >= np.log(risk))
