"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with 16 bits per bucket, regardless of set cardinality.

A set's hashes are partitioned into buckets. Each register encodes its bucket's minimum hash like a floating-point
number: the count of leading zeros and a few bits after the first set bit. The register of an empty bucket is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from siftmill.llm.ragged import mix_hashes

_NO_HASH = np.iinfo(np.uint64).max
# Number of leading hash bits used to compute a register; a float64 represents them exactly.
_HASH_BITS = 53
_REFINEMENTS = 2


@dataclass(frozen=True)
class HyperMinHash:
    """Builds and compares sketches of ``bands * band_buckets`` registers.

    With the defaults, two sets with Jaccard similarity 0.8 fail to match in any band with probability about 1e-7.
    """

    bands: int = 40
    band_buckets: int = 5
    mantissa_bits: int = 10

    def __post_init__(self) -> None:
        if min(self.bands, self.band_buckets) < 1 or not 0 <= self.mantissa_bits <= 10:
            raise ValueError(
                "a sketch needs a band with a bucket, and a register has room for 10 mantissa bits"
            )

    @property
    def buckets(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_buckets

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the per-bucket minimum of a set's 64-bit ``hashes``."""
        min_hashes = np.full(self.buckets, _NO_HASH)
        np.minimum.at(min_hashes, (hashes % self.buckets).astype(np.intp), hashes)
        return min_hashes

    def registers(self, minima: Iterable[np.ndarray]) -> np.ndarray:
        """Encode each set's ``minima`` as one row of registers."""
        min_hashes = np.array(list(minima), np.uint64).reshape(-1, self.buckets)
        fraction, exponent = np.frexp(
            (min_hashes >> 64 - _HASH_BITS | 1).astype(np.float64)
        )
        mantissa = np.ldexp(2 * fraction - 1, self.mantissa_bits).astype(np.int32)
        packed = _HASH_BITS + 1 - exponent << self.mantissa_bits | mantissa
        return np.where(min_hashes == _NO_HASH, 0, packed).astype("<u2")

    @cached_property
    def _preferences(self) -> np.ndarray:
        """A fixed pseudo-random ranking of all buckets for each bucket, used for densification."""
        return (
            mix_hashes(np.arange(1, self.buckets**2 + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(self.buckets, -1)
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH key for each band of each sketch. The sketched sets must be non-empty.

        Densification fills each empty bucket from its top-ranked non-empty bucket (Shrivastava, 2017). Small sets
        therefore match in a band as often as large ones do, and never just because they share empty buckets.
        """
        dense = registers.copy()
        for row in np.flatnonzero(~registers.all(axis=1)):
            filled = np.flatnonzero(registers[row])
            empty = np.flatnonzero(registers[row] == 0)
            source_indices = (
                self._preferences.take(empty, axis=0)
                .take(filled, axis=1)
                .argmin(axis=1)
            )
            dense[row, empty] = registers[row, filled[source_indices]]
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) << 16
        for offset in range(self.band_buckets):
            keys = mix_hashes(keys ^ dense[:, offset :: self.band_buckets])
        return keys.view(np.int64)

    def estimate(
        self,
        sketch: np.ndarray,
        other_sketches: np.ndarray,
        size: int,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard similarity of ``sketch`` to each of ``other_sketches``, and the number of buckets used.

        Different hashes can produce the same register value, so expected collisions are subtracted from the match
        count. This correction depends slightly on the similarity itself, so the estimate is refined iteratively.
        """
        n_matches = np.count_nonzero((other_sketches == sketch) & (sketch > 0), axis=1)
        n_occupied = np.count_nonzero(other_sketches | sketch, axis=1)
        similarity = n_matches / n_occupied
        for _ in range(_REFINEMENTS):
            similarity = (
                n_matches
                - self._collisions(size, sizes, (size + sizes) / (1 + similarity))
            ) / n_occupied
        return similarity, n_occupied

    def _collisions(
        self, size_a: int, size_b: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of buckets where two sets have different minima but equal registers.

        A collision requires the union's minimum hash to be in only one set, and the other set's minimum to fall in
        the same mantissa quantization step. The gap to the end of that step is proportional to the hash value.
        """
        load = union_size / self.buckets
        relative_gap = 1 / (4 * math.log(2) * 2**self.mantissa_bits)
        mean_minimum = (1 - np.exp(-load) * (1 + load)) / load
        return (
            ((union_size - size_b) * size_b + (union_size - size_a) * size_a)
            / union_size
            * mean_minimum
            * relative_gap
        )
