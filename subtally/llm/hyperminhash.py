"""HyperMinHash sketches of sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of an element's hash select a bucket. Each bucket's 16-bit register encodes its minimum hash suffix
like a floating-point number: the leading-zero count is the exponent, and the bits after the first set bit are the
mantissa. Register collisions between different elements are rare, and the estimate subtracts their expected count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from subtally.llm.tokens import offsets_to_text_indices, splitmix64_finalize

# Number of hash bits compared within a bucket; a double represents them exactly.
_RANKED_BITS = 52
# Prune a pair only if its estimate is more than this many standard deviations below the threshold.
_DEVIATIONS = 6.5


@dataclass(frozen=True)
class HyperMinHash:
    """Builds sketches of ``2 ** bucket_bits`` registers, split into LSH bands of ``band_rows`` registers.

    The defaults give 73 bands of 7. The probability that a pair matches in no band is about one in 30 million at a
    similarity of 0.8, and one in two trillion at 0.85.
    """

    bucket_bits: int = 9
    mantissa_bits: int = 10
    band_rows: int = 7

    def __post_init__(self):
        if not (
            0 < self.bucket_bits <= 12
            and 0 <= self.mantissa_bits <= 10
            and 0 < self.band_rows <= self.buckets
        ):
            raise ValueError(
                "A sketch has 2 to 4096 buckets, at most ten mantissa bits and room for a band."
            )

    @property
    def buckets(self) -> int:
        """The number of registers."""
        return 1 << self.bucket_bits

    def sketch(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per set of 64-bit elements, with 0 for empty buckets."""
        hashes = splitmix64_finalize(elements.view(np.uint64))
        hash_limit = 1 << _RANKED_BITS
        indices = offsets_to_text_indices(offsets) * self.buckets + (
            hashes >> (64 - self.bucket_bits)
        ).view(np.int64)
        min_hashes = np.full((len(offsets) - 1) * self.buckets, hash_limit, np.uint64)
        np.minimum.at(min_hashes, indices, hashes % hash_limit | 1)
        fraction, bit_length = np.frexp(min_hashes)
        mantissa = ((2 * fraction - 1) * 2**self.mantissa_bits).astype(np.uint16)
        exponent = (_RANKED_BITS + 1 - bit_length).astype(np.uint16)
        return (exponent << self.mantissa_bits | mantissa).reshape(-1, self.buckets)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash each band of each sketch. Sketches must be non-empty.

        Sketches are densified first: each empty bucket copies the first non-empty register in its own fixed random
        probe order (Shrivastava, 2017). Small sets therefore do not match on empty bands, and collide as rarely as
        large ones.
        """
        sources = np.empty(registers.shape, np.int64)
        for row, non_empty in zip(sources, registers > 0):
            row[:] = self._preferences[non_empty].min(axis=0)
        sources %= self.buckets
        packed = (
            np.arange(self.buckets) << 32
            | sources << 16
            | np.take_along_axis(registers, sources, 1)
        )
        n_bands = self.buckets // self.band_rows
        hashes = splitmix64_finalize(packed.view(np.uint64))[
            :, : n_bands * self.band_rows
        ]
        return hashes.reshape(-1, n_bands, self.band_rows).sum(axis=2).view(np.int64)

    def estimate(
        self, query: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the estimated Jaccard similarity of ``query`` to each other sketch, and the bucket counts used."""
        n_used = np.count_nonzero(others | query, axis=1)
        n_matches = n_used - np.count_nonzero(others != query, axis=1)
        return (n_matches - self.chance_agreements(size, sizes)) / n_used, n_used

    def may_reach(
        self, threshold: float, estimates: np.ndarray, n_used: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the estimates whose true similarity could reach ``threshold``."""
        std_dev = np.sqrt(
            (threshold * (1 - threshold) + 2.0**-self.mantissa_bits) / n_used
        )
        return estimates >= threshold - _DEVIATIONS * std_dev

    def chance_agreements(self, size: int, sizes: np.ndarray) -> np.ndarray:
        """Return the expected number of register collisions between disjoint sets of the given sizes."""
        union_load = (size + sizes) / self.buckets
        log_loads, widths = self._cell_widths
        return (
            size
            * sizes
            / (size + sizes)
            * np.interp(np.log2(union_load), log_loads, widths)
        )

    @cached_property
    def _cell_widths(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup from log2 hashes per bucket to the mean fraction of the hash range the minimum's register covers."""
        log_loads = np.arange(-12, 40, 1 / 16)
        lower_bounds = 0.5 ** np.arange(1, _RANKED_BITS + 1)
        tail_probs = np.exp(-np.outer(2**log_loads, lower_bounds))
        return (
            log_loads,
            (tail_probs - tail_probs**2) @ lower_bounds / 2**self.mantissa_bits,
        )

    @cached_property
    def _preferences(self) -> np.ndarray:
        """Densification rank of each source bucket (row) per target (column), with the source index in the low bits."""
        ranks = splitmix64_finalize(
            np.arange(1, self.buckets**2 + 1, dtype=np.uint64)
        ) >> (33 + self.bucket_bits)
        ranks = (ranks.astype(np.uint32) + 1).reshape(self.buckets, -1)
        np.fill_diagonal(ranks, 0)
        return (
            ranks << self.bucket_bits
            | np.arange(self.buckets, dtype=np.uint32)[:, None]
        )
