"""Parity bitmap filter that prunes dissimilar sets using 1-2 bits per element (Sandes, Teodoro and Melo, 2020).

Each element flips the bit indexed by its hash. Shared elements flip the same bits in both bitmaps, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. Lengths are powers of
two, and XOR-folding a bitmap in half gives the bitmap of the same set at half the length.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from subtally.llm.tokens import (
    list_column,
    list_values,
    offsets_to_text_indices,
    prefix_sums,
)


def parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set of 64-bit hashes.

    Each bitmap uses the smallest power-of-two number of 64-bit words that has more bits than the set has elements.
    """
    lengths = 1 << np.frexp(np.diff(offsets) // 64)[1].astype(np.int64)
    word_offsets = prefix_sums(lengths)
    set_indices = offsets_to_text_indices(offsets)
    words = np.zeros(word_offsets[-1], np.int64)
    np.bitwise_xor.at(
        words,
        word_offsets[set_indices] + (elements >> 6) % lengths[set_indices],
        1 << (elements & 63),
    )
    return list_column(words, word_offsets)


def compute_candidate_mask(
    bitmaps: pa.Array, sizes: np.ndarray, query_mask: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Flag query sets that could reach the Jaccard ``threshold`` with a non-query set, with no false negatives."""
    words, word_offsets = list_values(bitmaps)
    lengths = np.diff(word_offsets)
    candidate_mask = np.zeros(len(sizes), bool)
    bound_numerator = threshold.denominator - threshold.numerator
    bound_denominator = threshold.denominator + threshold.numerator

    def group_by_length(mask: np.ndarray) -> list[np.ndarray]:
        return [
            np.flatnonzero(mask & (lengths == length))
            for length in np.unique(lengths[mask])
        ]

    def fold_bitmaps(set_indices: np.ndarray, length: int) -> np.ndarray:
        full_bitmaps = words.view(np.uint64)[
            word_offsets[set_indices, None] + np.arange(lengths[set_indices[0]])
        ]
        return np.bitwise_xor.reduce(
            full_bitmaps.reshape(len(set_indices), -1, length), axis=1
        )

    for target_indices in group_by_length(~query_mask):
        target_sizes = sizes[target_indices]
        large_enough = (
            sizes * threshold.denominator >= target_sizes.min() * threshold.numerator
        )
        small_enough = (
            sizes * threshold.numerator <= target_sizes.max() * threshold.denominator
        )
        for query_indices in group_by_length(
            query_mask & ~candidate_mask & large_enough & small_enough
        ):
            length = min(lengths[query_indices[0]], lengths[target_indices[0]])
            target_bitmaps = fold_bitmaps(target_indices, length)
            for query_index, bitmap in zip(
                query_indices, fold_bitmaps(query_indices, length)
            ):
                hamming_distances = np.bitwise_count(target_bitmaps ^ bitmap).sum(
                    axis=1, dtype=np.int64
                )
                candidate_mask[query_index] = np.any(
                    hamming_distances * bound_denominator
                    <= (target_sizes + sizes[query_index]) * bound_numerator
                )
    return candidate_mask
