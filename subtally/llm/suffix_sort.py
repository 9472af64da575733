"""Sort the suffixes in a bucket using multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from subtally.llm.tokens import Bytes, prefix_sums


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range of rows is three-way partitioned around a pivot in one column. Only the equal partition advances to
    the next column, so a common prefix is read once. Each iteration is vectorized across all unsorted ranges.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = (
            np.arange(len(range_ids)) + (starts - prefix_sums(sizes)[:-1])[range_ids]
        )
        values = keys[order[positions], depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of binary strings and their longest common prefix (LCP) array.

    The LCP array holds, in sorted order, the number of leading bytes each string shares with its predecessor.
    """
    text = Bytes(strings)
    lengths = np.diff(text.offsets)
    width = lengths.max() // 8 * 8 + 8
    rows = sliding_window_view(np.append(text.data, np.zeros(width, np.uint8)), width)[
        text.offsets[:-1]
    ]
    rows *= np.arange(width) < lengths[:, None]
    # Pack eight bytes per key. Length breaks ties, so a string sorts before the same string with trailing zero bytes.
    order = multikey_quicksort(
        np.column_stack([rows.view(">u8"), lengths.astype(np.uint64)])
    )

    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )
