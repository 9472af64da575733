"""Represent a batch of texts as NumPy arrays of bytes or words, and compute rolling hashes over them.

The texts in a batch are concatenated, and ``offsets[i]:offsets[i + 1]`` is the array slice for text i.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Word regex for SQL functions; matches the same words as :class:`Words`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = 0x9E3779B97F4A7C15
_LIMB_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LIMBS = 4


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes each input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashing of short spans is vectorized, eight bytes at a time."""
    limbs = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = (sizes + ((seed + 1) << 32)).astype(np.uint64) * np.uint64(_HASH_BASE)
    active = np.flatnonzero(sizes <= 8 * _LIMBS)
    for offset in range(0, 8 * _LIMBS, 8):
        remaining = sizes[active] - offset
        limb = limbs[starts[active] + offset] & _LIMB_MASKS[np.minimum(remaining, 8)]
        hashes[active] = splitmix64_finalize(hashes[active] ^ limb)
        active = active[remaining > 8]
    is_long = sizes > 8 * _LIMBS
    view = memoryview(data)
    spans = zip(starts[is_long].tolist(), ends[is_long].tolist())
    hashes[is_long] = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end], seed) for start, end in spans],
        np.uint64,
    )
    return hashes


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per text."""
    return np.diff(prefix_sums(values)[offsets])


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_duplicate_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes duplicated within a text: all occurrences, and all but the first."""
    _, inverse, counts = np.unique(
        hashes + splitmix64_finalize(text_indices.astype(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    positions = np.arange(len(hashes))
    first_positions = np.full(len(counts), len(hashes))
    np.minimum.at(first_positions, inverse, positions)
    return counts[inverse] > 1, first_positions[inverse] < positions


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of all windows of ``length`` elements that fit within a single text."""
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    return np.flatnonzero(remaining >= length)


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and offsets, treating null lists as empty."""
    return lists.flatten().to_numpy(), prefix_sums(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class RollingHash:
    """Polynomial rolling hash that computes a window of any length from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = prefix_sums(
            values * self._powers(_HASH_BASE, len(values) + 1)[1:], np.uint64
        )
        self._unshift = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(values))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the windows that begin at ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]

    def everywhere(self, length: int) -> np.ndarray:
        """Return the hashes of all windows, including those that cross text boundaries."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._unshift[: len(hashes)]
        return hashes


class Bytes:
    """A batch of texts as UTF-8 byte sequences. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def hashes(self) -> np.ndarray:
        """Return the byte values, which serve as their own hashes."""
        return self.data

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each ``[start, end)`` span."""
        data = self.data.tobytes()
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


class Words:
    """A batch of texts split into words on ASCII whitespace. ``fold_case`` lowercases A-Z only."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.bytes = Bytes(texts)
        data = self.bytes.data
        byte_offsets = self.bytes.offsets
        if fold_case:
            data = self.bytes.data = data | (data - ord("A") < 26).view(
                np.uint8
            ) * np.uint8(32)
        is_word_byte = (data != 0x20) & (data - 0x09 > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, byte_offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.bytes.data, self.starts, self.ends, seed)

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each ``[start, end)`` word span, including the whitespace between words."""
        return self.bytes.passages(self.starts[starts], self.ends[ends - 1])
