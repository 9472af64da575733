"""Filter texts down to the segments that may contain duplicate token windows.

A *stretch* is a text segment stored as ``(doc_id, offset, size, text)``: ``size`` tokens starting at token ``offset``.
It represents the windows it fully contains. Stretches may overlap, but no window belongs to more than one.

A window's *lead* is its minimizer: the k-gram of a given shorter length with the smallest hash (Schleimer et al.,
"Winnowing", 2003). Equal windows have equal minimizers, so a window with a unique minimizer cannot be a duplicate.
Consecutive windows usually share a minimizer and are grouped into a *bundle*, which is processed as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import shuffle_hash_join, map_batches
from subtally.llm.tokens import (
    Bytes,
    RollingHash,
    Words,
    list_values,
    offsets_to_text_indices,
)

STRETCH_SCHEMA = "doc_id long, offset long, size long, text binary"

Unit = type[Bytes | Words]

_LOW_32_BITS_MASK = (1 << 32) - 1


class Bundles(NamedTuple):
    """Runs of windows that share a minimizer, with start positions in ``[first, stop)`` and text index ``owner``."""

    owner: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    lead_start: np.ndarray
    lead_hash: np.ndarray


def find_bundles(tokens: Bytes | Words, lead: int, window: int) -> Bundles:
    """Assign every window to one bundle by its minimizer of length ``lead``. Positions are relative to the batch."""
    hashes = RollingHash(tokens.hashes()).everywhere(lead)
    minimizers = (hashes & ~np.uint64(_LOW_32_BITS_MASK)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = lead
    while width < window:
        step = min(width - lead + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    boundaries = np.sort(
        np.concatenate(
            [np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, tokens.offsets]
        )
    )
    first = boundaries[:-1][boundaries[:-1] < boundaries[1:]]
    text_idx = np.searchsorted(tokens.offsets, first, "right") - 1
    stop = np.minimum(
        np.append(first, boundaries[-1])[1:], tokens.offsets[text_idx + 1] - window + 1
    )
    text_idx, first, stop = (values[first < stop] for values in (text_idx, first, stop))
    lead_start = (minimizers[first] & np.uint64(_LOW_32_BITS_MASK)).astype(np.int64)
    return Bundles(text_idx, first, stop, lead_start, hashes[lead_start].view(np.int64))


def filter_candidate_stretches(
    stretches: DataFrame, unit: Unit, lead: int, window: int
) -> DataFrame:
    """Return the stretches of windows that share a minimizer with another bundle. No duplicate window is dropped.

    Minimizers are counted with an aggregation, and only the singletons are joined back to their texts. A hot
    minimizer therefore costs one row per task and is never used as a join key.
    """
    bundle_schema = "lead long, doc_id long, offset long, run long"
    singleton_runs = (
        map_batches(
            stretches, _bundle_leads, bundle_schema, unit=unit, lead=lead, window=window
        )
        .groupBy("lead")
        .agg(
            F.count("*").alias("bundles"),
            *(F.min(name).alias(name) for name in ("doc_id", "offset", "run")),
        )
        .filter("bundles = 1")
        .select("doc_id", "offset", "run")
        .repartition("doc_id", "offset")
        .groupBy("doc_id", "offset")
        .agg(F.collect_list("run").alias("lone_runs"))
    )
    with_singletons = shuffle_hash_join(
        stretches, singleton_runs, "left", ["doc_id", "offset"]
    )
    return map_batches(
        with_singletons, _other_windows, STRETCH_SCHEMA, unit=unit, window=window
    )


def _bundle_leads(
    batch: pa.RecordBatch, unit: Unit, lead: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per bundle, packing its start and stop positions into the high and low 32 bits of ``run``."""
    tokens = unit(batch["text"])
    bundles = find_bundles(tokens, lead, window)
    base_offsets = tokens.offsets[bundles.owner]
    yield pa.record_batch(
        {
            "lead": bundles.lead_hash,
            "doc_id": batch["doc_id"].take(bundles.owner),
            "offset": batch["offset"].take(bundles.owner),
            "run": (bundles.first - base_offsets) << 32 | (bundles.stop - base_offsets),
        }
    )


def _other_windows(
    batch: pa.RecordBatch, unit: Unit, window: int
) -> Iterator[pa.RecordBatch]:
    """Emit the stretches left after excluding singleton runs and trailing positions too late to start a window."""
    tokens = unit(batch["text"])
    starts = tokens.offsets[:-1]
    ends = tokens.offsets[1:]
    runs, run_offsets = list_values(batch["lone_runs"])
    base_offsets = starts[offsets_to_text_indices(run_offsets)]
    stop = np.sort(
        np.concatenate(
            [base_offsets + (runs >> 32), np.maximum(starts, ends - window + 1)]
        )
    )
    first = np.sort(
        np.concatenate([[0], base_offsets + (runs & _LOW_32_BITS_MASK), ends])
    )[:-1]
    first, stop = first[first < stop], stop[first < stop]
    text_idx = np.searchsorted(tokens.offsets, first, "right") - 1
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(text_idx),
            "offset": batch["offset"].to_numpy()[text_idx] + first - starts[text_idx],
            "size": stop - first + window - 1,
            "text": tokens.passages(first, stop + window - 1),
        }
    )
