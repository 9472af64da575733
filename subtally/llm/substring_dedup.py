"""Deduplicate repeated word sequences by iterative length doubling, keeping the first occurrence.

A window can be a duplicate only if its shorter n-grams are. Short n-grams are therefore compared first, and only the
text around repeated ones is rescanned at twice the length. Iteration stops when no candidates remain or the target
length is reached. Longer duplicates consist of duplicates of that length, so further passes would find nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import (
    shuffle_hash_join,
    map_batches,
    deduplicate_by_key,
    materialize,
    working_tables,
)
from subtally.llm.stretches import filter_candidate_stretches
from subtally.llm.tokens import (
    RollingHash,
    Words,
    span_coverage_mask,
    find_duplicate_hashes,
    list_values,
    offsets_to_text_indices,
    prefix_sums,
    sum_per_text,
    text_column,
    window_starts,
)
from subtally.operators.merge import union_by_name


def remove_repeated_words(
    docs: DataFrame, window: int = 20, initial_length: int = 5
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Sequences are matched against the original input using
    128-bit fingerprints. ``initial_length`` is the n-gram length of the first pass and does not affect the result.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    No words are removed from null, empty or short texts. Rows with a null id are dropped, the rest are deduplicated
    by id, and other columns are ignored.
    """
    if min(window, initial_length) < 1:
        raise ValueError("Windows must hold at least one word.")
    docs = deduplicate_by_key(docs)
    with working_tables(docs.sparkSession) as retain:
        candidates = docs.select(
            "doc_id", F.lit(0).cast("long").alias("offset"), "text"
        )
        for length in doubling_lengths(initial_length, window):
            candidates = materialize(
                filter_candidate_stretches(candidates, Words, length, window)
            )
            if candidates.isEmpty():
                break
        matches = retain(_compare_windows(candidates, window))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return map_batches(
        shuffle_hash_join(docs, matches, "left"),
        _without_repeats,
        schema,
        window=window,
    )


def doubling_lengths(initial_length: int, window: int) -> list[int]:
    """Return the n-gram lengths used to prune candidates before full windows are compared."""
    lengths = [min(initial_length, window)]
    while 2 * lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    return lengths


def _compare_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate window ranges (``starts``, ``stops``) and first occurrences (``firsts``).

    All other candidates are duplicates. Only the first occurrence of each window is joined back, so the copies of a
    passage are never collected in a single task.
    """
    by_doc = candidates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "text"))).alias("parts")
    )
    first_occurrences = (
        map_batches(
            by_doc,
            _fingerprints,
            "high long, low long, doc_id long, first long",
            window=window,
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("first", "doc_id").alias("first")
        )
    )
    candidate_ranges = candidates.selectExpr(
        "doc_id", "offset AS start", f"offset + size - {window - 1} AS stop"
    )
    positions = union_by_name(
        [candidate_ranges, first_occurrences.select("doc_id", "first")]
    ).repartition("doc_id")
    return positions.groupBy("doc_id").agg(
        *(F.collect_list(name).alias(f"{name}s") for name in ("start", "stop", "first"))
    )


def _fingerprints(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Emit the fingerprint and ``first`` position of each distinct candidate window in a document."""
    stretches = batch["parts"].flatten()
    words = Words(stretches.field("text"))
    starts = window_starts(words.offsets, window)
    stretch_idx = offsets_to_text_indices(words.offsets)[starts]
    doc_idx = batch["parts"].value_parent_indices().to_numpy()[stretch_idx]
    high, low = (RollingHash(words.hashes(seed)).at(starts, window) for seed in (0, 1))
    _, is_duplicate = find_duplicate_hashes(high, doc_idx)
    windows = {
        "high": high.view(np.int64),
        "low": low.view(np.int64),
        "doc_id": batch["doc_id"].take(doc_idx),
        "first": starts
        + (stretches.field("offset").to_numpy() - words.offsets[:-1])[stretch_idx],
    }
    yield pa.record_batch(windows).filter(~is_duplicate)


def _without_repeats(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    words = Words(batch["text"])

    def to_batch_positions(column_name: str) -> np.ndarray:
        values, offsets = list_values(batch[column_name])
        return values + words.offsets[offsets_to_text_indices(offsets)]

    is_duplicate = span_coverage_mask(
        len(words.starts), to_batch_positions("starts"), to_batch_positions("stops")
    )
    is_duplicate[to_batch_positions("firsts")] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    remove_mask = span_coverage_mask(
        len(words.starts), duplicate_starts, duplicate_starts + window
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": sum_per_text(remove_mask, words.offsets),
            "kept_text": _join_kept_words(words, ~remove_mask).view(pa.string()),
        }
    )


def _join_kept_words(words: Words, keep_mask: np.ndarray) -> pa.Array:
    """Join each text's kept words with spaces, reusing the whitespace byte after every word but the last."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    offsets = prefix_sums(keep_mask)[words.offsets]
    needs_separator = np.ones(len(starts), bool)
    needs_separator[offsets[offsets > 0] - 1] = False
    data = words.bytes.data.copy()
    data[ends[needs_separator]] = ord(" ")
    ends = ends + needs_separator
    return text_column(
        data[span_coverage_mask(len(data), starts, ends)],
        prefix_sums(ends - starts)[offsets],
    )
