"""Remove all occurrences of repeated byte strings using a distributed, sparse suffix array.

Equal windows have the same minimizer, or *lead*, at the same relative offset (see :mod:`subtally.llm.stretches`), so
only the suffixes that start at minimizers need sorting. Each suffix is truncated at the end of its bundle and stored
with the preceding bytes of that bundle.

1. Sampled splitters range-partition the suffixes into a bounded number of partitions. Each task then samples its
   partition to split it into evenly sized buckets. Ties are broken by position, so even equal suffixes can be split.
2. Each bucket is sorted with multikey quicksort, and the longest common prefixes (LCP) of adjacent suffixes identify
   its repeated windows.
3. Only suffixes with a bucket's first or last minimizer can match across a boundary. These are deduplicated and
   compared in further passes until they fit in one bucket. If too many remain, as with a very frequent passage,
   longer minimizers are used to distinguish them.

Hashes are only used to prune windows that cannot repeat; every match is verified on the actual bytes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import (
    shuffle_hash_join,
    map_batches,
    deduplicate_by_key,
    materialize,
    working_tables,
)
from subtally.llm.stretches import (
    STRETCH_SCHEMA,
    Bundles,
    find_bundles,
    filter_candidate_stretches,
)
from subtally.llm.suffix_sort import sort_strings
from subtally.llm.tokens import Bytes, prefix_sums
from subtally.operators.skew import get_shuffle_parallelism

# A row with a null suffix is a span that is already known to repeat.
_SUFFIX_SCHEMA = "doc_id long, offset long, size long, before binary, suffix binary"
_ORDER = ["suffix", "before", "doc_id", "offset"]
_PIECE_BYTES = 1 << 20
_SAMPLES_PER_BUCKET = 64
# Smaller range partitions would forward too many of their suffixes to the next pass as boundary rows.
_LEAST_IN_RANGE = 64


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    bucket_suffixes: int = 50_000,
    max_ranges: int = 2_000,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes that also starts elsewhere in the corpus.

    Substrings are matched against the original input, and all occurrences are removed, including overlapping ones.
    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as (start, end), and the ``kept`` bytes, which may
    not be valid UTF-8.

    Up to ``max_ranges`` tasks each sort about ``bucket_suffixes`` suffixes at a time; neither affects the result. To
    compute range boundaries, Spark collects about 300 suffixes per range on the driver, regardless of corpus size.

    No bytes are removed from null, empty or short texts. Rows with a null id are dropped, the rest are deduplicated
    by id, and other columns are ignored.
    """
    if min(window, max_ranges) < 1 or bucket_suffixes < 8:
        raise ValueError(
            "The window and the number of ranges must be positive, and a bucket hold eight suffixes."
        )
    docs = deduplicate_by_key(docs).select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    lead = math.ceil(window / 3)
    with working_tables(docs.sparkSession) as retain:
        candidates = materialize(
            filter_candidate_stretches(
                _chunk_documents(docs, window), Bytes, lead, window
            )
        )
        spans = _find_repeated_spans(
            candidates, lead, window, bucket_suffixes, max_ranges
        )
        spans_by_doc = retain(
            spans.groupBy("doc_id").agg(
                F.collect_list(F.array("offset", "size")).alias("found")
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        shuffle_hash_join(docs, spans_by_doc, "left"), _without_spans, schema
    )


def _chunk_documents(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window falls in exactly one chunk."""
    eligible = docs.filter(F.length("text") >= window)
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length("text") - window, F.lit(0)), F.lit(_PIECE_BYTES)
    )
    chunks = F.transform(
        offsets,
        lambda offset: F.substring("text", offset + 1, _PIECE_BYTES + window - 1),
    )
    exploded = eligible.select("doc_id", F.posexplode(chunks).alias("piece", "text"))
    return exploded.select(
        "doc_id", (F.col("piece").cast("long") * _PIECE_BYTES).alias("offset"), "text"
    )


def _find_repeated_spans(
    stretches: DataFrame, lead: int, window: int, bucket_suffixes: int, max_ranges: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows in ``stretches``."""
    span_dfs, previous_count = [], math.inf
    while True:
        with working_tables(stretches.sparkSession) as retain:
            suffixes = materialize(
                map_batches(
                    stretches, _lead_suffixes, _SUFFIX_SCHEMA, lead=lead, window=window
                )
            )
            suffix_count = suffixes.count()
            if (
                suffix_count > max(bucket_suffixes, previous_count / 2)
                and lead < window
            ):
                lead, previous_count = window - (window - lead) // 4, math.inf
                continue
            # Once the boundary rows from earlier passes fit in one bucket, compare them all in a final pass.
            if is_final_pass := bool(span_dfs) and suffix_count <= bucket_suffixes:
                bucketed = suffixes.repartition(1).withColumn("bucket", F.lit(0))
            else:
                bucketed = in_buckets(
                    suffixes, suffix_count, bucket_suffixes, max_ranges
                )
            pass_result = retain(_search_buckets(bucketed, lead, window))
        span_dfs.append(pass_result.filter(F.col("text").isNull()))
        if is_final_pass:
            return reduce(DataFrame.unionByName, span_dfs)
        stretches = pass_result.filter(F.col("text").isNotNull())
        previous_count = suffix_count


def in_buckets(
    suffixes: DataFrame, suffix_count: int, bucket_suffixes: int, max_ranges: int
) -> DataFrame:
    """Range-partition the suffixes, assign each a ``bucket``, and sort each partition by bucket.

    Each task reads its sample first and relies on Spark's external sort to group rows by bucket id, so it never
    holds its whole partition in memory.
    """
    parallelism = min(
        get_shuffle_parallelism(suffixes.sparkSession), suffix_count // _LEAST_IN_RANGE
    )
    num_ranges = min(
        max(math.ceil(suffix_count / bucket_suffixes), parallelism, 2), max_ranges
    )
    stride = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, buffered, sample = iter(batches), [], []
        for batch in batches:
            buffered.append(batch)
            sample += _sort_keys(batch.filter(batch["sampled"]))
            if batch["sampled"].false_count:
                break
        sample.sort()
        num_buckets = round(len(sample) * stride / bucket_suffixes)
        splitters = [
            sample[len(sample) * bucket // num_buckets]
            for bucket in range(1, num_buckets)
        ]
        for batch in chain(buffered, batches):
            bucket_ids = [bisect_right(splitters, key) for key in _sort_keys(batch)]
            yield batch.drop_columns("sampled").append_column(
                "bucket", pa.array(bucket_ids, pa.int32())
            )

    return (
        suffixes.repartitionByRange(num_ranges, *_ORDER)
        .withColumn("sampled", F.xxhash64("doc_id", "offset") % stride == 0)
        .sortWithinPartitions(F.desc("sampled"))
        .mapInArrow(assign_buckets, f"{_SUFFIX_SCHEMA}, bucket int")
        .sortWithinPartitions("bucket")
    )


def _sort_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return sort key tuples that match Spark's row ordering."""
    suffix, before, *position_columns = batch.select(_ORDER).columns
    columns = suffix.fill_null(b""), before.fill_null(b""), *position_columns
    return zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in columns))


def _search_buckets(bucketed: DataFrame, lead: int, window: int) -> DataFrame:
    """Return the repeated spans within each bucket (null ``text``) and the stretches that may match across buckets."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = chain.from_iterable(map(_split_at_bucket_boundaries, batches))
        for _, bucket_slices in groupby(
            slices, key=lambda rows: rows["bucket"][0].as_py()
        ):
            yield from _search_bucket(
                pa.concat_batches(list(bucket_slices)), lead, window
            )

    return bucketed.mapInArrow(search_partition, STRETCH_SCHEMA)


def _split_at_bucket_boundaries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.diff(batch["bucket"].to_numpy(), prepend=-1))
    return (
        batch[start:end] for start, end in pairwise([*starts.tolist(), batch.num_rows])
    )


def _lead_suffixes(
    batch: pa.RecordBatch, lead: int, window: int
) -> Iterator[pa.RecordBatch]:
    text = Bytes(batch["text"])
    bundles = find_bundles(text, lead, window)
    ends = bundles.stop + window - 1

    def build_batch(
        mask: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        before: pa.Array,
        suffix: pa.Array,
    ):
        text_idx = bundles.owner[mask]
        offset = batch["offset"].to_numpy()[text_idx] + starts - text.offsets[text_idx]
        span_columns = {
            "doc_id": batch["doc_id"].take(text_idx),
            "offset": offset,
            "size": stops - starts,
        }
        return pa.record_batch({**span_columns, "before": before, "suffix": suffix})

    periods = _find_repeat_periods(text, bundles, ends)
    aperiodic = periods == 0
    starts = bundles.first[aperiodic]
    lead_starts = bundles.lead_start[aperiodic]
    yield build_batch(
        aperiodic,
        starts,
        ends[aperiodic],
        text.passages(starts, lead_starts),
        text.passages(lead_starts, ends[aperiodic]),
    )

    is_run_start = ~aperiodic & (np.diff(periods, prepend=0) != 0)
    is_run_end = ~aperiodic & (np.diff(periods, append=0) != 0)
    nulls = pa.nulls(np.count_nonzero(is_run_start), pa.binary())
    yield build_batch(
        is_run_start,
        (bundles.first - periods)[is_run_start],
        ends[is_run_end],
        nulls,
        nulls,
    )


def _find_repeat_periods(text: Bytes, bundles: Bundles, ends: np.ndarray) -> np.ndarray:
    """Return each bundle's period if it equals the bytes one period earlier, or 0 otherwise.

    In periodic text such as ``ababab...``, nearly every window forms its own bundle. These are known duplicates, and
    the first period represents them in all other comparisons, so they do not need sorting.
    """
    same_minimizer = (np.diff(bundles.lead_hash, prepend=0) == 0) & (
        np.diff(bundles.owner, prepend=-1) == 0
    )
    periods = np.diff(bundles.lead_start, prepend=0) * same_minimizer
    periods[bundles.first - periods < text.offsets[bundles.owner]] = 0
    for period in np.unique(periods[periods > 0]):
        indices = np.flatnonzero(periods == period)
        low = bundles.first[indices[0]]
        high = ends[indices[-1]]
        mismatch_counts = prefix_sums(
            text.data[low:high] != text.data[low - period : high - period], np.int32
        )
        periods[indices] *= (
            mismatch_counts[ends[indices] - low]
            == mismatch_counts[bundles.first[indices] - low]
        )
    return periods


def _search_bucket(
    rows: pa.RecordBatch, lead: int, window: int
) -> Iterator[pa.RecordBatch]:
    known_spans = rows.filter(rows["suffix"].is_null())
    yield _build_span_batch(
        known_spans["doc_id"], known_spans["offset"], known_spans["size"]
    )
    rows = rows.drop_null()
    if not rows.num_rows:
        return

    order, lcp = sort_strings(rows["suffix"])
    rows = rows.take(order)
    start, end, is_first = _find_match_extents(rows, lcp, window)
    matched = start < end
    yield _build_span_batch(
        rows["doc_id"].filter(matched),
        (rows["offset"].to_numpy() + start)[matched],
        (end - start)[matched],
    )

    minimizer_ids = np.cumsum(lcp < lead)
    boundary_rows = rows.filter(
        ((minimizer_ids == minimizer_ids[0]) | (minimizer_ids == minimizer_ids[-1]))
        & is_first
    )
    bundle_text = pc.binary_join_element_wise(
        boundary_rows["before"], boundary_rows["suffix"], b""
    )
    yield boundary_rows.select(["doc_id", "offset", "size"]).append_column(
        "text", bundle_text
    )


def _build_span_batch(
    doc_ids: pa.Array, offsets: pa.Array | np.ndarray, sizes: pa.Array | np.ndarray
) -> pa.RecordBatch:
    null_text = pa.nulls(len(doc_ids), pa.binary())
    return pa.record_batch(
        {"doc_id": doc_ids, "offset": offsets, "size": sizes, "text": null_text}
    )


def _find_match_extents(
    rows: pa.RecordBatch, lcp: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the start and end of each sorted bundle's repeated span, and whether it is first among identical bundles.

    Two windows that start ``lookback`` bytes before their minimizers are equal if they fall in the same LCP interval
    both in suffix order and when sorted by the reversed bytes before the minimizer.
    """
    row_count = rows.num_rows
    lead_starts = pc.binary_length(rows["before"]).to_numpy()
    sizes = rows["size"].to_numpy()
    reverse_order, reverse_lcp = sort_strings(pc.binary_reverse(rows["before"]))
    reverse_rank = np.argsort(reverse_order)
    max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    max_reverse_lcp = np.maximum(reverse_lcp, np.append(reverse_lcp[1:], 0))[
        reverse_rank
    ]

    def build_group_keys(
        is_new_suffix: np.ndarray, is_new_before: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        return (
            np.cumsum(is_new_suffix)[indices] * (row_count + 1)
            + np.cumsum(is_new_before)[reverse_rank[indices]]
        )

    bundle_keys = build_group_keys(
        lcp < sizes - lead_starts,
        reverse_lcp < lead_starts[reverse_order],
        np.arange(row_count),
    )
    _, first_idx, group_ids, counts = np.unique(
        bundle_keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_first = first_idx[group_ids] == np.arange(row_count)
    has_duplicate = counts[group_ids] > 1
    start = np.where(has_duplicate, 0, sizes)
    end = np.where(has_duplicate, sizes, 0)
    for lookback in range(max_reverse_lcp.max() + 1):
        indices = np.flatnonzero(
            is_first & (max_reverse_lcp >= lookback) & (max_lcp >= window - lookback)
        )
        window_keys = build_group_keys(
            lcp < window - lookback, reverse_lcp < lookback, indices
        )
        _, group_ids, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        indices = indices[counts[group_ids] > 1]
        start[indices] = np.minimum(start[indices], lead_starts[indices] - lookback)
        end[indices] = np.maximum(
            end[indices], lead_starts[indices] - lookback + window
        )
    return start, end, is_first


def _without_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    spans, kept_bytes = [], []
    for text, doc_spans in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
        bounds = []
        for offset, size in sorted(doc_spans or ()):
            if bounds and offset <= bounds[-1]:
                bounds[-1] = max(bounds[-1], offset + size)
            else:
                bounds += [offset, offset + size]
        spans.append(list(zip(bounds[::2], bounds[1::2])))
        kept_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            )
        )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
            "kept": pa.array(kept_bytes, pa.binary()),
        }
    )
