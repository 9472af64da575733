"""Exact text deduplication using a tree merge of sorted digest runs.

Document digests are distributed evenly across ``fan_in ** levels`` buckets (the ``cell`` column) and sorted within
each bucket. At every level, buckets whose ids differ in one base-``fan_in`` digit exchange runs: each receives the
digests that match its own value of that digit and merges the incoming runs. For a single digest range this forms a
binomial reduction tree; all ranges are reduced in parallel, so the buckets stay balanced. Every merge emits one entry
per text, with the preferred id and the count so far, so even a very frequent text takes at most one entry per run.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.llm.frames import deduplicate_by_key, materialize
from subtally.operators.skew import salted_join

# Entries are merged only if the SHA-256 digest, the length and an independent checksum all match.
_DEDUP_KEYS = ["digest", "length", "checksum"]
# Packed layout: the deduplication keys, the minimum document rank so far, and the document count.
_ENTRY_FORMAT = ">32sqqqq"

Entry = tuple[bytes, int, int, int, int]


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 4,
    run_entries: int = 200_000,
) -> DataFrame:
    """Assign each document a ``keep_id``: the smallest or largest id among documents with identical text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest``. A bucket holds up to
    roughly ``run_entries`` digests and merges ``fan_in`` runs; neither affects the result. No text is shuffled.

    Null text is treated as an empty string. Rows with a null id are dropped, duplicate ids count once, and other
    columns are ignored.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            "Keep the smallest or the largest id, and merge at least two runs at a time."
        )
    # Bitwise NOT reverses the order of all longs and is its own inverse.
    rank_fn = F.bitwise_not if keep == "largest" else F.col
    text = F.coalesce("text", F.lit(""))
    digests = materialize(
        deduplicate_by_key(docs).select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("length"),
            F.xxhash64(text).alias("checksum"),
        )
    )
    min_buckets = max(
        digests.count() / run_entries, docs.sparkSession.sparkContext.defaultParallelism
    )
    levels = 1
    while fan_in**levels < min_buckets:
        levels += 1
    duplicate_groups = _tree_merge_entries(
        digests.select(*_DEDUP_KEYS, rank_fn("doc_id").alias("rank")), fan_in, levels
    )

    keep_id = F.coalesce(rank_fn("rank"), "doc_id")
    return salted_join(
        digests, materialize(duplicate_groups), _DEDUP_KEYS, "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def _tree_merge_entries(entries: DataFrame, fan_in: int, levels: int) -> DataFrame:
    """Return the deduplication keys, minimum rank and number of ``copies`` for each duplicated text."""

    def sort_leaf(key, table):
        run = sorted(
            zip(
                *(table[name].to_pylist() for name in [*_DEDUP_KEYS, "rank"]),
                [1] * table.num_rows,
            )
        )
        return _partition_run(_aggregate_sorted_entries(run), key[0].as_py(), 0, fan_in)

    def make_merge_fn(level: int):
        return lambda key, runs: _partition_run(
            _merge_sorted_runs(runs), key[0].as_py(), level, fan_in
        )

    def merge_root(runs):
        duplicate_groups = [
            entry for entry in _merge_sorted_runs(runs) if entry[-1] > 1
        ]
        field_types = {"digest": pa.binary()} | dict.fromkeys(
            ["length", "checksum", "rank", "copies"], pa.int64()
        )
        return pa.Table.from_struct_array(
            pa.array(duplicate_groups, pa.struct(field_types))
        )

    leaves = entries.withColumn(
        "cell", F.pmod(F.xxhash64("rank"), F.lit(fan_in**levels))
    )
    runs = leaves.groupBy("cell").applyInArrow(sort_leaf, "cell long, run binary")
    for level in range(1, levels):
        runs = runs.groupBy("cell").applyInArrow(make_merge_fn(level), runs.schema)
    schema = "digest binary, length long, checksum long, rank long, copies long"
    return runs.groupBy("cell").applyInArrow(merge_root, schema)


def _merge_sorted_runs(runs: pa.Table) -> Iterator[Entry]:
    return _aggregate_sorted_entries(
        heapq.merge(
            *(struct.iter_unpack(_ENTRY_FORMAT, run) for run in runs["run"].to_pylist())
        )
    )


def _aggregate_sorted_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Sum counts per deduplication key. The input must be sorted, so each key's first entry has the minimum rank."""
    for _, group in groupby(entries, key=lambda entry: entry[:3]):
        first_entry = next(group)
        yield *first_entry[:4], first_entry[4] + sum(entry[4] for entry in group)


def _partition_run(
    entries: Iterable[Entry], bucket_id: int, level: int, fan_in: int
) -> pa.Table:
    """Partition a sorted run across the buckets whose ids differ from ``bucket_id`` only in digit ``level``."""
    stride = fan_in**level
    runs = [bytearray() for _ in range(fan_in)]
    for entry in entries:
        runs[int.from_bytes(entry[0][:8]) // stride % fan_in] += struct.pack(
            _ENTRY_FORMAT, *entry
        )
    base_bucket_id = bucket_id - bucket_id // stride % fan_in * stride
    return pa.table(
        {
            "cell": [base_bucket_id + digit * stride for digit in range(fan_in)],
            "run": list(map(bytes, runs)),
        }
    )
