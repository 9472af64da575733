"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates and writes it. The concatenated buckets form a uniform permutation (Rao 1961, Sandelius 1962),
which is split into contiguous shards balanced by row count, so each bucket writes to only a few files.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
)

from subtally.functions.text import column_named
from subtally.llm.frames import (
    has_duplicate_keys,
    releasing_shuffles,
    add_running_total,
    use_small_batches,
)
from subtally.operators.ordered import with_row_number
from subtally.workspace import literal_path, scratch_scope

RECORD_OVERHEAD = 16

_VALUE_BYTES = 8


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 length of ``text`` plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size across all columns. Nested values are measured by their string form."""
    size = F.lit(_VALUE_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DatetimeType)):
            column = column_named(field.name)
            serialized = (
                column
                if isinstance(field.dataType, (StringType, BinaryType))
                else column.cast("string")
            )
            size += F.coalesce(F.octet_length(serialized), F.lit(0))
    return size


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Write the rows in random order to the new directory ``path``, and return a DataFrame that reads them back.

    Adds a ``shard`` partition column and ``slot``, the zero-based position within the shard. Input columns with
    these names are replaced and all others are kept. Shard row counts differ by at most one. The order depends
    on the rows, the seed and ``bucket_bytes``, not on the cluster or the input partitioning.

    Every row is written and nulls are preserved. Rows with duplicate or null ids are bucketed independently.
    Bucket sizing accounts for all columns, so wide rows produce more buckets rather than larger ones. A single row
    must fit in task memory. Empty input produces an empty directory.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "There must be at least one shard, and a bucket must hold something."
        )
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    row_count, total_bytes = docs.agg(
        F.count("*"), F.sum(estimate_row_bytes(docs))
    ).first()
    use_small_batches(spark)
    with scratch_scope(), releasing_shuffles(spark):
        permuted = _permute_rows(
            _assign_random_buckets(
                docs, math.ceil((total_bytes or 1) / bucket_bytes), seed
            ),
            seed,
        )
        # Shard s starts at position ceil(s * row_count / shards).
        sharded = permuted.withColumn(
            "shard", F.expr(f"place * {shards} div {max(row_count, 1)}")
        ).select(
            "row.*",
            F.expr(f"place - (shard * {row_count} + {shards - 1}) div {shards}").alias(
                "slot"
            ),
            F.col("shard").cast("int"),
        )
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(literal_path(path))


def _assign_random_buckets(docs: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Give each ``row`` a unique (``id``, ``copy``) key and hash that key to a ``bucket``."""
    rows = docs.select(
        F.coalesce("doc_id", F.lit(0)).alias("id"), F.struct("*").alias("row")
    )
    if has_duplicate_keys(rows, "id"):
        hashed_rows = rows.withColumn(
            "content", F.xxhash64(F.col("row").cast("string"))
        )
        rows = with_row_number(hashed_rows, ["id"], ["content"], "copy").drop("content")
    else:
        rows = rows.withColumn("copy", F.lit(1).cast("long"))
    return rows.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "id", "copy"), F.lit(num_buckets))
    )


def _permute_rows(bucketed: DataFrame, seed: int) -> DataFrame:
    """Shuffle each bucket and return every ``row`` with its position in the global permutation (``place``)."""

    def shuffle_bucket(key, rows, offset):
        # Row arrival order is nondeterministic. Sort first so that a retried task produces the same permutation.
        order = pc.sort_indices(
            rows, [("id", "ascending"), ("copy", "ascending")]
        ).to_pylist()
        fisher_yates(order, np.random.default_rng([seed % 2**64, key[0].as_py()]))
        return pa.table(
            {
                "row": rows["row"].take(order),
                "place": offset["start"][0].as_py() + np.arange(len(order)),
            }
        )

    bucket_sizes = bucketed.groupBy("bucket").count()
    bucket_offsets = add_running_total(bucket_sizes, [], ["bucket"], "count", "start")
    schema = bucketed.select("row", F.lit(None).cast("long").alias("place")).schema
    return (
        bucketed.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )


def fisher_yates(items: list, rng: np.random.Generator) -> None:
    """Shuffle ``items`` in place, swapping each item in turn with a random item at the same or a later index."""
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
