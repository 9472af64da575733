"""Test that shards are complete, balanced, reproducible and uniformly shuffled."""

import math
import struct
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import xxhash

from subtally.llm.sharding import fisher_yates, estimate_row_bytes, write_shards
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents, make_documents


def test_writes_each_row_once_to_balanced_shards(spark, tmp_path, either_path):
    docs, _ = make_edge_case_documents(spark, [f"text {i}" for i in range(200)])
    docs = docs.unionByName(
        make_documents(spark, [(5, "one row, many times")] * 100),
        allowMissingColumns=True,
    )
    written = write_shards(
        docs, str(tmp_path / "shards[1]"), shards=7, bucket_bytes=2000
    )
    assert_rows(written.drop("shard", "slot"), docs.drop("shard", "slot"))

    positions = written.select("shard", "slot").collect()
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, slot) for shard in range(7) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts.values()) <= 1
    for file in tmp_path.glob("*/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_depends_on_seed_not_input_order(spark, tmp_path):
    docs = make_documents(spark, [(doc_id, "text") for doc_id in range(2000)])

    def write_and_collect_ids(df, dir_name, seed):
        written = write_shards(
            df, str(tmp_path / dir_name), shards=4, seed=seed, bucket_bytes=4000
        )
        return [row.doc_id for row in written.orderBy("shard", "slot").collect()]

    first_order = write_and_collect_ids(docs, "first", 1)
    other_order = write_and_collect_ids(docs, "other", -1)
    assert first_order == write_and_collect_ids(docs.repartition(5), "again", 1)
    assert (
        np.abs(np.corrcoef([first_order, other_order, range(2000)]) - np.eye(3)).max()
        < 0.1
    )


def _shuffle_in_memory(doc_ids: range, num_buckets: int, seed: int) -> list[int]:
    buckets = [[] for _ in range(num_buckets)]
    for doc_id in doc_ids:
        hash_value = 42
        for value in (
            struct.pack("<i", seed),
            struct.pack("<q", doc_id),
            struct.pack("<q", 1),
        ):
            hash_value = xxhash.xxh64_intdigest(value, hash_value)
        buckets[(hash_value - (hash_value >> 63 << 64)) % num_buckets].append(doc_id)
    for bucket_id, bucket in enumerate(buckets):
        swap_indices = np.random.default_rng([seed, bucket_id]).integers(
            np.arange(len(bucket)), len(bucket)
        )
        for i, j in enumerate(swap_indices):
            bucket[i], bucket[j] = bucket[j], bucket[i]
    return sum(buckets, [])


def test_shards_match_in_memory_shuffle_with_buckets_sized_by_all_columns(
    spark, tmp_path
):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "'text' AS text", "repeat('x', 972) AS `raw.html`"
    )
    written = write_shards(
        docs, str(tmp_path / "shards"), shards=4, seed=5, bucket_bytes=16_000
    )
    order = _shuffle_in_memory(range(300), math.ceil(300 * 1000 / 16_000), seed=5)
    assert_rows(
        written.select("doc_id", "shard", "slot"),
        [(doc_id, *divmod(i, 75)) for i, doc_id in enumerate(order)],
    )


def test_row_size_estimate_includes_all_column_types(spark):
    df = spark.createDataFrame(
        [(1, "é", b"abc", [10, 20]), (None,) * 4],
        "a long, b string, c binary, d array<int>",
    )
    assert_rows(
        df.select(estimate_row_bytes(df)), [(32 + 2 + 3 + len("[10, 20]"),), (32,)]
    )


def test_fewer_rows_than_shards(spark, tmp_path):
    written = write_shards(
        make_documents(spark, [(1, None), (2, "b")]),
        str(tmp_path / "shards"),
        shards=40,
    ).collect()
    assert [row.slot for row in written] == [0, 0] and written[0].shard != written[
        1
    ].shard


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter()
    for _ in range(6000):
        fisher_yates(items := list("abc"), rng)
        permutation_counts["".join(items)] += 1
    assert len(permutation_counts) == 6 and all(
        900 < count < 1100 for count in permutation_counts.values()
    )
