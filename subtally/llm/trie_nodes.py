"""Assign node ids in a trie that is too large for one machine.

Words are range-partitioned and sorted, and each task assigns ids to its partition's trie in a single pass. Two
partitions can only share nodes on the path to the later partition's first word. Those nodes are remapped to their ids
in the earliest partition that contains them, so two prefixes have the same id if and only if they are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subtally.llm.frames import materialize

ROOT = 0
# A node id holds the partition id in the high bits and a partition-local counter in this many low bits.
_RANGE_BITS = 40
_ADDED_COLUMNS_SCHEMA = "range int, node long, path array<long>"


def add_trie_paths(words: DataFrame, key_col: Column) -> DataFrame:
    """Add each row's ``node`` id in the trie of all keys, and the ``path`` of node ids leading to it from the root.

    Keys must be unique and non-empty. Node ids increase with the keys in code-point order. A path may be truncated
    once no other key shares its prefix, so long unique suffixes add almost no cost.
    """
    keyed = words.withColumn("key", key_col)
    schema = StructType([*keyed.schema, *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)])
    local_paths = materialize(
        keyed.repartitionByRange("key")
        .sortWithinPartitions("key")
        .mapInArrow(_assign_preorder_ids, schema)
    )
    shared_nodes = words.sparkSession.createDataFrame(
        _resolve_shared_nodes(local_paths), "range int, inherited array<long>"
    )
    # The path to a partition's first word gets its ids first, so on that path a node's local counter equals its depth.
    on_first_path = f"step = shiftleft(bigint(range), {_RANGE_BITS}) + depth"
    path = F.expr(
        f"transform(path, (step, depth) -> if({on_first_path}, coalesce(get(inherited, depth), step), step))"
    )
    # Safe to broadcast: the lookup table has one row per partition.
    return local_paths.join(F.broadcast(shared_nodes), "range").select(
        *words.columns, "node", path.alias("path")
    )


def _assign_preorder_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign preorder node ids for sorted keys. The first and last keys of each batch keep their full paths."""
    partition_id = TaskContext.get().partitionId()
    path, previous_key, next_id = [ROOT], "", (partition_id << _RANGE_BITS) + 1
    for batch in filter(len, batches):
        keys = batch["key"].to_pylist()
        prefix_lengths = [
            len(commonprefix(pair)) for pair in zip([previous_key, *keys], keys)
        ]
        path_depths = map(
            max,
            [len(keys[0]), *prefix_lengths[1:]],
            [*prefix_lengths[1:], len(keys[-1])],
        )
        nodes, paths, previous_key = [], [], keys[-1]
        for key, prefix_length, path_depth in zip(keys, prefix_lengths, path_depths):
            path[prefix_length + 1 :] = range(
                next_id, next_id + len(key) - prefix_length
            )
            next_id = path[-1] + 1
            nodes.append(path[-1])
            paths.append(path[: path_depth + 1])
        with_partition_id = batch.append_column(
            "range", pa.repeat(pa.scalar(partition_id, pa.int32()), len(keys))
        )
        yield with_partition_id.append_column("node", pa.array(nodes)).append_column(
            "path", pa.array(paths)
        )


def _resolve_shared_nodes(local_paths: DataFrame) -> list[tuple[int, list[int]]]:
    """Return the global ids of the nodes each partition shares with earlier ones, using only its boundary keys."""
    key_and_path = F.struct("key", "path")
    boundaries = (
        local_paths.filter(F.size("path") > F.length("key"))
        .groupBy("range")
        .agg(F.min("key").alias("first"), F.max(key_and_path).alias("last"))
        .collect()
    )
    shared_nodes = []
    previous_key = ""
    previous_path = [ROOT]
    for partition_id, first_key, last_row in sorted(boundaries):
        nodes = previous_path[: len(commonprefix([previous_key, first_key])) + 1]
        shared_nodes.append((partition_id, nodes))
        resolved_prefix = nodes[: len(commonprefix([first_key, last_row.key])) + 1]
        previous_key = last_row.key
        previous_path = resolved_prefix + last_row.path[len(resolved_prefix) :]
    return shared_nodes
