"""Hot key detection and salted joins for skewed data.

Placeholder e-mails and devices, crawlers and nulls can each account for a large share of a table. Spark's AQE
skew join optimization does not apply when the other side comes directly from an aggregation, which is the usual
case here, so hot keys are detected up front and salted. The choice of hot keys affects only partitioning,
never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.subtally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the hot key threshold.
_SIGHTINGS = 20
# Salt buckets are hash-partitioned, so load balances only if each is much smaller than a task's share of rows.
_PIECES_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, as a mapping from key hash to number of salt buckets."""

    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, keys: Sequence[str]) -> Column:
        """Return whether the row's key is hot."""
        return F.xxhash64(*keys).isin(*self.pieces)

    def piece_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if it is not hot."""
        lookup = F.expr(
            "map("
            + ", ".join(
                f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
            )
            + ")"
        )
        return F.when(self.contains(keys), lookup[F.xxhash64(*keys)]).otherwise(1)


NO_HOT_KEYS = HotKeys({})


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str], exact: bool = False) -> HotKeys:
    """Detect hot keys from a small sample of the key columns.

    A key is hot if its row count exceeds both ``spark.subtally.hotKeyRows`` and half the average rows per
    task, so at most two hashes per task are collected regardless of table size. If ``exact`` is set, all
    rows are counted and only the per-task threshold applies.
    """
    return find_hot_keys_per_grouping(rows, keys, exact=exact)[0]


def find_hot_keys_per_grouping(
    rows: DataFrame, *groupings: Sequence[str], exact: bool = False
) -> list[HotKeys]:
    """Detect hot keys for several sets of key columns in a single scan; see :func:`find_hot_keys`."""
    spark = rows.sparkSession
    min_rows = (
        1
        if exact
        else int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    )
    num_tasks = get_shuffle_parallelism(spark)
    hashes = F.array(*(F.xxhash64(*keys) for keys in groupings))
    top_counts = (
        rows.select(*dict.fromkeys(key for keys in groupings for key in keys))
        .sample(min(1.0, _SIGHTINGS / min_rows), seed=0)
        .select(F.posexplode(hashes).alias("grouping", "key"))
        .groupingSets([["grouping", "key"], ["grouping"]], "grouping", "key")
        .count()
        .filter(F.col("count") >= min(_SIGHTINGS, min_rows))
        .orderBy(F.desc("count"))
        .limit(len(groupings) * (2 * num_tasks + 1))
        .collect()
    )
    bucket_counts = [{} for _ in groupings]
    for grouping, key, count in top_counts:
        # The first row is a grouping total, which equals the sample size.
        if (
            key is not None
            and (load := num_tasks * count / top_counts[0]["count"]) > 0.5
        ):
            bucket_counts[grouping][key] = math.ceil(load * _PIECES_PER_TASK)
    return list(map(HotKeys, bucket_counts))


def split_hot_rows(
    rows: DataFrame,
    keys: Sequence[str],
    distinct: bool = False,
    hot: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-hot rows and the hot rows (``None`` if no key is hot); ``hot`` is detected unless given.

    If ``distinct`` is set, exact duplicates are dropped. Duplicates share a key, so non-hot rows are repartitioned
    by key for deduplication, and downstream per-key operations need no further shuffle.
    """
    if hot is None:
        hot = find_hot_keys(rows, keys)
    hot_df = None
    if hot:
        rows, hot_df = rows.filter(~hot.contains(keys)), rows.filter(hot.contains(keys))
        hot_df = hot_df.distinct() if distinct else hot_df
    return rows.repartition(*keys).distinct() if distinct else rows, hot_df


def distinct_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Compute ``transform(rows.distinct())``; ``transform`` must handle each key independently, like a group-by.

    Non-hot keys use sort-based deduplication, with each key in a single task. This needs no hash table and lets
    ``transform`` reuse the partitioning and sort order. Rows with hot keys are distributed across all tasks.
    """
    regular_df, hot_df = split_hot_rows(rows, keys)
    row_number = F.row_number().over(
        Window.partitionBy(*keys, *rows.drop(*keys).columns).orderBy(*keys)
    )
    result = transform(
        regular_df.repartition(*keys)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
    )
    return (
        result if hot_df is None else result.unionByName(transform(hot_df.distinct()))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting hot keys to distribute their rows across tasks.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``hot_left`` is detected from ``left`` unless
    given; pass it when an upstream table is cheaper to sample. ``hot_right`` is for a right side with many
    rows per key, and must have been detected from ``right`` itself.
    """
    if how not in (
        ("inner", "left") if hot_right else ("inner", "left", "semi", "anti")
    ):
        raise ValueError(f"Cannot salt this {how} join.")
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    if hot_left is None:
        hot_left = find_hot_keys(left, keys)

    salt_cols = []
    if hot_left:
        left, right = _scatter_and_copy(
            left, right, hot_left.piece_count(keys), "_left_salt"
        )
        salt_cols.append("_left_salt")
    if hot_right:
        right, left = _scatter_and_copy(
            right, left, hot_right.piece_count(keys), "_right_salt"
        )
        right = right.withColumn("_matched", F.lit(True))
        salt_cols.append("_right_salt")
    joined_df = left.join(right, [*keys, *salt_cols], how)
    if hot_right and how == "left":
        # Replicas in empty salt buckets are not true unmatched rows. Null keys never match, so keep one replica.
        has_null_key = F.exists(F.array(*map(F.isnull, keys)), lambda is_null: is_null)
        is_unmatched = (F.col("_right_salt") == 0) & (
            has_null_key | ~hot_right.contains(keys)
        )
        joined_df = joined_df.filter(F.col("_matched").isNotNull() | is_unmatched)
    return joined_df.drop("_matched", *salt_cols)


def _scatter_and_copy(
    crowded: DataFrame, other: DataFrame, pieces: Column, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side and replicate each row of the other side across all salt buckets of its key.

    The salt is derived from the row's content and input partition. This spreads exact duplicates and, unlike a
    random salt, is deterministic when a lost task is recomputed.
    """
    salted_df = crowded.withColumn(
        salt, (F.pmod(F.hash("*"), pieces) + F.spark_partition_id()) % pieces
    )
    return salted_df, other.withColumn(
        salt, F.explode(F.sequence(F.lit(0), pieces - 1))
    )
