"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subtally.workspace import literal_path, create_scratch_folder, scratch_scope

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1m"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 1 MB, unless the session already sets a limit.

    Arrays derived from a batch of texts use many times the memory of the batch itself.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[..., Iterable[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs,
) -> DataFrame:
    """Flat-map ``batch_fn(batch, **kwargs)`` over the non-empty Arrow batches of ``df``."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from batch_fn(batch, **kwargs)

    apply.__name__ = batch_fn.__name__
    use_small_batches(df.sparkSession)
    return df.mapInArrow(apply, schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared storage, and clean up its shuffle files."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's intermediate tables on exit. Yields a function that materializes one result to retain."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        yield lambda df: materialize(df, folder)


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether the ``key`` column contains duplicates; no other column is read."""
    return not df.groupBy(key).count().filter("count > 1").isEmpty()


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", values: Sequence[str] = ("text",)
) -> DataFrame:
    """Select ``key`` and ``values``, drop null keys, and keep the row with the greatest values for each key."""
    df = df.select(F.col(key).cast("long"), *values).filter(F.col(key).isNotNull())
    if not has_duplicate_keys(df, key):
        return df
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*values)).alias("_values"))
        .select(key, "_values.*")
    )


def shuffle_hash_join(
    docs: DataFrame,
    annotations_df: DataFrame,
    how: str,
    join_keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join the narrow ``annotations_df`` to wide document rows using a shuffle hash join.

    Annotations grow with the corpus, so they are never broadcast. Hashing them per partition avoids sorting the texts.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), list(join_keys), how)


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running total of ``value_col`` per group, excluding the current row; ``order_by`` must have no ties.

    Rows are range-partitioned evenly, so large groups are summed across many tasks and only the per-partition totals
    are combined in a single task. The keys must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys,
            "_range",
            F.coalesce(F.sum("_total").over(preceding_partitions), F.lit(0)).alias(
                "_carried"
            ),
        )
    )
    running_total = F.col("_carried") + F.coalesce(
        F.sum(value_col).over(preceding_rows), F.lit(0)
    )
    return partitioned.join(partition_offsets, [*keys, "_range"]).select(
        *df.columns, running_total.alias(output_col)
    )
