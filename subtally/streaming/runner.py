"""Helpers for starting streaming queries, and processing steps shared by all streaming jobs.

Late data is always accepted, so there are no watermarks and state never expires. State is therefore stored on
disk in RocksDB rather than on the heap. Checkpoints are stored next to the tables in the job's output directory;
restarting a job with the same directory resumes it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from subtally.operators.merge import accumulate_totals
from subtally.sinks.tables import Table
from subtally.workspace import literal_path, scratch_scope

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and state partitioning settings for a streaming query.

    If ``every`` is set, e.g. to ``"5 minutes"``, the query triggers at that interval until stopped; otherwise it
    processes the available data and terminates. ``state_partitions`` defaults to the session's shuffle partition
    count and cannot change after the first run.
    """

    every: str | None = None
    state_partitions: int | None = None


CATCH_UP = Schedule()


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by streaming queries. ``read()`` returns its rows at any time after the first batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> LiveTable:
        """Block until all queries terminate. If one fails, the others are stopped too."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. An incomplete micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query. State store settings already set on the session take precedence over the defaults."""
    settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if schedule.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    with _override_session_conf(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they are safe to restore afterwards."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def pin_settings(spark: SparkSession, output: str, **settings: object) -> None:
    """Persist the settings that a job's state depends on at its first run, and raise if they differ on restart."""
    settings_table = Table(spark, f"{output}/settings")
    requested = json.dumps(settings, sort_keys=True)
    if not settings_table.exists():
        settings_table.replace(
            spark.sql("SELECT :wanted AS settings", {"wanted": requested})
        )
    elif (pinned := settings_table.read().first().settings) != requested:
        raise ValueError(
            f"The job at {output} was started with {pinned} and cannot be resumed with {requested}."
        )


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    tables: Sequence[Table],
    output: str,
    schedule: Schedule,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch. For exactly-once semantics, it must write each of ``tables`` once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in tables:
            table.begin_batch(batch_id)
        with scratch_scope():
            batch_fn(batch_df)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, f"{output}/checkpoint", schedule)


def for_each_deduplicated_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    tables: Sequence[Table],
    output: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but process each distinct row once, in the micro-batch where it first appears.

    A single ``distinct`` would shuffle all duplicates of a row to one task. To avoid that skew, rows are first
    deduplicated per input partition, so at most one copy per partition reaches the global ``distinct``.
    """
    partition_deduped_df = stream.withColumn("_part", F.spark_partition_id()).distinct()
    return for_each_batch(
        partition_deduped_df.drop("_part").distinct(),
        batch_fn,
        tables,
        output,
        schedule,
    )


def upsert_aggregates(
    aggregated_df: DataFrame, table: Table, output: str, schedule: Schedule
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregation that changed in each micro-batch."""
    return for_each_batch(
        aggregated_df, table.upsert, [table], output, schedule, mode="update"
    )


def append_to_folder(stream: DataFrame, path: str, schedule: Schedule) -> LiveTable:
    """Append each row of the stream exactly once to the Parquet directory ``path``."""
    spark = stream.sparkSession
    query = start(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        f"{path}_checkpoint",
        schedule,
    )
    return LiveTable(
        [query], lambda: spark.read.schema(stream.schema).parquet(literal_path(path))
    )


def add_to_totals(
    table: Table, deltas_df: DataFrame, reset: DataFrame | None = None
) -> None:
    """Add a micro-batch's deltas, which may be negative, to the running totals. Keys in ``reset`` restart from 0."""
    if table.exists():
        totals_df = (
            table.read()
            if reset is None
            else table.read().join(reset, table.keys, "anti")
        )
        deltas_df = accumulate_totals(totals_df, deltas_df, table.keys)
    table.upsert(deltas_df)
