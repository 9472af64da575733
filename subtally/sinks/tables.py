"""Parquet tables with atomic overwrite, append and upsert operations."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from subtally.operators import merge
from subtally.periods import Period
from subtally.sinks.versions import VersionKind, Version, VersionStore
from subtally.workspace import Folder, literal_path, write_parquet

# Maximum number of incremental writes (appends or upserts) merged at read time.
MOST_SEPARATE_WRITES = 8
# Compaction rewrites the full table only once incremental writes reach this fraction of the base version's size.
REWRITE_SHARE = 0.25
# Rows per row group in partitioned, bucketed or sorted tables. A row group is the unit of data skipping.
ROW_GROUP_ROWS = 50_000
BUCKETS = 1 << 16

_BUCKET = "_bucket"
_LAYOUT_COLUMNS = (_BUCKET, "_day", "_week", "_month")
_WITHDRAWN = "_withdrawn/keys"


class KeyedTable(Protocol):
    """Interface for a job's target table, backed by Parquet or a database."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""

    def during(self, period: Period, column: str = "date") -> DataFrame:
        """Read the rows whose date falls within ``period``."""

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return them."""


@dataclass(frozen=True)
class DatePartitioning:
    """Directory partitioning by the day, week or month of a date ``column``, such as ``_month=2025-06-01``."""

    column: str = "date"
    per: Literal["day", "week", "month"] = "month"

    @property
    def name(self) -> str:
        """The partition column name."""
        return f"_{self.per}"

    def of(self, day: Column) -> Column:
        """Truncate ``day`` to the start date of its partition."""
        return day if self.per == "day" else F.trunc(day, self.per)

    def overlap(self, period: Period) -> Column:
        """Build a filter matching partitions that overlap ``period``, plus any unpartitioned data."""
        partition_col = F.col(self.name)
        predicate = F.lit(True)
        if period.start:
            predicate &= partition_col >= self.of(
                F.lit(period.start.isoformat()).cast("date")
            )
        if period.end:
            predicate &= partition_col < F.lit(period.end.isoformat()).cast("date")
        return predicate | partition_col.isNull()


class Table:
    """A versioned Parquet table at ``path``.

    A table with ``keys`` supports upserts; one without supports appends. Both are incremental and write only the
    given rows. ``initial`` provides the table's contents until the first write, such as history previously stored
    elsewhere.

    Three layouts enable data skipping: date partitioning (``folders``) for :meth:`during`, sorting by ``sort_by``
    for filters on those columns, and hash bucketing by ``bucket_by`` for ``read(near=...)``. An upsert must not
    change a row's partition or bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        initial: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        folders: DatePartitioning | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.versions = VersionStore(spark, path)
        self._initial = initial
        self._bucket_by = bucket_by
        self._sort_by = sort_by
        self._folders = folders
        # Reuse a known schema so that schema inference does not open files outside the requested period.
        self._schema = (
            initial.schema
            if folders and initial is not None and not bucket_by
            else None
        )
        self._open_batch: int | None = None
        self._pinned: list[Version] | None = None

    def begin_batch(self, batch: int) -> None:
        """Associate the next write with a streaming micro-batch.

        Output from an earlier, interrupted attempt at the batch is hidden from now on and replaced by that
        write, giving exactly-once semantics.
        """
        if any((version.batch or 0) > batch for version in self.versions.current()):
            raise ValueError(
                f"The table at {self.versions.path} is ahead of the stream; was its checkpoint lost?"
            )
        self._open_batch = batch

    def as_of_now(self) -> Table:
        """Return a snapshot of the table, for reading only, that is unaffected by later writes."""
        snapshot = copy.copy(self)
        snapshot._pinned = self._current()
        return snapshot

    def exists(self) -> bool:
        """Return whether the table has initial data or a committed version."""
        return self._initial is not None or bool(self._current())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame.

        If ``near`` is given, only the buckets its rows hash to are read. The result includes every row that
        matches ``near`` on ``bucket_by``, and may include others.
        """
        return self._read(
            None if near is None or not self._current() else self._in_buckets_of(near)
        )

    def during(self, period: Period, column: str = "date") -> DataFrame:
        """Read the rows whose date falls within ``period``, pruning partitions if partitioned by ``column``."""
        prunable = self._folders and self._folders.column == column
        return period.select(
            self._read(self._folders.overlap(period) if prunable else None), column
        )

    def upserted_since(self, version_number: int) -> DataFrame | None:
        """Return a superset of the rows upserted after ``version_number``, or None if other write types followed it."""
        newer_versions = [
            version for version in self._current() if version.number > version_number
        ]
        if any(
            version.kind in (VersionKind.FULL, VersionKind.ADDED)
            or self._withdrawn_by(version) is not None
            for version in newer_versions
        ):
            return None
        return self._combined(self._scans(newer_versions))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        return self._write(rows, VersionKind.FULL)

    def append(self, rows: DataFrame, withdraw: DataFrame | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored.

        Existing rows matching ``withdraw`` are deleted in the same commit. Its columns must be the same on every call.
        """
        if self.keys or self._initial is not None:
            raise ValueError(
                "A table with keys or initial rows takes upserts, not appends."
            )
        return (
            self._write(rows, VersionKind.ADDED, withdraw)
            if self._current()
            else self.replace(rows)
        )

    def upsert(self, rows: DataFrame, withdraw: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them.

        ``withdraw`` deletes existing rows as in :meth:`append`.
        """
        if not self.keys:
            raise ValueError("A table without keys takes appends, not upserts.")
        if self._current():
            return self._write(rows, VersionKind.CHANGES, withdraw)
        if self._initial is None:
            return self.replace(rows)
        self.replace(
            merge.upsert(
                _exclude_deleted_keys(self._initial, withdraw), rows, self.keys
            )
        )
        return rows

    def _read(self, wanted: Column | None) -> DataFrame:
        active_versions = self._current()
        if not active_versions:
            if self._initial is None:
                raise FileNotFoundError(
                    f"No table has been written at {self.versions.path}."
                )
            return self._initial
        base_df, *incremental_dfs = self._scans(active_versions, wanted)
        if all(version.kind is VersionKind.ADDED for version in active_versions[1:]):
            return merge.union_by_name([base_df, *incremental_dfs])
        if not self.keys:
            raise ValueError(
                f"The table at {self.versions.path} has upserts; open it with its keys."
            )
        return merge.upsert(base_df, self._combined(incremental_dfs), self.keys)

    def _current(self) -> list[Version]:
        return (
            self.versions.current(without_batch=self._open_batch)
            if self._pinned is None
            else self._pinned
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(BUCKETS)).cast("int")

    def _in_buckets_of(self, rows: DataFrame) -> Column | None:
        """Build a pushdown filter for the buckets of ``rows``; it lists at most ``BUCKETS`` bucket IDs."""
        if _BUCKET not in self._stored_schema().names:
            return None
        bucket_ids = [
            bucket_id
            for (bucket_id,) in rows.select(self._bucket()).distinct().collect()
        ]
        return (
            F.expr(f"{_BUCKET} IN ({', '.join(map(str, bucket_ids))})")
            if bucket_ids
            else F.lit(False)
        )

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.spark.read.parquet(
                literal_path(self._current()[0].path)
            ).schema
        return self._schema

    def _scans(
        self, versions: Sequence[Version], wanted: Column | None = None
    ) -> list[DataFrame]:
        """Return one DataFrame per version, excluding rows deleted by later versions."""
        deleted_keys = list(map(self._withdrawn_by, versions))
        scans = []
        schema = self._stored_schema()
        if self._folders and self._folders.name not in schema.names:
            schema = StructType(list(schema)).add(self._folders.name, DateType())
        for next_index, version in enumerate(versions, 1):
            df = self.spark.read.schema(schema).parquet(literal_path(version.path))
            df = df if wanted is None else df.filter(wanted)
            scans.append(
                _exclude_deleted_keys(df, *deleted_keys[next_index:]).drop(
                    *_LAYOUT_COLUMNS
                )
            )
        return scans

    def _withdrawn_by(self, version: Version) -> DataFrame | None:
        if not Folder(self.spark, version.path).holds(_WITHDRAWN):
            return None
        return self.spark.read.parquet(literal_path(f"{version.path}/{_WITHDRAWN}"))

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Union successive writes, keeping the latest row per key if the table has keys."""
        if not self.keys or len(dfs) == 1:
            return merge.union_by_name(dfs)
        sequenced_df = merge.union_by_name(
            df.withColumn("_write", F.lit(index)) for index, df in enumerate(dfs)
        )
        return merge.last_per_key(sequenced_df, self.keys, ["_write"]).drop("_write")

    def _compact(self, versions: Sequence[Version]) -> None:
        """Compact the newest writes with earlier ones of similar size, or rewrite the table at ``REWRITE_SHARE``."""
        sizes = [Folder(self.spark, version.path).size() for version in versions]
        if sum(sizes[1:]) >= REWRITE_SHARE * sizes[0]:
            self._publish(self.read(), VersionKind.FULL)
            return
        start = len(versions) - 2
        while start > 1 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = self._combined(self._scans(versions[start:]))
        deleted_keys = map(self._withdrawn_by, versions[start:])
        self._publish(
            compacted_df,
            VersionKind.MERGED if self.keys else VersionKind.ADDED,
            *deleted_keys,
            after=versions[start - 1].number,
        )

    def _write(
        self, rows: DataFrame, kind: VersionKind, withdraw: DataFrame | None = None
    ) -> DataFrame:
        if kind is not VersionKind.FULL:
            if _BUCKET in self._stored_schema().names and not self._bucket_by:
                raise ValueError(
                    f"The table at {self.versions.path} has buckets; open it with their columns."
                )
            if len(active_versions := self._current()) > max(MOST_SEPARATE_WRITES, 2):
                self._compact(active_versions)
        stored_df = self._publish(rows, kind, withdraw, batch=self._open_batch)
        self._open_batch = None
        return stored_df

    def _laid_out(self, rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Apply the table's partitioning, bucketing and sort order; return the DataFrame and its writer options."""
        layout_columns = {}
        options = {"parquet.block.row.count.limit": ROW_GROUP_ROWS}
        if self._folders:
            layout_columns[self._folders.name] = self._folders.of(
                F.col(self._folders.column)
            )
        if self._bucket_by:
            layout_columns[_BUCKET] = self._bucket()
            # Bucket filters skip a row group using its dictionary or, if it has none, this Bloom filter.
            options[f"parquet.bloom.filter.expected.ndv#{_BUCKET}"] = ROW_GROUP_ROWS
        if layout_columns:
            rows = rows.withColumns(layout_columns).hint("rebalance", *layout_columns)
        sort_columns = [*layout_columns, *self._sort_by]
        return (
            (rows.sortWithinPartitions(*sort_columns), options)
            if sort_columns
            else (rows, {})
        )

    def _publish(
        self,
        rows: DataFrame,
        kind: VersionKind,
        *withdraw: DataFrame | None,
        **notes: int | None,
    ) -> DataFrame:
        rows, options = self._laid_out(rows)
        partition_columns = [self._folders.name] if self._folders else []
        with self.versions.publishing(kind, **notes) as version_dir:
            stored_df = write_parquet(
                rows, version_dir, self.spark, partition_columns, **options
            )
            if partition_columns and not Folder(self.spark, version_dir).glob("*=*"):
                # Spark writes no partitions for an empty DataFrame, so add a placeholder to preserve the schema.
                rows.limit(0).drop(*partition_columns).write.parquet(
                    f"{version_dir}/{self._folders.name}=1970-01-01"
                )
            if key_dfs := [keys_df for keys_df in withdraw if keys_df is not None]:
                merge.union_by_name(key_dfs).write.parquet(
                    f"{version_dir}/{_WITHDRAWN}"
                )
        if kind is VersionKind.FULL:
            self._schema = rows.schema
        return stored_df.drop(*_LAYOUT_COLUMNS)


def _exclude_deleted_keys(
    rows: DataFrame, *deleted_keys: DataFrame | None
) -> DataFrame:
    key_dfs = [keys_df for keys_df in deleted_keys if keys_df is not None]
    return (
        rows.join(merge.union_by_name(key_dfs), key_dfs[0].columns, "anti").select(
            *rows.columns
        )
        if key_dfs
        else rows
    )


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored data."""
    return Table(rows.sparkSession, path).replace(rows)
