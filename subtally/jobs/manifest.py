"""Detect new and changed files in a folder using file metadata only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from subtally.operators.merge import union_by_name
from subtally.sinks.tables import Table
from subtally.sources.files import list_files, read_export_folder
from subtally.sources.tables import empty_table
from subtally.workspace import materialize, scratch_scope

_FILE_SIGNATURE_COLUMNS = ("path", "length", "modified")

_NamedStoreCallback = Callable[[DataFrame, DataFrame], object]


@dataclass(frozen=True)
class Scan:
    """Options that control how a job scans a folder.

    ``recheck`` reads every file, which detects changes that preserve file size and modification time. Files are
    processed ``files_per_batch`` at a time, and completed batches stay committed if a later one fails.

    By default, loads and merges retain the rows of deleted and zero-length files, so that old exports can be
    archived. With ``mirror`` those rows are deleted, and the resulting tables match a full reload.
    """

    recheck: bool = False
    files_per_batch: int = 10_000
    mirror: bool = False


INCREMENTAL_SCAN = Scan()


class Manifest:
    """Tracks each processed file's path, length, modification time and ``batch`` in ``<output>/manifest``.

    The metadata comes from the listing taken before the read, so a file modified in between is reread on the next run.
    Entries for deleted files remain until they are removed with :meth:`forget`.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = Table(spark, f"{output}/manifest", ["file_name"])

    def survey(self, folder: str) -> DataFrame:
        """List the files under ``folder``, each with its ``state``: new, changed or unchanged."""
        files = list_files(self.table.spark, folder)
        if not self.table.exists():
            return files.withColumn("state", F.lit("new"))
        signature = F.struct(*_FILE_SIGNATURE_COLUMNS)
        entries = self.table.read().select("file_name", signature.alias("entered"))
        state = (
            F.when(F.isnull("entered"), "new")
            .when(F.col("entered") == signature, "unchanged")
            .otherwise("changed")
        )
        return files.join(entries, "file_name", "left").select(
            *files.columns, state.alias("state")
        )

    def load(
        self,
        folder: str,
        store: Callable[[DataFrame], object],
        scan: Scan = INCREMENTAL_SCAN,
    ) -> int:
        """Call ``store`` with the lines of each batch of pending files, in name order, and return the file count.

        ``store`` must be idempotent. The initial load calls it even for an empty folder, so that its output tables
        are created.
        """
        return self.load_named(folder, lambda lines, file_names: store(lines), scan)

    def load_named(
        self, folder: str, store: _NamedStoreCallback, scan: Scan = INCREMENTAL_SCAN
    ) -> int:
        """Like :meth:`load`, but also pass ``store`` the ``file_name`` of each file read, even if it has no lines."""
        spark = self.table.spark
        files = self.survey(folder)
        with scratch_scope():
            pending = materialize(
                files if scan.recheck else files.filter("state != 'unchanged'")
            )
            file_count, remaining = 0, pending
            while (
                batch := remaining.select("file_name", "path", "state")
                .orderBy("file_name")
                .take(scan.files_per_batch)
            ):
                with scratch_scope():
                    self._load_batch(folder, batch, pending, store)
                file_count, remaining = file_count + len(batch), pending.filter(
                    F.col("file_name") > batch[-1].file_name
                )
            if not self.table.exists():
                store(empty_table(spark, "export_lines"), pending.select("file_name"))
                self._enter(pending)
        return file_count

    def departed(self, folder: str, *extra_files: DataFrame) -> DataFrame:
        """Return each ``file_name`` in the manifest or ``extra_files`` that is now empty or missing from ``folder``."""
        current_files = list_files(self.table.spark, folder)
        entries = self.table.read() if self.table.exists() else current_files.limit(0)
        tracked_names = union_by_name(
            files.select("file_name") for files in (entries, *extra_files)
        )
        return tracked_names.join(current_files, "file_name", "anti").distinct()

    def forget(self, file_names: DataFrame) -> None:
        """Delete the entries with these ``file_name`` values, so the files are treated as new if they reappear."""
        self.table.upsert(
            self.table.read().limit(0), withdraw=file_names.select("file_name")
        )

    def _load_batch(
        self,
        folder: str,
        batch: list[Row],
        pending: DataFrame,
        store: _NamedStoreCallback,
    ) -> None:
        files = pending.filter(
            F.col("file_name").between(batch[0].file_name, batch[-1].file_name)
        )
        lines = read_export_folder(
            self.table.spark, folder, only=[file.path for file in batch]
        )
        if any(file.state != "new" for file in batch):
            # Invalidate the entries first, so a partial write forces a reread even if the old file is restored.
            self._enter(files.withColumn("length", F.lit(None).cast("long")))
        store(lines, files.select("file_name"))
        self._enter(files)

    def _enter(self, files: DataFrame) -> None:
        last_batch_id = (
            self.table.exists()
            and self.table.read()
            .filter("length IS NOT NULL")
            .agg(F.max("batch"))
            .first()[0]
        )
        self.table.upsert(
            files.select(
                "file_name",
                *_FILE_SIGNATURE_COLUMNS,
                F.lit((last_batch_id or 0) + 1).alias("batch"),
            )
        )
