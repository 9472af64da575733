"""Cache a job's per-file results so that later runs read only new and changed files."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subtally import __version__
from subtally.jobs.manifest import INCREMENTAL_SCAN, Manifest, Scan
from subtally.operators.skew import salted_join
from subtally.sinks.tables import Table
from subtally.workspace import Folder, materialize


class FileCache:
    """Cache of the rows derived from the files under ``folder``, stored in ``<output>/file_cache``.

    Unlike the ingestion tables, which retain rows from deleted files, the cache mirrors the folder: its result matches
    a full recompute. ``settings`` must include every other input that affects the rows. The cache is keyed by folder,
    settings and library version, so a run never reads rows produced with a different configuration.
    """

    def __init__(
        self, spark: SparkSession, folder: str, output: str, **settings: object
    ):
        cache_key = json.dumps(
            [Folder(spark, folder).address(), __version__, settings], sort_keys=True
        )
        path = (
            f"{output}/file_cache/{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
        )
        self._folder = folder
        self._manifest = Manifest(spark, path)
        self._rows = Table(spark, f"{path}/rows")

    def read(
        self, transform: Callable[[DataFrame], DataFrame], scan: Scan = INCREMENTAL_SCAN
    ) -> DataFrame:
        """Return the result of applying ``transform`` to the lines of the files currently in the folder.

        ``transform`` must process each file independently and identify the source file in ``file_name``. Each batch
        atomically replaces the cached rows of its files, so an interrupted run is safe to retry.
        """
        self._manifest.load_named(
            self._folder,
            lambda lines, file_names: self._rows.append(transform(lines), file_names),
            scan,
        )
        rows = self._rows.read()
        deleted_files = materialize(self._manifest.departed(self._folder))
        return (
            rows
            if deleted_files.isEmpty()
            else salted_join(rows, deleted_files, ["file_name"], "anti").select(
                *rows.columns
            )
        )
