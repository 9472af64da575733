"""Scratch storage for intermediate results.

Intermediate results are written to the shared directory configured in ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_type = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def absolute_path(self) -> str:
        """Return the absolute path, without the scheme or authority."""
        return self._path.toUri().getPath()

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._path.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus(
            self._path_type(literal_path(self._path.toString()), pattern)
        )
        return [status.getPath().toString() for status in statuses or ()]

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._path_type(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create_marker(self, name: str) -> None:
        """Create an empty marker file in this directory, failing if it already exists."""
        self._files.create(self._path_type(self._path, name), False).close()


class _ScratchFolder(Folder):
    """A uniquely named directory created by this application, and therefore safe to delete. Deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/subtally-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


_scoped_scratch_folders: ContextVar[list[_ScratchFolder]] = ContextVar(
    "scratch folders"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(_ScratchFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage, deleted when the application or :func:`scratch_scope` exits."""
    folder = _ScratchFolder(spark, get_shared_folder(spark))
    _scoped_scratch_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block so they don't accumulate in long-running jobs."""
    created_folders: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The result is stored as Parquet, which gives downstream reads column pruning and the optimizer size statistics.
    Pass ``spark`` to read it back in another session, e.g. to leave a stateful streaming query's session, where
    adaptive query execution is disabled.
    """
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", spark
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    partition_cols: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Write ``rows`` to the new directory ``path``, partitioned by ``partition_cols``, and read them back."""
    rows.write.options(**options).parquet(
        path, partitionBy=list(partition_cols) or None
    )
    return (
        (spark or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(literal_path(path))
    )
