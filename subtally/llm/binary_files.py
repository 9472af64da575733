"""Read and write raw binary files in Spark tasks."""

from __future__ import annotations

import io
import re
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.workspace import Folder, literal_path

_MAX_CONCURRENT_RENAMES = 16


def write_files(
    records: DataFrame,
    path: str,
    suffix: str,
    terminator: str,
    max_records_per_file: int,
) -> None:
    """Concatenate ``record`` values into files of up to ``max_records_per_file`` records in the new folder ``path``.

    Spark's text writer passes bytes through unchanged, and its commit protocol prevents duplicate files on task
    retries. It always appends a line separator, so every record must end in the ASCII character ``terminator``, which
    is stripped here and restored by the writer. Files are renamed with ``suffix`` once all are committed.
    """
    payloads = records.select(
        F.expr("substring(record, 1, length(record) - 1)").cast("string")
    )
    payloads.write.option("maxRecordsPerFile", max_records_per_file).text(
        path, compression="none", lineSep=terminator
    )

    sc = records.sparkSession.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def rename_with_suffix(file: str) -> None:
        if not fs.rename(
            hadoop_path(file), hadoop_path(file.removesuffix(".txt") + suffix)
        ):
            raise OSError(f"{file} could not be given the suffix {suffix}.")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_with_suffix,
                Folder(records.sparkSession, path).glob("part-*.txt"),
            )
        )


def scan_files(spark: SparkSession, path: str, whole_bytes: int) -> DataFrame:
    """Recursively list each file's ``path`` and ``content``; content is null for files over ``whole_bytes`` bytes."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(path))
    )
    is_small = F.col("length") <= whole_bytes
    large_files = files.filter(~is_small).select(
        "path", F.lit(None).cast("binary").alias("content")
    )
    return files.filter(is_small).select("path", "content").union(large_files)


def open_file(path: str, content: bytes | None) -> BinaryIO:
    """Open a :func:`scan_files` row as a stream. Large files are opened by PyArrow with the executor's credentials."""
    if content is not None:
        return io.BytesIO(content)
    fs, file_path = FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")
    )
    return fs.open_input_stream(file_path, compression=None)
