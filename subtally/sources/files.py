"""Read folders of UTF-8 text files into DataFrames of numbered lines.

Large files are read in parallel splits. A line's number is its position within its split plus the line counts of the
file's earlier splits, so a file never has to be sorted or loaded by a single task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtally.functions.dates import parse_iso_date
from subtally.functions.numbers import parse_integer
from subtally.operators.skew import salted_join
from subtally.sources.exports import detect_file_kinds
from subtally.sources.quoting import number_records
from subtally.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS
from subtally.workspace import Folder, literal_path, materialize

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class SheetError(ValueError):
    """Raised when a sheet has no app ID or ends with an unterminated quoted cell."""


def read_export_folder(
    spark: SparkSession,
    folder: str,
    app_id: int | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read the exports under ``folder``, or just the paths in ``only``, as lines in the schema the loaders expect.

    ``file_name`` is the path relative to the folder. ``exported_on`` is the last ``yyyy-MM-dd`` in that path, falling
    back to the file's modification date. If not provided, ``app_id`` is parsed from a subfolder like ``app42``.
    ``kind`` is inferred from the file's header, so a folder may mix kinds; it is ``unknown`` if no layout matches.
    """
    file_name = _get_relative_path(spark, folder)
    path_date = parse_iso_date(
        F.regexp_extract(file_name, r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    )
    exported_on = F.coalesce(path_date, F.to_date("modified")).alias("exported_on")
    metadata_columns = [
        file_name.alias("file_name"),
        _resolve_app_id(app_id),
        exported_on,
    ]
    lines = detect_file_kinds(
        _read_numbered_lines(
            spark, [folder] if only is None else only, metadata_columns
        )
    )
    return lines.select("file_name", "line_no", "kind", "app_id", "exported_on", "line")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``path``, ``length`` and ``modified`` for each file under ``folder`` without opening it.

    As with all Spark readers, empty files and names starting with a dot or an underscore are skipped.
    """
    reader = (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    file_name = _get_relative_path(spark, folder).alias("file_name")
    modified = F.col("modificationTime").alias("modified")
    return reader.load(literal_path(folder)).select(
        file_name, "path", "length", modified
    )


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new file under ``folder`` without reading its contents."""
    reader = spark.readStream.format("binaryFile").options(**NO_FILE_AGE_LIMIT_OPTIONS)
    reader = reader.schema(_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.load(literal_path(folder)).select("path")


def read_sheet_folder(
    spark: SparkSession, folder: str, app_id: int | None = None
) -> DataFrame:
    """Read wide-format sheets as rows of ``app_id``, ``row_no`` and ``line``.

    A sheet consists of the files in a subfolder like ``app42`` or ``app_id=42``, ordered by name. Quoted cells may
    contain line breaks. Raises :class:`SheetError` if a file's app ID cannot be resolved or a sheet ends inside a
    quoted cell.
    """
    order_by = ["path", "line_no"]
    lines = _read_numbered_lines(
        spark, [folder], [_resolve_app_id(app_id)], lineSep="\n"
    ).select("app_id", *order_by, "line")
    numbered_lines = number_records(lines, ["app_id"], order_by, ";").withColumn(
        "row_no", F.col("record_no").cast("int")
    )

    last_lines = (
        numbered_lines.groupBy("app_id")
        .agg(F.max(F.struct(*order_by, "open")).alias("last"))
        .select("app_id", "last.*")
    )
    if invalid_sheet := last_lines.filter("app_id IS NULL OR open").first():
        reason = (
            "is in no folder like app42"
            if invalid_sheet.app_id is None
            else "ends inside a quoted cell"
        )
        raise SheetError(f"The sheet {invalid_sheet.path} {reason}.")
    merged_line = F.expr(r"listagg(line, '\n') WITHIN GROUP (ORDER BY path, line_no)")
    return numbered_lines.groupBy("app_id", "row_no").agg(
        F.regexp_replace(merged_line, r"\r\z", "").alias("line")
    )


def _read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    metadata_columns: Sequence[Column],
    **options: str,
) -> DataFrame:
    """Read each ``line`` with ``path``, ``line_no`` and ``metadata_columns``, which may use ``path`` and ``modified``."""
    raw_lines = (
        spark.read.options(recursiveFileLookup=True, **options)
        .format("text")
        .load([*map(literal_path, paths)])
    )
    # Materialize because monotonically_increasing_id() is not stable across scans.
    lines = materialize(
        raw_lines.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS modified",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    splits = lines.groupBy("uri", "split", "modified").agg(
        F.count("*").alias("lines"), F.min("serial").alias("first")
    )
    running_window = Window.partitionBy("uri").orderBy("split")
    # The URI is percent-encoded. Escape literal plus signs so url_decode does not turn them into spaces.
    split_offsets = splits.withColumn(
        "path", F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    ).select(
        "uri",
        "split",
        "path",
        (
            F.sum("lines").over(running_window) - F.col("lines") - F.col("first") + 1
        ).alias("offset"),
        *metadata_columns,
    )
    return salted_join(lines, split_offsets, ["uri", "split"]).withColumn(
        "line_no", F.expr("serial + offset")
    )


def _get_relative_path(spark: SparkSession, folder: str) -> Column:
    root = re.escape(Folder(spark, folder).absolute_path().rstrip("/"))
    return F.regexp_replace("path", rf"\A[^/]*(?://[^/]*)?{root}/|\A.*/", "")


def _resolve_app_id(app_id: int | None) -> Column:
    path_app_id = parse_integer(
        F.regexp_extract("path", r".*/app(?:_id=)?(-?[0-9]+)/", 1)
    )
    return (path_app_id if app_id is None else F.lit(app_id).cast("bigint")).alias(
        "app_id"
    )
