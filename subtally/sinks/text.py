"""Writers for ordered UTF-8 text output of any size.

Lines are globally sorted, so concatenating a version's part files in filename order yields the full text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.operators.merge import union_by_name
from subtally.sinks.versions import VersionStore


@dataclass(frozen=True)
class Section:
    """A text section with an optional heading and one ``line`` per row, sorted ascending by ``order``, then by line."""

    rows: DataFrame
    line: Column
    order: Sequence[Column | str] = ()
    heading: str | None = None


def publish_text(sections: Sequence[Section], path: str) -> str:
    """Overwrite the text at ``path`` with the concatenated sections and return the new version's directory."""
    spark = sections[0].rows.sparkSession
    parts, order_columns = [], []
    for index, section in enumerate(sections):
        if section.heading is not None:
            heading = ("\n" if index else "") + section.heading + "\n"
            parts.append(
                spark.sql(
                    "SELECT :part AS part, :line AS line",
                    {"part": 2 * index, "line": heading},
                )
            )
        columns = [F.lit(2 * index + 1).alias("part"), section.line.alias("line")]
        if section.order:
            order_columns.append(f"order_{index}")
            columns.append(F.struct(*section.order).alias(order_columns[-1]))
        parts.append(section.rows.select(*columns))
    # Using the input partition ID as the last sort key lets Spark split long runs of identical lines across partitions.
    lines = union_by_name(parts).withColumn("origin", F.spark_partition_id())
    return publish_lines(
        lines.orderBy("part", *order_columns, "line", "origin").select("line"), path
    )


def publish_lines(lines: DataFrame, path: str, folder_per: Sequence[str] = ()) -> str:
    """Overwrite the text at ``path`` with the single text column of ``lines``, preserving row order."""
    with VersionStore(lines.sparkSession, path).publishing() as version_dir:
        lines.write.partitionBy(*folder_per).text(version_dir)
    return version_dir
