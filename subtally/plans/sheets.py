"""Conversion between dashboard cells and wide, semicolon-delimited sheets that spreadsheet programs can open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.text import quote_field, split_fields

SEPARATOR = ";"
# Number of rows per block when generating and writing a sheet.
BLOCK_ROWS = 100_000

_ROW = ["app_id", "row_no"]


def cells_to_lines(cells: DataFrame) -> DataFrame:
    """Serialize each app's sheet to one ``line`` per row, including empty rows, padded to the sheet's width.

    Lines are concatenated from sparse cells, so there is no column limit and empty cells only add separators.
    No aggregation collects more than a single line.
    """
    valid_cells = cells.filter("row_no > 0 AND col_no > 0")
    prev_col_no = F.lag("col_no", default=1).over(
        Window.partitionBy(*_ROW).orderBy("col_no")
    )
    field = F.concat(
        F.repeat(F.lit(SEPARATOR), F.col("col_no") - prev_col_no),
        quote_field("cell_text", SEPARATOR),
    )
    non_empty_rows = (
        valid_cells.filter("cell_text <> ''")
        .withColumn("field", field)
        .groupBy(*_ROW)
        .agg(
            F.expr("listagg(field) WITHIN GROUP (ORDER BY col_no) AS text"),
            F.max("col_no").alias("last_col"),
        )
    )
    padding = F.repeat(F.lit(SEPARATOR), F.expr("width - coalesce(last_col, 1)"))
    return (
        _generate_row_numbers(valid_cells)
        .join(non_empty_rows, _ROW, "left")
        .select(*_ROW, F.concat_ws("", "text", padding).alias("line"))
    )


def _generate_row_numbers(cells: DataFrame) -> DataFrame:
    """Generate every row number of each sheet, with the sheet's ``width``. Large sheets are split across tasks."""
    return (
        cells.groupBy("app_id")
        .agg(F.max("row_no").alias("height"), F.max("col_no").alias("width"))
        .selectExpr("*", f"explode(sequence(1, height, {BLOCK_ROWS})) AS top")
        .repartition("app_id", "top")
        .selectExpr(
            "app_id",
            f"explode(sequence(top, top + least(height - top, {BLOCK_ROWS - 1}))) AS row_no",
            "width",
        )
    )


def lines_to_cells(lines: DataFrame) -> DataFrame:
    """Parse sheet lines into non-empty cells; the inverse of :func:`cells_to_lines`."""
    fields = lines.select(
        *_ROW, F.posexplode(split_fields("line", SEPARATOR)).alias("index", "cell_text")
    )
    return fields.selectExpr(*_ROW, "index + 1 AS col_no", "cell_text").filter(
        "cell_text <> ''"
    )
