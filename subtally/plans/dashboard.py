"""Per-app dashboard sheets, with dates as columns and metrics as rows, stored as one record per cell.

Row 1 holds the dates and column 1 the captions. Sheets are also edited manually, so any cell may contain arbitrary text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import (
    format_date_header,
    parse_day_first_date,
    week_start,
)
from subtally.functions.numbers import format_decimal_comma, parse_typed_number
from subtally.functions.text import explode_non_null
from subtally.operators.merge import union_by_name, upsert
from subtally.operators.skew import salted_join
from subtally.plans.kpis import KPI_RATES

CELL_KEYS = ("app_id", "row_no", "col_no")

# Dashboard layout: row numbers of the header and each metric.
HEADER_ROW = 1
KPI_ROWS = {
    "app_organic": 2,
    "app_non_organic": 3,
    "ym_organic": 15,
    "ym_non_organic": 16,
    "new_users": 18,
    "vod_conversion": 19,
    "simple_conversion": 20,
}
COST_RATIO_ROWS = {"cost_per_install": 4, "cost_per_payer": 5}
COST_INPUT_ROWS = {"spend": 11, "paid_installs": 3, "payers": 7}
STORE_CONVERSION_ROW = 10
CAPTION_COLUMN = 1
# Rows read when publishing daily KPIs.
LAYOUT_ROWS = (HEADER_ROW, COST_INPUT_ROWS["spend"], COST_INPUT_ROWS["payers"])

_COLUMN_KEYS = ["app_id", "col_no"]
_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def filter_cells_by_rows(cells: DataFrame, *row_numbers: int) -> DataFrame:
    """Return the cells in the given rows."""
    return cells.filter(F.col("row_no").isin(*row_numbers))


def get_all_date_columns(cells: DataFrame) -> DataFrame:
    """Return every column whose header parses as a ``date`` in any supported format."""
    headers = filter_cells_by_rows(cells, HEADER_ROW)
    return headers.select(
        "app_id",
        explode_non_null(parse_day_first_date("cell_text")).alias("date"),
        "col_no",
    )


def get_unique_date_columns(cells: DataFrame) -> DataFrame:
    """Return one column per app and date, keeping the rightmost of any duplicates."""
    return (
        get_all_date_columns(cells)
        .groupBy("app_id", "date")
        .agg(F.max("col_no").alias("col_no"))
    )


def extract_metric_values(cells: DataFrame) -> DataFrame:
    """Return the cells under each date header, with their row caption and numeric value, if any."""
    row_keys = ["app_id", "row_no"]
    body = cells.filter(F.col("row_no") > HEADER_ROW)
    captions = body.filter(F.col("col_no") == CAPTION_COLUMN).selectExpr(
        *row_keys, "cell_text AS caption"
    )
    dated_cells = salted_join(body, get_unique_date_columns(cells), _COLUMN_KEYS)
    # Each row now has at most one cell per calendar date, so the caption join needs no salting.
    return dated_cells.join(captions, row_keys, "left").select(
        *row_keys,
        "date",
        "caption",
        "cell_text",
        parse_typed_number("cell_text").alias("value"),
    )


def cost_ratios(cells: DataFrame) -> DataFrame:
    """Apply :func:`with_cost_ratios` to the column of each date."""
    return with_cost_ratios(get_unique_date_columns(cells), cells)


def with_cost_ratios(sheet_columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Add cost per paid install and cost per payer. With no payers, cost per payer falls back to the spend.

    Inputs missing from ``sheet_columns`` are read from that dashboard column's cells and included in the output.
    """
    missing_input_rows = {
        name: row
        for name, row in COST_INPUT_ROWS.items()
        if name not in sheet_columns.columns
    }
    inputs = (
        filter_cells_by_rows(cells, *missing_input_rows.values())
        .withColumn("number", parse_typed_number("cell_text"))
        .groupBy(*_COLUMN_KEYS)
        .agg(
            *(
                F.expr(f"max(if(row_no = {row}, number, NULL)) AS {name}")
                for name, row in missing_input_rows.items()
            )
        )
    )
    return sheet_columns.join(inputs, _COLUMN_KEYS, "left").selectExpr(
        "*",
        "try_divide(spend, paid_installs) AS cost_per_install",
        "coalesce(try_divide(spend, payers), spend) AS cost_per_payer",
    )


def build_cost_ratio_cells(ratios: DataFrame) -> DataFrame:
    """Format the output of :func:`cost_ratios` as cells. A ratio that cannot be computed clears its cell."""
    return _cells(
        ratios,
        {
            row: format_decimal_comma(name, fixed=True)
            for name, row in COST_RATIO_ROWS.items()
        },
    )


def pivot_weekly_pages(daily_kpis: DataFrame) -> DataFrame:
    """Pivot daily KPIs into weekly pages with one row per metric and one column per day of the week."""
    kpi_struct = F.struct(
        *(F.col(name).cast("double").alias(name) for name in KPI_ROWS)
    )
    weeks = daily_kpis.groupBy("app_id", week_start("date").alias("week_start")).agg(
        *(
            F.first(
                F.when(F.weekday("date") == day_index, kpi_struct), ignorenulls=True
            ).alias(day)
            for day_index, day in enumerate(_WEEKDAYS)
        )
    )
    stack_rows = (
        f"'{name}', {row}, " + ", ".join(f"{day}.{name}" for day in _WEEKDAYS)
        for name, row in KPI_ROWS.items()
    )
    stack_expr = f"stack({len(KPI_ROWS)}, {', '.join(stack_rows)}) AS (metric, row_no, {', '.join(_WEEKDAYS)})"
    return weeks.selectExpr("app_id", "week_start", stack_expr)


def extract_layout_cells(cells: DataFrame) -> DataFrame:
    """Return the cells needed to locate date columns and compute costs, each with its column's ``header``.

    These are the ``LAYOUT_ROWS`` cells in the first column for each header. An extra sentinel cell with a null row,
    text and header marks each app's last column.
    """
    headers = filter_cells_by_rows(cells, HEADER_ROW).filter("cell_text IS NOT NULL")
    first_columns = headers.groupBy("app_id", F.col("cell_text").alias("header")).agg(
        F.min("col_no").alias("col_no")
    )
    layout = (
        filter_cells_by_rows(cells, *LAYOUT_ROWS)
        .join(first_columns, _COLUMN_KEYS)
        .select(*CELL_KEYS, "cell_text", "header")
    )
    return union_by_name(
        [layout, cells.groupBy("app_id").agg(F.max("col_no").alias("col_no"))]
    )


def locate_date_columns(daily_kpis: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each date's ``header``, its number of exact header ``matches``, and the first matching ``col_no``."""
    headers = (
        filter_cells_by_rows(cells, HEADER_ROW)
        .groupBy("app_id", F.col("cell_text").alias("header"))
        .agg(F.count("*").alias("matches"), F.min("col_no").alias("col_no"))
    )
    joined = daily_kpis.withColumn("header", format_date_header("date")).join(
        headers, ["app_id", "header"], "left"
    )
    return joined.selectExpr(
        *daily_kpis.columns, "header", "coalesce(matches, 0) AS matches", "col_no"
    )


def check_dates(daily_kpis: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each KPI date's target column and whether its app has a column for every date."""
    # Window partitions are bounded: each app has one row per calendar date.
    app_ready = F.min("matches").over(Window.partitionBy("app_id")) > 0
    return locate_date_columns(daily_kpis.select("app_id", "date"), cells).withColumn(
        "app_ready", app_ready
    )


def assign_columns(daily_kpis: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign a ``col_no`` to each date. Dates without a column are ``appended`` to the right of the sheet in date order.

    Headers omit the century, so dates a century apart share a column; all but the latest are flagged ``hidden``.
    """
    widths = cells.groupBy("app_id").agg(F.max("col_no").alias("width"))
    # Window partitions are bounded: each app has one row per calendar date.
    header_window = Window.partitionBy("app_id", "header")
    running_window = Window.partitionBy("app_id").orderBy("shown")
    hidden = F.col("date") < F.col("shown")
    appended = F.isnull("col_no")
    new_col_no = (
        F.coalesce("width", F.lit(0))
        + F.count_if(appended & ~hidden).over(running_window)
    ).cast("int")
    days = (
        locate_date_columns(daily_kpis, cells)
        .join(widths, "app_id", "left")
        .repartition("app_id")
    )
    return days.withColumn("shown", F.max("date").over(header_window)).select(
        *daily_kpis.columns,
        "header",
        F.coalesce("col_no", new_col_no).alias("col_no"),
        appended.alias("appended"),
        hidden.alias("hidden"),
    )


def build_kpi_cells(assigned_kpis: DataFrame) -> DataFrame:
    """Build cells for new headers and non-null measures from the output of :func:`assign_columns`."""
    text_by_row = {
        HEADER_ROW: F.when(F.col("appended"), F.col("header")),
        **_format_kpis(),
    }
    return _cells(assigned_kpis, text_by_row).filter("cell_text IS NOT NULL")


def _format_kpis() -> dict[int, Column]:
    return {
        row: (
            format_decimal_comma(name, fixed=False)
            if name in KPI_RATES
            else F.col(name).cast("string")
        )
        for name, row in KPI_ROWS.items()
    }


def _cells(
    sheet_columns: DataFrame, text_by_row: dict[int, Column], *extra_columns: str
) -> DataFrame:
    text_map = F.map_from_arrays(
        F.lit(list(text_by_row)), F.array(*text_by_row.values())
    )
    return sheet_columns.select(
        "*", F.explode(text_map).alias("row_no", "cell_text")
    ).select(*CELL_KEYS, "cell_text", *extra_columns)


def detect_drift(daily_kpis: DataFrame, cells: DataFrame) -> DataFrame:
    """Return cells in existing date columns whose value differs from what publishing ``daily_kpis`` would write."""
    matched_kpis = locate_date_columns(daily_kpis, cells).filter("col_no IS NOT NULL")
    expected = _cells(matched_kpis, _format_kpis(), "date").filter(
        "cell_text IS NOT NULL"
    )
    return (
        expected.withColumnRenamed("cell_text", "expected_text")
        .join(cells, list(CELL_KEYS), "left")
        .filter(
            ~parse_typed_number("cell_text").eqNullSafe(
                parse_typed_number("expected_text")
            )
        )
        .select(*CELL_KEYS, "date", "cell_text", "expected_text")
    )


def upsert_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``cells``, flagging the upserted cells as ``written``."""
    return upsert(
        cells.withColumn("written", F.lit(False)),
        updates.withColumn("written", F.lit(True)),
        CELL_KEYS,
    )
