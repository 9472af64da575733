"""Queries that read, populate and export the dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs import dashboards
from subtally.periods import Period
from subtally.plans import dashboard, wide
from subtally.queries.sql_parts import round_half_even, strip_whitespace
from subtally.sources.tables import read_table, read_tables
from subtally.workspace import create_scratch_folder

_ALL_DATED_COLUMNS = rf"""
    SELECT app_id, date, col_no FROM (
        SELECT *, CASE WHEN text ~ '\d{{4}}-\d\d-\d\d' THEN try_cast(text AS DATE)
                       WHEN text ~ '\d\d?\.\d\d?\.\d{{4}}' THEN try_strptime(text, '%d.%m.%Y')::DATE
                       WHEN text ~ '\d\d?\.\d\d?\.\d\d'
                       THEN try_strptime(text[:-3] || '20' || text[-2:], '%d.%m.%Y')::DATE
                  END AS date
        FROM (SELECT *, {strip_whitespace("cell_text")} AS text FROM grid_cells WHERE row_no = 1))
    WHERE date IS NOT NULL"""
DATED_COLUMNS_SQL = f"SELECT app_id, date, max(col_no) AS col_no FROM ({_ALL_DATED_COLUMNS}) GROUP BY ALL"

CELL_NUMBERS_SQL = rf"""
    SELECT *, nullif(replace(regexp_extract({strip_whitespace("cell_text")}, '^-?\d+([.,]\d+)?$'), ',', '.'), '') AS number
    FROM grid_cells"""

COST_INPUTS_SQL = f"""
    SELECT app_id, col_no, max(number::DOUBLE) FILTER (row_no = 11) AS spend,
           max(number::DOUBLE) FILTER (row_no = 3) AS shown_installs, max(number::DOUBLE) FILTER (row_no = 7) AS payers
    FROM ({CELL_NUMBERS_SQL}) GROUP BY ALL"""


def read_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboards in long format, with one row per cell in a date column."""
    return dashboard.extract_metric_values(read_table(spark, data_dir, "grid_cells"))


READ_METRIC_GRID_SQL = f"""
    SELECT app_id, row_no, date, caption, cell_text, number::DOUBLE AS value
    FROM ({CELL_NUMBERS_SQL}) JOIN ({DATED_COLUMNS_SQL}) USING (app_id, col_no)
    LEFT JOIN (SELECT app_id, row_no, cell_text AS caption FROM grid_cells WHERE col_no = 1) USING (app_id, row_no)
    WHERE row_no > 1"""


def wide_metric_grid(
    spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Pivot the raw cell text of all dashboards into one table, with a column per date in ``dates`` (default: all)."""
    return wide.pivot_cells(read_table(spark, data_dir, "grid_cells"), dates)


WIDE_METRIC_GRID_SQL = f"""
    PIVOT (SELECT app_id, row_no, caption, strftime(date, '%d.%m.%y') AS header, cell_text
           FROM ({READ_METRIC_GRID_SQL}))
    ON header IN (SELECT strftime(date, '%d.%m.%y') FROM ({DATED_COLUMNS_SQL}) GROUP BY date ORDER BY date)
    USING max(cell_text)"""


def grid_cost_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per paid install and cost per payer for each dashboard and date."""
    return dashboard.cost_ratios(read_table(spark, data_dir, "grid_cells")).drop(
        "col_no"
    )


GRID_COST_RATIOS_SQL = f"""
    SELECT *, spend / nullif(paid_installs, 0) AS cost_per_install,
           if(payers <> 0, spend / payers, spend) AS cost_per_payer
    FROM (SELECT app_id, date, max(value) FILTER (row_no = 11) AS spend,
                 max(value) FILTER (row_no = 3) AS paid_installs,
                 max(value) FILTER (row_no = 7) AS payers
          FROM ({DATED_COLUMNS_SQL}) LEFT JOIN ({READ_METRIC_GRID_SQL}) USING (app_id, date) GROUP BY ALL)"""


def _round_to_hundredths(sql_expr: str) -> str:
    return f"({round_half_even(f'100 * {sql_expr}::TEXT::DECIMAL(34,20)')} * 0.01)"


def grid_cost_ratio_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the two cost ratio rows of every dashboard and return all cells."""
    cells = read_table(spark, data_dir, "grid_cells")
    return dashboards.publish_cost_ratios(
        dashboards.grid_table(spark, create_scratch_folder(spark), cells)
    )


_WITH_OTHER_CELLS = """
    SELECT app_id, row_no, col_no, cell_text, true AS written FROM new_cells
    UNION ALL SELECT *, false FROM grid_cells ANTI JOIN new_cells USING (app_id, row_no, col_no)"""

GRID_COST_RATIO_PUBLISH_SQL = f"""
    WITH new_cells AS (
        SELECT app_id, row_no, col_no, replace({_round_to_hundredths("ratio")}::TEXT, '.', ',') AS cell_text FROM (
            SELECT app_id, col_no, unnest([4, 5]) AS row_no,
                   unnest([spend / nullif(shown_installs, 0), if(payers <> 0, spend / payers, spend)]) AS ratio
            FROM ({_ALL_DATED_COLUMNS}) JOIN ({COST_INPUTS_SQL}) USING (app_id, col_no)))
    {_WITH_OTHER_CELLS}"""


def pivot_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily history into weekly dashboard pages, with a row per metric and a column per day of the week."""
    return dashboard.pivot_weekly_pages(read_table(spark, data_dir, "daily_history"))


_MEASURES = "app_organic app_non_organic ym_organic ym_non_organic new_users vod_conversion simple_conversion".split()
_WEEKDAY_VALUES = ", ".join(
    f"max(value) FILTER (isodow(date) = {iso_weekday}) AS {day_name}"
    for iso_weekday, day_name in enumerate("mon tue wed thu fri sat sun".split(), 1)
)
PIVOT_METRIC_GRID_SQL = f"""
    SELECT app_id, date_trunc('week', date)::DATE AS week_start, metric, row_no, {_WEEKDAY_VALUES} FROM (
        SELECT app_id, date, unnest({_MEASURES}) AS metric, unnest([2, 3, 15, 16, 18, 19, 20]) AS row_no,
               unnest([{", ".join(_MEASURES)}]) AS value
        FROM daily_history)
    GROUP BY ALL"""


def wide_kpi_dashboard(
    spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Pivot the daily history to a row per app and metric, with a column per date in ``dates`` (default: all)."""
    return wide.pivot_kpis(read_table(spark, data_dir, "daily_history"), dates)


WIDE_KPI_DASHBOARD_SQL = f"""
    PIVOT (SELECT app_id, unnest({_MEASURES}) AS metric, unnest([2, 3, 15, 16, 18, 19, 20]) AS row_no,
                  strftime(date, '%d.%m.%y') AS header, unnest([{", ".join(_MEASURES)}]) AS value
           FROM daily_history)
    ON header IN (SELECT strftime(date, '%d.%m.%y') FROM daily_history GROUP BY date ORDER BY date) USING max(value)"""


def grid_date_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up the dashboard column for each KPI date. With ``strict``, raise an error if any is missing."""
    daily, cells = read_tables(spark, data_dir, "daily_history", "grid_cells")
    if strict:
        dashboards.require_dates(daily, cells)
    return dashboard.check_dates(daily, cells)


GRID_DATE_CHECK_SQL = """
    SELECT *, bool_and(matches > 0) OVER (PARTITION BY app_id) AS app_ready FROM (
        SELECT d.app_id, date, strftime(date, '%d.%m.%y') AS header, count(col_no) AS matches, min(col_no) AS col_no
        FROM daily_history d
        LEFT JOIN grid_cells c ON c.app_id = d.app_id AND row_no = 1 AND cell_text = strftime(date, '%d.%m.%y')
        GROUP BY ALL)"""


def daily_kpi_grid_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily history into the dashboards, adding columns for new dates, and return all cells."""
    daily, cells = read_tables(spark, data_dir, "daily_history", "grid_cells")
    output_dir = create_scratch_folder(spark)
    return dashboards.publish_kpis(
        daily, dashboards.grid_table(spark, f"{output_dir}/grid", cells), output_dir
    ).grid


DAILY_KPI_GRID_PUBLISH_SQL = f"""
    WITH placed AS (
        SELECT * REPLACE (coalesce(
            col_no, coalesce(width, 0) + row_number() OVER (PARTITION BY app_id, matches ORDER BY date))::INT AS col_no)
        FROM daily_history JOIN ({GRID_DATE_CHECK_SQL}) USING (app_id, date)
        LEFT JOIN (SELECT app_id, max(col_no) AS width FROM grid_cells GROUP BY app_id) USING (app_id)),
    new_cells AS (
        SELECT * FROM (
            SELECT app_id, col_no, unnest([1, 2, 3, 15, 16, 18, 19, 20]) AS row_no,
                   unnest([if(matches = 0, header, NULL), app_organic::TEXT, app_non_organic::TEXT, ym_organic::TEXT,
                           ym_non_organic::TEXT, new_users::TEXT,
                           replace({_round_to_hundredths("vod_conversion")}::DOUBLE::TEXT, '.', ','),
                           replace({_round_to_hundredths("simple_conversion")}::DOUBLE::TEXT, '.', ',')]) AS cell_text
            FROM placed)
        WHERE cell_text IS NOT NULL)
    {_WITH_OTHER_CELLS}"""


def incremental_grid_publish(
    spark: SparkSession, data_dir: str, night: date = date(2025, 6, 24)
) -> DataFrame:
    """Publish KPIs in three batches (dates before, on and after ``night``) and return all cells.

    The second batch builds the grid index, which the third uses to look up columns without scanning the grid.
    """
    daily, cells = read_tables(spark, data_dir, "daily_history", "grid_cells")
    output_dir = create_scratch_folder(spark)
    grid = dashboards.grid_table(spark, f"{output_dir}/grid", cells)
    for period in (
        Period(end=night),
        Period.day(night),
        Period(night + timedelta(days=1)),
    ):
        dashboards.publish_kpis(daily, grid, output_dir, period)
    return grid.read()


INCREMENTAL_GRID_PUBLISH_SQL = (
    f"SELECT * EXCLUDE written FROM ({DAILY_KPI_GRID_PUBLISH_SQL})"
)


def dashboard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, mistyped and missing dashboard values that the next publish would overwrite."""
    return dashboard.detect_drift(
        *read_tables(spark, data_dir, "daily_history", "grid_cells")
    )


DASHBOARD_DRIFT_SQL = f"""
    SELECT app_id, row_no, col_no, date, shown.cell_text, published.cell_text AS expected_text
    FROM ({DAILY_KPI_GRID_PUBLISH_SQL}) published JOIN ({GRID_DATE_CHECK_SQL}) USING (app_id, col_no)
    LEFT JOIN ({CELL_NUMBERS_SQL}) shown USING (app_id, row_no, col_no)
    WHERE written
      AND number::DOUBLE IS DISTINCT FROM if(written, replace(published.cell_text, ',', '.'), NULL)::DOUBLE"""


def export_grid_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each app's dashboard as a wide sheet and return the exported lines."""
    return dashboards.export_sheets(
        read_table(spark, data_dir, "grid_cells"), create_scratch_folder(spark)
    )


EXPORT_GRID_SHEETS_SQL = r"""
    SELECT app_id, row_no::INT AS row_no, string_agg(
               if(regexp_matches(cell_text, '[;"\r\n]'),
                  '"' || replace(cell_text, '"', '""') || '"', coalesce(cell_text, '')),
               ';' ORDER BY col_no) AS line
    FROM (SELECT app_id, row_no, unnest(generate_series(1, width)) AS col_no
          FROM (SELECT app_id, unnest(generate_series(1, max(row_no))) AS row_no, max(col_no) AS width
                FROM grid_cells WHERE row_no > 0 AND col_no > 0 GROUP BY app_id))
    LEFT JOIN grid_cells USING (app_id, row_no, col_no) GROUP BY ALL"""
