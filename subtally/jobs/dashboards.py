"""Dashboard publishing jobs. Each job updates only its own cells, in a single atomic upsert."""

from __future__ import annotations

from decimal import Decimal
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.functions.dates import format_date_header
from subtally.jobs.file_cache import FileCache
from subtally.jobs.grid_index import GridIndex
from subtally.jobs.manifest import INCREMENTAL_SCAN, Scan
from subtally.jobs.parallel import run_in_parallel
from subtally.operators.skew import salted_join, get_shuffle_parallelism
from subtally.periods import ALL_DATES, Period
from subtally.plans import dashboard, sheets, store, wide
from subtally.sinks.tables import Table, publish_table
from subtally.sinks.text import publish_lines
from subtally.sources.exports import STORE_PAGE, ParsedLines, with_header_metadata
from subtally.sources.files import read_sheet_folder
from subtally.sources.tables import empty_table
from subtally.workspace import materialize

_MAX_DATES_IN_ERROR = 20


class MissingDates(Enum):
    """How to handle dates that have no dashboard column."""

    APPEND = "append"
    SKIP = "skip"
    FAIL = "fail"


class MissingDatesError(ValueError):
    """Raised when required dates have no dashboard column."""


class PublishedDays(NamedTuple):
    """Result of a publish: ``days`` with their assigned columns, and the full ``grid`` with a ``written`` flag."""

    days: DataFrame
    grid: DataFrame


def grid_table(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> Table:
    """Return the dashboard cell table at ``path``, seeded with ``initial`` if given and otherwise empty."""
    return Table(
        spark,
        path,
        dashboard.CELL_KEYS,
        empty_table(spark, "grid_cells") if initial is None else initial,
    )


def require_dates(daily_kpis: DataFrame, cells: DataFrame) -> None:
    """Raise :class:`MissingDatesError`, listing examples, if any date has no column in its app's dashboard."""
    missing = dashboard.locate_date_columns(
        daily_kpis.select("app_id", "date"), cells
    ).filter("matches = 0")
    sample_rows = missing.orderBy("app_id", "date").take(_MAX_DATES_IN_ERROR)
    if sample_rows:
        examples = ", ".join(f"{row.header} (app {row.app_id})" for row in sample_rows)
        raise MissingDatesError(
            f"{missing.count()} dates have no dashboard column, such as {examples}"
        )


def publish_kpis(
    daily_kpis: DataFrame,
    grid: Table,
    output: str,
    period: Period = ALL_DATES,
    missing: MissingDates = MissingDates.APPEND,
    cost_ratios: bool = False,
) -> PublishedDays:
    """Write the daily KPIs for ``period`` to the grid in one upsert, with derived ratios if ``cost_ratios`` is set.

    New columns are listed in ``<output>/appended_columns``, and skipped days in ``unpublished_days``.
    Columns are looked up in the grid index, so the cost scales with the number of days rather than the grid size.
    """
    days = period.select(daily_kpis, "date")
    existing_cells = grid.read()
    cells = GridIndex(grid).cells_for(
        days.select(format_date_header("date").alias("header"))
    )
    if missing is MissingDates.FAIL:
        require_dates(days, cells)
    assigned = dashboard.assign_columns(days, cells)
    if cost_ratios:
        assigned = dashboard.with_cost_ratios(
            assigned.withColumn("paid_installs", F.col("app_non_organic")), cells
        )
    assigned = materialize(assigned)
    is_skipped = F.expr(
        "hidden OR appended" if missing is MissingDates.SKIP else "hidden"
    )
    publishable = assigned.filter(~is_skipped)
    updates = dashboard.build_kpi_cells(publishable)
    if cost_ratios:
        updates = updates.unionByName(dashboard.build_cost_ratio_cells(publishable))
    day_cols = ["app_id", "date", "header"]
    run_in_parallel(
        grid.spark,
        lambda: grid.upsert(updates),
        lambda: publish_table(
            publishable.filter("appended").select(*day_cols, "col_no"),
            f"{output}/appended_columns",
        ),
        lambda: publish_table(
            assigned.filter(is_skipped).select(*day_cols), f"{output}/unpublished_days"
        ),
    )
    return PublishedDays(assigned, dashboard.upsert_cells(existing_cells, updates))


def publish_cost_ratios(grid: Table) -> DataFrame:
    """Upsert both cost ratios for each date column from its spend, installs and payers, and return the grid."""
    cells = grid.read()
    ratios = dashboard.with_cost_ratios(dashboard.get_all_date_columns(cells), cells)
    updates = materialize(dashboard.build_cost_ratio_cells(ratios))
    grid.upsert(updates)
    return dashboard.upsert_cells(cells, updates)


def sync_store_conversion(
    lines: DataFrame,
    grid: Table,
    output: str,
    tolerance: Decimal = store.DEFAULT_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Correct the dashboard's store-page conversion rates from store exports, and return the action for each day.

    Actions are also published to ``<output>/actions``, and invalid lines to ``rejected``. With
    ``strict``, a file that matches no layout or has an invalid header raises an error.
    """
    return _correct_conversions(
        ParsedLines(_parse_store_conversions(lines, strict)).stored(),
        grid,
        output,
        tolerance,
    )


def sync_store_folder(
    folder: str,
    grid: Table,
    output: str,
    app_id: int | None = None,
    strict: bool = False,
    scan: Scan = INCREMENTAL_SCAN,
) -> DataFrame:
    """Sync like :func:`sync_store_conversion` from one app's export folder, or per-app subfolders like ``app42``.

    Only new and changed files are read, but dates from all files are reconciled, so later manual errors are corrected.
    """

    def parse_conversions(lines: DataFrame) -> DataFrame:
        app_lines = (
            lines
            if app_id is None
            else lines.withColumn("app_id", F.lit(app_id).cast("bigint"))
        )
        return _parse_store_conversions(app_lines, strict)

    cache = FileCache(
        grid.spark,
        folder,
        output,
        rows="store conversions",
        app_id=app_id,
        strict=strict,
    )
    return _correct_conversions(
        ParsedLines(cache.read(parse_conversions, scan)),
        grid,
        output,
        store.DEFAULT_TOLERANCE,
    )


def _parse_store_conversions(lines: DataFrame, strict: bool) -> DataFrame:
    parsed = ParsedLines.of(
        with_header_metadata(lines, [STORE_PAGE], strict), [STORE_PAGE], keep_text=True
    )
    return parsed.rows.drop(*STORE_PAGE.fields.keys() - {"date", "conversion"})


def _correct_conversions(
    parsed: ParsedLines, grid: Table, output: str, tolerance: Decimal
) -> DataFrame:
    reconciled = store.reconcile_conversion(
        parsed.rows.filter("reason IS NULL"), grid.read(), tolerance
    )
    actions, _ = run_in_parallel(
        grid.spark,
        lambda: publish_table(reconciled, f"{output}/actions"),
        lambda: publish_table(store.find_invalid_lines(parsed), f"{output}/rejected"),
    )
    grid.upsert(store.build_corrected_cells(actions))
    return actions


def export_sheets(cells: DataFrame, output: str) -> DataFrame:
    """Overwrite the sheets at ``output``, with one subfolder per app, and return their lines.

    Each sheet is a single file unless it exceeds ``sheets.BLOCK_ROWS`` rows, when it may span several part files.
    """
    lines = materialize(sheets.cells_to_lines(cells))
    block_id = F.expr(f"(row_no - 1) div {sheets.BLOCK_ROWS}")
    partitioned = lines.repartitionByRange(
        get_shuffle_parallelism(cells.sparkSession), "app_id", block_id
    )
    sorted_lines = partitioned.sortWithinPartitions("app_id", "row_no")
    publish_lines(sorted_lines.select("app_id", "line"), output, folder_per=["app_id"])
    return lines


def import_sheets(folder: str, grid: Table, app_id: int | None = None) -> DataFrame:
    """Overwrite the dashboards of apps with a sheet in ``folder``, e.g. after manual edits, and return the grid."""
    lines = materialize(read_sheet_folder(grid.spark, folder, app_id))
    other_app_cells = salted_join(
        grid.read(), lines.select("app_id").distinct(), ["app_id"], "anti"
    )
    return grid.replace(other_app_cells.unionByName(sheets.lines_to_cells(lines)))


def apply_wide_edits(edited_df: DataFrame, grid: Table, output: str) -> DataFrame:
    """Upsert only the changed cells of an edited :func:`subtally.plans.wide.pivot_cells` table into the grid.

    The table may contain a subset of rows and dates. Edits are returned and published to ``<output>/edits``.
    Edits for dates with no column in the app's dashboard have a null ``col_no`` and are not applied.
    """
    edits = publish_table(
        wide.find_cell_edits(edited_df, grid.read()), f"{output}/edits"
    )
    grid.upsert(
        edits.filter("col_no IS NOT NULL").select(*dashboard.CELL_KEYS, "cell_text")
    )
    return edits
