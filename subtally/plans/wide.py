"""Pivot dashboards to wide format (one column per date) and unpivot them to long format (one row per value)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType

from subtally.functions.dates import parse_day_first_date
from subtally.functions.numbers import parse_typed_number
from subtally.functions.text import column_named
from subtally.operators.skew import salted_join
from subtally.plans.dashboard import (
    CELL_KEYS,
    HEADER_ROW,
    KPI_ROWS,
    get_unique_date_columns,
    extract_metric_values,
)

# Column limit of spreadsheet applications. Text sheets (:mod:`subtally.plans.sheets`) have no such limit.
MOST_DATE_COLUMNS = 16_384

_ADDED = ("date", "header", "value")


def date_header(day: date) -> str:
    """Format a date as a column name such as ``05.06.25``, using a four-digit year outside 2000-2099."""
    return (
        f"{day:%d.%m.%y}" if 2000 <= day.year <= 2099 else f"{day:%d.%m}.{day.year:04}"
    )


def pivot_dates(
    rows: DataFrame,
    ids: Sequence[str],
    dates: Iterable[date] | None = None,
    value_col: str = "value",
) -> DataFrame:
    """Pivot ``value_col`` on ``date``, returning one row per ``ids`` key and one column per date in the given order.

    If ``dates`` is omitted, all distinct dates are used in ascending order, which requires an extra scan. A date with
    no rows yields an all-null column, and a key with none of the dates yields a row of null values. If a cell has
    multiple values, the maximum is used.
    """
    dates = list(
        dict.fromkeys(_collect_distinct_dates(rows) if dates is None else dates)
    )
    if len(dates) > MOST_DATE_COLUMNS:
        raise ValueError(
            f"A wide table has at most {MOST_DATE_COLUMNS} dates; export the dashboards as sheets."
        )
    keys = list(map(column_named, ids))
    if not dates:
        return rows.select(*keys).distinct()
    epoch_days = [(day - date(1970, 1, 1)).days for day in dates]
    id_aliases = [f"id_{index}" for index in range(len(ids))]
    cells = rows.select(*keys, F.unix_date("date"), column_named(value_col)).toDF(
        *id_aliases, "day", "value"
    )
    if isinstance(cells.schema["value"].dataType, NumericType):
        wide = cells.groupBy(*id_aliases).pivot("day", epoch_days).agg(F.max("value"))
    else:
        # For non-numeric types, pivot compares every row with every date. Build a date-to-value map per key instead.
        day = F.when(
            F.expr(f"day IN ({', '.join(map(str, epoch_days))})"),
            F.col("day").cast("string"),
        ).otherwise("other")
        deduped = cells.groupBy(*id_aliases, day.alias("day")).agg(
            F.max("value").alias("value")
        )
        cell_maps = deduped.groupBy(*id_aliases).agg(
            F.map_from_entries(F.collect_list(F.struct("day", "value"))).alias("cells")
        )
        wide = cell_maps.selectExpr(
            *id_aliases, *(f"cells['{epoch_day}']" for epoch_day in epoch_days)
        )
    return wide.toDF(*ids, *map(date_header, dates))


def _collect_distinct_dates(rows: DataFrame) -> list[date]:
    return [
        day
        for (day,) in rows.select("date")
        .dropna()
        .distinct()
        .orderBy("date")
        .take(MOST_DATE_COLUMNS + 1)
    ]


def pivot_kpis(daily: DataFrame, dates: Iterable[date] | None = None) -> DataFrame:
    """Pivot the KPI history by date, returning one row per app and ``metric`` with its dashboard ``row_no``."""
    metrics = daily.select(
        "app_id", "date", *(F.col(name).cast("double") for name in KPI_ROWS)
    )
    row_no = F.map_from_arrays(F.lit(list(KPI_ROWS)), F.lit(list(KPI_ROWS.values())))[
        F.col("metric")
    ]
    unpivoted = metrics.unpivot(
        ["app_id", "date"], list(KPI_ROWS), "metric", "value"
    ).withColumn("row_no", row_no)
    return pivot_dates(unpivoted, ["app_id", "metric", "row_no"], dates)


def pivot_cells(cells: DataFrame, dates: Iterable[date] | None = None) -> DataFrame:
    """Pivot cells by date into the dashboard layout: one row per app and ``row_no``, with its ``caption``."""
    dates = (
        _collect_distinct_dates(get_unique_date_columns(cells))
        if dates is None
        else dates
    )
    return pivot_dates(
        extract_metric_values(cells),
        ["app_id", "row_no", "caption"],
        dates,
        "cell_text",
    )


def find_cell_edits(edited: DataFrame, cells: DataFrame) -> DataFrame:
    """Diff edited :func:`pivot_cells` output against the dashboards, returning ``old_text`` and the new ``cell_text``.

    Nulls are ignored; use an empty string to clear a cell. ``col_no`` is null if the app has no column for the
    ``date``. The date headers in row 1 cannot be edited. If multiple rows target one cell, the maximum string is used.
    """
    unpivoted = unpivot_dates(edited, ["app_id", "row_no"]).filter(
        F.col("row_no") > HEADER_ROW
    )
    keys = (
        F.col("app_id").cast("bigint").alias("app_id"),
        F.col("row_no").cast("int").alias("row_no"),
        "date",
    )
    new_values = unpivoted.groupBy(*keys).agg(
        F.max(F.col("value").cast("string")).alias("cell_text")
    )
    new_cells = salted_join(
        new_values, get_unique_date_columns(cells), ["app_id", "date"], "left"
    )
    joined = new_cells.join(
        cells.withColumnRenamed("cell_text", "old_text"), list(CELL_KEYS), "left"
    )
    return joined.filter("cell_text IS DISTINCT FROM old_text").select(
        *CELL_KEYS, "date", "old_text", "cell_text"
    )


def unpivot_dates(
    wide: DataFrame, ids: Sequence[str], as_numbers: bool = False
) -> DataFrame:
    """Unpivot date columns into one row of ``ids``, ``date``, ``header`` and ``value`` per non-null cell.

    Date columns are detected by name only: ``d.M.yy``, ``d.M.yyyy`` or ``yyyy-MM-dd``, with optional padding. Other
    columns, such as totals, are skipped. If a date has multiple columns, only the rightmost is used, even where it is
    null. Values keep their type, unless the column types are mixed and not all numeric, in which case they are cast to
    string. With ``as_numbers``, values are converted to double, and unparseable text becomes null.
    """
    names = wide.columns
    date_positions = get_date_column_positions(wide, ids)
    if invalid_ids := [
        name for name in ids if names.count(name) != 1 or name.lower() in _ADDED
    ]:
        raise ValueError(
            f"The identifying columns {invalid_ids} are missing, repeated or named like the result's own."
        )
    # Rename columns by position to support duplicate names and special characters.
    renamed = wide.toDF(*(f"column_{index}" for index in range(len(names))))
    value_types = {
        renamed.schema[index].dataType for index in date_positions.values()
    } - {NullType()}
    all_numeric = all(isinstance(data_type, NumericType) for data_type in value_types)
    value_cols = [renamed[index] for index in date_positions.values()]
    if len(value_types) > 1 and not all_numeric:
        value_cols = [column.cast("string") for column in value_cols]
    # Explode a single array: DataFrame.unpivot would compile a projection for each of the many date columns.
    exploded = renamed.select(
        *(renamed[names.index(name)] for name in ids),
        F.posexplode(
            F.array(*value_cols) if value_types else F.lit(None).cast("array<double>")
        ).alias("place", "value"),
    ).filter("value IS NOT NULL")
    value = F.col("value")
    if as_numbers:
        value = (
            value.cast("double")
            if all_numeric
            else parse_typed_number(value.cast("string"))
        )
    dates = F.lit([day.isoformat() for day in date_positions]).cast("array<date>")
    headers = F.lit([names[index] for index in date_positions.values()]).cast(
        "array<string>"
    )
    unpivoted = exploded.select(
        *exploded.columns[: len(ids)],
        F.get(dates, "place"),
        F.get(headers, "place"),
        value,
    )
    return unpivoted.toDF(*ids, *_ADDED)


def get_date_column_positions(
    wide: DataFrame, ids: Sequence[str] = ()
) -> dict[date, int]:
    """Map each date to the zero-based position of its rightmost column. Only column names are inspected."""
    names = F.lit(wide.columns).cast("array<string>")
    [dates] = (
        wide.sparkSession.sql("SELECT 1")
        .select(F.transform(names, parse_day_first_date))
        .first()
    )
    return {
        day: index
        for index, (name, day) in enumerate(zip(wide.columns, dates))
        if day and name not in ids
    }
