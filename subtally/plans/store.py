"""Visitor-to-install conversion for app store pages. Later exports supersede earlier ones for the same app and date."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import week_start
from subtally.functions.numbers import (
    format_decimal_comma,
    parse_typed_number,
    percent,
    sum_counts,
)
from subtally.functions.text import explode_non_null
from subtally.operators.merge import last_per_key
from subtally.plans.dashboard import (
    STORE_CONVERSION_ROW,
    filter_cells_by_rows,
    get_unique_date_columns,
)
from subtally.sources.exports import ARRIVAL_ORDER, LINEAGE_COLUMNS, ParsedLines

DEFAULT_TOLERANCE = Decimal("0.01")

_APP_DATE_KEYS = ["app_id", "date"]


def _get_latest_daily_records(records: DataFrame, *measures: str) -> DataFrame:
    valid_records = records.filter("app_id IS NOT NULL").withColumn(
        "date", explode_non_null("date")
    )
    return last_per_key(
        valid_records.select(*_APP_DATE_KEYS, *ARRIVAL_ORDER, *measures),
        _APP_DATE_KEYS,
        ARRIVAL_ORDER,
    )


def compute_peer_benchmark(records: DataFrame) -> DataFrame:
    """Compute each app's weekly conversion rate and count the days below and above its peers' interquartile range."""
    daily_records = _get_latest_daily_records(
        records, "visitors", "installs", "conversion", "peer_p25", "peer_p75"
    )
    has_counts = F.expr("visitors IS NOT NULL AND installs IS NOT NULL")
    visitors, installs = (
        sum_counts(F.when(has_counts, F.col(name))) for name in ("visitors", "installs")
    )
    return daily_records.groupBy("app_id", week_start("date").alias("week_start")).agg(
        F.count("*").alias("days"),
        visitors.alias("visitors"),
        installs.alias("installs"),
        percent(installs, visitors).alias("conversion"),
        F.count_if(F.expr("conversion < peer_p25")).alias("days_below"),
        F.count_if(F.expr("conversion > peer_p75")).alias("days_above"),
    )


def reconcile_conversion(
    records: DataFrame, cells: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare each day's exported conversion rate with the dashboard value.

    ``action`` is ``date_missing`` if the date has no column, ``current`` if the cell is within ``tolerance``, and
    ``updated`` otherwise. The comparison uses decimal arithmetic, so a difference of exactly ``tolerance`` is ``current``.
    """
    daily_records = _get_latest_daily_records(
        records.withColumn("conversion", explode_non_null("conversion")), "conversion"
    )
    existing_cells = filter_cells_by_rows(cells, STORE_CONVERSION_ROW).selectExpr(
        "app_id", "col_no", "cell_text AS old_text"
    )
    date_columns = get_unique_date_columns(cells).join(
        existing_cells, ["app_id", "col_no"], "left"
    )
    conversion = F.col("conversion")
    within_tolerance = parse_typed_number("old_text", "decimal(38,28)").between(
        conversion - tolerance, conversion + tolerance
    )
    action = (
        F.when(F.isnull("col_no"), "date_missing")
        .when(within_tolerance, "current")
        .otherwise("updated")
    )
    new_text = F.when(
        F.col("action") == "updated", format_decimal_comma(conversion, fixed=True)
    ).otherwise(F.col("old_text"))
    return (
        daily_records.join(date_columns, _APP_DATE_KEYS, "left")
        .withColumn("action", action)
        .select(
            *_APP_DATE_KEYS,
            "conversion",
            "col_no",
            "old_text",
            new_text.alias("new_text"),
            "action",
        )
    )


def build_corrected_cells(reconciled: DataFrame) -> DataFrame:
    """Build corrected dashboard cells for the rows that :func:`reconcile_conversion` marked as ``updated``."""
    return reconciled.filter("action = 'updated'").selectExpr(
        "app_id", f"{STORE_CONVERSION_ROW} AS row_no", "col_no", "new_text AS cell_text"
    )


def find_invalid_lines(parsed: ParsedLines) -> DataFrame:
    """Return store export lines that yield no conversion rate for an app and date, each with its rejection ``reason``."""
    validation_error = F.when(F.isnull("app_id"), "no_app_id")
    for field in ("date", "conversion"):
        validation_error = validation_error.when(F.isnull(field), f"unreadable_{field}")
    reason = F.coalesce("reason", validation_error).alias("reason")
    return parsed.rows.select(*LINEAGE_COLUMNS, "kind", reason, "line").filter(
        "reason IS NOT NULL"
    )
