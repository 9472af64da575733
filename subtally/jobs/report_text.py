"""Line formats and sort orders for the text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import format_week_bounds
from subtally.functions.numbers import sum_counts
from subtally.operators.merge import union_by_name
from subtally.operators.ordered import with_row_number
from subtally.periods import Grain
from subtally.plans.conversions import PACK_PERIOD_KEYS
from subtally.sinks.text import Section

# Established headings and line formats that report readers expect.
CONVERSIONS_HEADING = {
    Grain.WEEK: "Переходы по неделям и пакетам:",
    Grain.MONTH: "Переходы по месяцам и пакетам:",
}
TRACKERS_HEADING = {
    Grain.WEEK: "Статистика по трекерам (full) по неделям:",
    Grain.MONTH: "Статистика по трекерам по месяцам:",
}
RENEWALS_HEADING = {
    Grain.WEEK: "Статистика по повторным платежам (repeat) по неделям и трекерам:",
    Grain.MONTH: "Статистика по повторным платежам (repeat) по месяцам и трекерам:",
}
LEDGER_HEADING = "Повторные платежи с разбивкой по неделям:"
REVENUE_HEADING = "Сумма и количество платежей по каждому трекеру:"
NUMBERED_WEEK = "%s Неделя (%s–%s)"
TOTAL_LINE = "Всего переходов: %s"
PAYERS_LINE = "%s — %s: %s пользователей, %s₽"
RENEWALS_LINE = "%s — %s: %s повторных платежей, %s₽"
REVENUE_LINE = "%s: %s платежей, %s₽"
LEDGER_WEEK_LINE = "%s — [%s]:"
UNDATED_WEEK = "Без даты"
LOADED_LINE = "Загружено строк: %s"


def newest_first_sort_key(start_col: str = "period_start") -> Column:
    """Return an ascending sort key that puts the latest period first."""
    return -F.unix_date(start_col)


def format_numbered_week() -> Column:
    """Format a week as its ISO week number and its start and end dates."""
    return F.format_string(
        NUMBERED_WEEK, F.weekofyear("period_start"), *format_week_bounds("period_start")
    )


def _format_count_line(title: Column) -> Column:
    return F.format_string("%s — %s: %s", title, "pack_name", "conversions")


def _format_member_line(title: Column) -> Column:
    """Format an indented member line, or the group heading if ``member`` is null."""
    return F.coalesce(
        F.concat(F.lit("  "), "member"), F.format_string("%s — %s:", title, "pack_name")
    )


def _total(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.format_string(TOTAL_LINE, sum_counts("conversions")).alias("line")
    )


def conversion_sections(
    members: DataFrame, counts: DataFrame, grain: Grain, title: Column
) -> list[Section]:
    """Build three sections: counts per group (newest period first), the total, and each group's sorted members."""
    sort_keys = [newest_first_sort_key(), "pack_name"]
    members_with_headings = union_by_name(
        [counts.select(*PACK_PERIOD_KEYS), members.filter("member IS NOT NULL")]
    )
    return [
        Section(
            counts, _format_count_line(title), sort_keys, CONVERSIONS_HEADING[grain]
        ),
        Section(_total(counts), F.format_string("\n%s\n", "line")),
        Section(
            members_with_headings,
            _format_member_line(title),
            [*sort_keys, F.isnotnull("member")],
        ),
    ]


def conversion_lines(members: DataFrame, counts: DataFrame, title: Column) -> DataFrame:
    """Return the lines of :func:`conversion_sections` as a DataFrame, with members numbered by ``position``."""
    numbered_members = with_row_number(
        members.filter("member IS NOT NULL"), PACK_PERIOD_KEYS, ["member"], "position"
    )
    sections = {
        "summary": counts.withColumn("line", _format_count_line(title)),
        "total": _total(counts),
        "members": union_by_name([counts, numbered_members]).withColumn(
            "line", _format_member_line(title)
        ),
    }
    lines = union_by_name(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return lines.selectExpr(
        "section", *PACK_PERIOD_KEYS, "coalesce(position, 0) AS position", "line"
    )


def conversion_lines_section(lines: DataFrame) -> Section:
    """Build a section that lists the output of :func:`conversion_lines` in display order."""
    section_order = F.expr(
        "array_position(array('summary', 'total', 'members'), section)"
    )
    return Section(
        lines,
        F.col("line"),
        [section_order, newest_first_sort_key(), "pack_name", "position"],
    )


def _revenue_sort_keys() -> list[Column | str]:
    return [-F.col("revenue"), "tracker"]


def payers_section(
    totals: DataFrame, grain: Grain, count_col: str = "payers"
) -> Section:
    """List conversions per period and tracker, newest first and then by descending revenue."""
    line = F.format_string(PAYERS_LINE, grain.title(), "tracker", count_col, "revenue")
    return Section(
        totals,
        line,
        [newest_first_sort_key(), *_revenue_sort_keys()],
        TRACKERS_HEADING[grain],
    )


def renewals_section(totals: DataFrame, grain: Grain) -> Section:
    """List renewals per period and tracker, newest first and then by descending revenue."""
    line = F.format_string(
        RENEWALS_LINE, grain.title(), "tracker", "payments", "revenue"
    )
    return Section(
        totals,
        line,
        [newest_first_sort_key(), *_revenue_sort_keys()],
        RENEWALS_HEADING[grain],
    )


def remaining_section(totals: DataFrame) -> Section:
    """List payer counts per month and tracker, sorted alphabetically by month name and then by tracker."""
    month_label = Grain.MONTH.title()
    line = F.format_string(PAYERS_LINE, month_label, "tracker", "payers", "revenue")
    return Section(
        totals, line, [month_label, "tracker"], TRACKERS_HEADING[Grain.MONTH]
    )


def revenue_section(totals: DataFrame) -> Section:
    """List all-time payment totals per tracker, sorted by descending revenue."""
    line = F.format_string(REVENUE_LINE, "tracker", "payments", "revenue")
    return Section(totals, line, _revenue_sort_keys(), REVENUE_HEADING)


def ledger_section(entries: DataFrame, weekly_counts: DataFrame) -> Section:
    """List each week's heading and entries, oldest first, with undated entries last."""
    heading = F.format_string(
        LEDGER_WEEK_LINE, F.coalesce("week_range", F.lit(UNDATED_WEEK)), "week_rows"
    )
    sort_keys = [
        F.isnull("week_range"),
        "week_range",
        F.isnotnull("label"),
        "paid_at",
        "payment_id",
    ]
    return Section(
        union_by_name([weekly_counts, entries]),
        F.coalesce("label", heading),
        sort_keys,
        LEDGER_HEADING,
    )


def loaded_section(count_df: DataFrame) -> Section:
    """Build a section that shows the number of ``rows`` loaded."""
    return Section(count_df, F.format_string(LOADED_LINE, "rows"))
