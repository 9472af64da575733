"""Date parsing and calendar period formatting.

Timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtally.functions.text import as_column, null_unless_matches, strip_whitespace

DAY_SECONDS = 24 * 60 * 60

# Month spellings used in Russian-locale exports, January to December.
RUSSIAN_MONTHS = (
    ("янв.", "января"),
    ("фев.", "февр.", "февраля"),
    ("мар.", "марта"),
    ("апр.", "апреля"),
    ("мая", "май."),
    ("июн.", "июня"),
    ("июл.", "июля"),
    ("авг.", "августа"),
    ("сен.", "сент.", "сентября"),
    ("окт.", "октября"),
    ("ноя.", "нояб.", "ноября"),
    ("дек.", "декабря"),
)

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``. Return null for other formats and invalid dates."""
    return null_unless_matches(text, _ISO_DATE).try_cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator. Return null for anything else."""
    return null_unless_matches(
        text, _ISO_DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    ).try_cast("timestamp_ntz")


def parse_any_iso_time(text: Column | str) -> Column:
    """Parse like :func:`parse_timestamp`, also accepting day, hour, minute or fractional-second precision.

    Surrounding whitespace and the compact form ``20250501T1030`` are accepted. Any time zone offset is ignored,
    preserving the wall-clock time.
    """
    time_pattern = r"[ T]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
    pattern = rf"({_YEAR})-?([0-9]{{2}})-?([0-9]{{2}})(?:{time_pattern})?"
    normalized = F.regexp_replace(
        null_unless_matches(strip_whitespace(text), pattern),
        pattern,
        "$1-$2-$3 $4:$5:$6.$7",
    )
    return F.regexp_replace(normalized, r"(?<=[ :.])(?![0-9])", "00").try_cast(
        "timestamp_ntz"
    )


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a manually entered date: ``d.M.yy`` (as 20yy), ``d.M.yyyy`` or ``yyyy-MM-dd``, optionally padded."""
    text = strip_whitespace(text)
    with_century = F.regexp_replace(text, r"\.([0-9]{2})\z", ".20$1")
    pattern = rf"([0-9]{{1,2}})\.([0-9]{{1,2}})\.({_YEAR})"
    year_first = F.regexp_replace(
        null_unless_matches(with_century, pattern), pattern, "$3-$2-$1"
    )
    return F.coalesce(year_first.try_cast("date"), parse_iso_date(text))


def parse_russian_date(text: Column | str) -> Column:
    """Parse a date like ``17 мая 2025 г.``, ignoring case and whitespace. Return null for anything else."""
    pattern = rf"(?U)\A\s*([0-9]{{1,2}})\s*([а-яА-Я.]+)\s*({_YEAR})\s*+(?:[гГ]\.)?\s*\z"
    day, month_text, year = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    map_entries = ", ".join(
        f"'{name}', '{number}'"
        for number, names in enumerate(RUSSIAN_MONTHS, 1)
        for name in names
    )
    month = F.try_element_at(F.expr(f"map({map_entries})"), F.lower(month_text))
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def iso_year(timestamp: Column | str) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), timestamp)


def week_range(timestamp: Column | str) -> Column:
    """Format the week as a Monday-to-Sunday range, like ``2024-12-30/2025-01-05``."""
    monday = week_start(timestamp)
    return F.concat(
        monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string")
    )


def format_week_bounds(timestamp: Column | str) -> tuple[Column, Column]:
    """Return the week's Monday and Sunday, each formatted like ``30.12``."""
    monday = week_start(timestamp)
    return F.date_format(monday, "dd.MM"), F.date_format(F.date_add(monday, 6), "dd.MM")


def month_name(day: Column | str) -> Column:
    """Return the English month name, like ``May``."""
    return F.date_format(day, "MMMM")


def month_label(day: Column | str) -> Column:
    """Format a date as month and year, like ``May 2025``."""
    return F.date_format(day, "MMMM yyyy")


def format_date_header(day: Column | str) -> Column:
    """Format a date as a dashboard column header, like ``05.06.25``."""
    return F.date_format(day, "dd.MM.yy")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference in whole seconds, unaffected by daylight saving time."""
    return (as_column(end) - as_column(start)).cast("bigint")
