"""Number parsing, aggregation and formatting. Unparseable text becomes null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtally.functions.text import as_column, null_unless_matches, strip_whitespace

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
PERCENT = "decimal(9,2)"


def parse_integer(text: Column | str, to: str = "bigint") -> Column:
    """Parse digits with an optional leading minus sign."""
    return null_unless_matches(text, r"-?[0-9]+").try_cast(to)


def parse_decimal(text: Column | str, to: str = MONEY) -> Column:
    """Parse a number with an optional decimal point. Return null for exponents, ``NaN`` and padded values."""
    return null_unless_matches(text, r"-?[0-9]+(?:\.[0-9]+)?").try_cast(to)


def parse_typed_number(text: Column | str, to: str = "double") -> Column:
    """Parse a manually entered number, allowing surrounding whitespace and a decimal comma or point."""
    return parse_decimal(_normalize_decimal_separator(strip_whitespace(text)), to)


def parse_spaced_count(text: Column | str) -> Column:
    """Parse a count with spaces as thousands separators, like ``1 782``."""
    return parse_integer(F.regexp_replace(text, r"(?U)\s", ""))


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage, so that ``21,5 %`` becomes 21.50."""
    return parse_decimal(
        _normalize_decimal_separator(F.regexp_replace(text, r"(?U)[\s%]", "")), PERCENT
    )


def _normalize_decimal_separator(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Return the sum of the counts, or 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return a count as a percentage of ``total``, rounded half-even to two decimals, or null if ``total`` is 0.

    Integer arithmetic is used so that floating-point error cannot affect tie-breaking.
    """
    scaled = as_column(part).cast("bigint") * 10_000
    total = F.nullif(as_column(total), F.lit(0))
    hundredths = F.call_function("div", scaled, total)
    rounds_up = (scaled % total) * 2 + hundredths % 2 > total
    return (hundredths + rounds_up.cast("bigint")) / 100


def format_decimal_comma(number: Column | str, fixed: bool) -> Column:
    """Round half-even to two decimals and format like ``7,80`` if ``fixed``, otherwise like ``7,8`` or ``40,0``."""
    text = F.translate(
        F.bround(number, 2).try_cast("decimal(38,2)").cast("string"), ".", ","
    )
    return text if fixed else F.regexp_replace(text, r"0\z", "")
