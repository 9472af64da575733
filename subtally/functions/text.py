"""Cleaning and matching of manually entered text.

Whitespace means Unicode whitespace. Source data is padded with tabs and no-break spaces, which ``trim`` does not remove.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_text(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return F.lower(strip_whitespace(text))


def any_case(word: str) -> str:
    """Build a case-insensitive regex for ``word``. Matching it is much cheaper than lowercasing Cyrillic text."""
    variants = ({char.lower(), char.upper()} for char in word)
    return "".join(
        "[" + "".join(sorted(re.escape(s) for s in cases if len(s) == 1)) + "]"
        for cases in variants
    )


def is_one_of(text: Column | str, words: Sequence[str], padded: bool = False) -> Column:
    """Return whether the text equals one of ``words``, ignoring case and, if ``padded``, surrounding whitespace."""
    padding = r"\s*+" if padded else ""
    pattern = rf"(?U)\A{padding}(?:{'|'.join(map(any_case, words))}){padding}\z"
    # Fast path: most values match a common spelling exactly and skip the regex.
    is_exact_match = as_column(text).isin(
        *words, *(word.capitalize() for word in words)
    )
    return (is_exact_match | as_column(text).rlike(pattern)).eqNullSafe(True)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Return whether ``keyword`` is a case-insensitive substring of the text. Null text returns false."""
    return as_column(text).rlike(any_case(keyword)).eqNullSafe(True)


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    # rlike is cheaper than extraction, but would evaluate any expression other than a plain column twice.
    if isinstance(text, str):
        return F.when(F.col(text).rlike(anchored_pattern), F.col(text))
    return F.regexp_substr(text, F.lit(anchored_pattern))


def if_filled(name: str) -> Column:
    """Return the column with empty strings replaced by null."""
    return F.when(F.col(name) != "", F.col(name))


def explode_non_null(value: Column | str) -> Column:
    """Wrap the value in a generator expression that drops rows where it is null.

    A filter would be pushed below the projection that computes the value, causing every string to be parsed twice.
    """
    return F.explode(F.array_compact(F.array(value)))


def quote_field(text: Column | str, separator: str) -> Column:
    """Quote a field if it contains a quote, line break or separator, doubling any embedded quotes."""
    text = as_column(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(rf'["\r\n{re.escape(separator)}]'), quoted).otherwise(text)


def unquote_field(field: Column | str) -> Column:
    """Remove enclosing quotes and unescape embedded ones. This is the inverse of :func:`quote_field`."""
    field = as_column(field)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a delimited line into any number of unquoted fields. A quote is special only at the start of a field."""
    line = as_column(line)
    escaped_sep = re.escape(separator)
    field_pattern = rf'\G("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), F.transform(fields, unquote_field)).otherwise(
        F.split(line, escaped_sep)
    )
