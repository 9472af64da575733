"""Date ranges that a run covers, and the calendar grains that reports group by."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions import dates


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive); either side may be unbounded.

    It never reads the system clock, so runs are reproducible for any as-of date.
    """

    start: date | None = None
    end: date | None = None

    @classmethod
    def day(cls, day: date) -> Period:
        """Return the period covering a single day."""
        return cls(day, day + timedelta(days=1))

    @classmethod
    def day_before(cls, as_of: date) -> Period:
        """Return the last complete day before ``as_of``."""
        return cls(as_of - timedelta(days=1), as_of)

    @classmethod
    def last_full_week(cls, as_of: date) -> Period:
        """Return the last complete Monday-to-Sunday week before ``as_of``."""
        monday = as_of - timedelta(days=as_of.weekday())
        return cls(monday - timedelta(weeks=1), monday)

    @classmethod
    def spanning(cls, df: DataFrame, column: str) -> Period:
        """Return the period covering a column's earliest to latest date, or an empty period if it has none."""
        min_date, max_date = df.agg(F.min(column), F.max(column)).first()
        if min_date is None:
            return cls(date.min, date.min)
        return cls(
            min_date, max_date + timedelta(days=1) if max_date < date.max else None
        )

    def days(self) -> list[date]:
        """List every date in the period; both bounds must be set."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days)
        ]

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose date or timestamp is in the period, allowing predicate pushdown."""
        column_type = df.schema[column].dataType
        if self.start:
            df = df.filter(
                F.col(column) >= F.lit(self.start.isoformat()).cast(column_type)
            )
        if self.end:
            df = df.filter(
                F.col(column) < F.lit(self.end.isoformat()).cast(column_type)
            )
        return df


ALL_DATES = Period()


class Grain(Enum):
    """ISO weeks or calendar months. Rows are grouped by ``period_start`` and labelled after aggregation."""

    WEEK = "week"
    MONTH = "month"

    def start(self, timestamp: Column | str) -> Column:
        """Truncate ``timestamp`` to the first day of its week or month, as ``period_start``."""
        return F.trunc(F.to_date(timestamp), self.value).alias("period_start")

    def keys(self) -> list[Column]:
        """Return the year and the week or month number of ``period_start``; weeks use the ISO year."""
        if self is Grain.WEEK:
            return [
                dates.iso_year("period_start").alias("iso_year"),
                F.weekofyear("period_start").alias("iso_week"),
            ]
        return [
            F.year("period_start").alias("year"),
            F.month("period_start").alias("month"),
        ]

    def caption(self) -> Column:
        """Return the display column that accompanies the keys."""
        if self is Grain.WEEK:
            return dates.week_range("period_start").alias("week_range")
        return dates.month_name("period_start").alias("month_name")

    def title(self) -> Column:
        """Format the period as a standalone label."""
        return (
            dates.week_range("period_start")
            if self is Grain.WEEK
            else dates.month_label("period_start")
        )
