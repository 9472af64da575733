"""Column expressions for classifying installs and web visits. The predicates never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtally.functions.text import is_one_of
from subtally.vocabulary import ORGANIC_PUBLISHERS, ORGANIC_SOURCES


def is_organic_publisher(publisher: Column | str) -> Column:
    """Return whether the install is organic. A null publisher counts as organic."""
    return F.isnull(publisher) | is_one_of(publisher, ORGANIC_PUBLISHERS, padded=True)


def is_organic_source(source: Column | str) -> Column:
    """Return whether the visit is organic. A null or whitespace-padded source id is not organic."""
    return is_one_of(source, ORGANIC_SOURCES)


def reached_goal(goal: str) -> Column:
    """Return whether the visit's ``goals`` array contains an exact match for ``goal``."""
    return F.array_contains("goals", goal).eqNullSafe(True)


def event_date() -> Column:
    """Derive the ``date`` column from event time, regardless of arrival time."""
    return F.to_date("ts").alias("date")
