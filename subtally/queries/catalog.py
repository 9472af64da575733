"""Discover named queries and look up their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subtally.queries import (
    conversions,
    dashboards,
    estimates,
    exports,
    labels,
    responses,
    subscriptions,
    trackers,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    labels,
    conversions,
    trackers,
    subscriptions,
    exports,
    traffic,
    responses,
    dashboards,
    estimates,
)


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
