"""Daily website metrics computed from the visit log. Duplicate visit records are counted once.

Window functions run over each visitor's distinct dates, so window partitions hold at most one row per day, even
for crawlers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.numbers import percent
from subtally.functions.traffic import event_date, is_organic_source, reached_goal
from subtally.operators.totals import combine_measures
from subtally.vocabulary import GOALS


def count_visitors_by_source(visits: DataFrame) -> DataFrame:
    """Count distinct visitors and visits per day and traffic source. A visitor counts under each source used."""
    return (
        visits.select("visit_id", event_date(), "source", "visitor_id")
        .distinct()
        .groupBy("date", "source")
        .agg(
            F.count_distinct("visitor_id").alias("users"), F.count("*").alias("visits")
        )
        .withColumn("is_organic", is_organic_source("source"))
    )


def first_visits(visits: DataFrame) -> DataFrame:
    """Return the ``date`` on which each visitor was first seen."""
    return (
        visits.filter("visitor_id IS NOT NULL")
        .groupBy("visitor_id")
        .agg(F.to_date(F.min("ts")).alias("date"))
    )


def count_new_visitors(visits: DataFrame) -> DataFrame:
    """Count first-time visitors per day, omitting days with none."""
    return first_visits(visits).groupBy("date").agg(F.count("*").alias("new_users"))


def count_daily_visitors(visits: DataFrame) -> DataFrame:
    """Count distinct visitors and new visitors per day."""
    users = visits.groupBy(event_date()).agg(
        F.count_distinct("visitor_id").alias("users")
    )
    return combine_measures([users, count_new_visitors(visits)], ["date"])


def goal_flags(goals: Sequence[str] = GOALS) -> list[Column]:
    """Return a boolean ``<goal>_visits`` column per goal, indicating whether the visit reached it."""
    return [reached_goal(goal).alias(f"{goal}_visits") for goal in goals]


def compute_goal_rates(visits: DataFrame, goals: Sequence[str] = GOALS) -> DataFrame:
    """Compute daily visit counts, with the number and percentage of visits that reached each goal."""
    goal_cols = {goal: f"{goal}_visits" for goal in goals}
    return (
        visits.select("visit_id", event_date(), *goal_flags(goals))
        .distinct()
        .groupBy("date")
        .agg(
            F.count("*").alias("visits"),
            *(F.count_if(column).alias(column) for column in goal_cols.values()),
        )
        .withColumns(
            {
                f"{goal}_conversion": percent(column, "visits")
                for goal, column in goal_cols.items()
            }
        )
    )


def count_rolling_visitors(
    visits: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct visitors over trailing windows of ``spans`` days, for every calendar day.

    Only a visitor's most recent visit counts: each visit date covers the interval up to their next one.
    Intervals are aggregated by start date and length before being exploded into the dates they cover, so the
    explode scales with the number of dates rather than the number of visitors.
    """
    next_visit = F.lead("date").over(Window.partitionBy("visitor_id").orderBy("date"))
    interval_counts = (
        visits.filter("visitor_id IS NOT NULL")
        .select("visitor_id", event_date())
        .distinct()
        .select(
            "date",
            F.least(F.datediff(next_visit, "date"), F.lit(max(spans))).alias("days"),
        )
        .groupBy("date", "days")
        .agg(F.count("*").alias("visitors"))
    )
    exploded = interval_counts.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS age"
    ).selectExpr(
        "date_add(date, age) AS date",
        *(f"if(age < {span}, visitors, 0) AS users_{span}d" for span in spans),
    )
    bounds = visits.agg(
        F.to_date(F.min("ts")).alias("first"), F.to_date(F.max("ts")).alias("last")
    )
    date_spine = bounds.selectExpr(
        "explode(sequence(first, last)) AS date", "1 AS logged"
    )
    return (
        combine_measures([exploded, date_spine], ["date"])
        .filter("logged = 1")
        .drop("logged")
    )
