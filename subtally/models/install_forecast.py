"""Forecast daily installs per channel using a linear trend with multiplicative weekday seasonality.

Low-volume channels are noisy, so each channel's trend and weekday factors are shrunk towards estimates pooled
across channels, with stronger shrinkage for fewer installs. Fitting uses only aggregations, regardless of the
number of channels, and each window partition holds just one channel's weekdays.

All days since a channel's first install are used, weighted by recency. An isolated old event, and the long run of
zero-install days it adds before the real history, therefore has little effect on the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.text import normalize_text
from subtally.functions.traffic import event_date, is_organic_publisher
from subtally.plans.campaigns import INSTALL, events_of_kind
from subtally.sinks.tables import publish_table
from subtally.workspace import materialize

# Prior precisions, assuming between-channel standard deviations of 5% for weekday factors and 0.2% for daily growth.
_WEEKDAY_PRIOR = 1 / 0.05**2
_GROWTH_PRIOR = 1 / 0.002**2
# Gaussian time decay: an observation's weight drops to 1/e at this age in days.
_DECAY_DAYS = 45


def forecast_installs(
    ad_events: DataFrame, start_date: date, output_path: str, horizon_days: int = 14
) -> DataFrame:
    """Publish the ``forecast`` from ``start_date`` onwards with actuals, and its ``error`` metrics.

    The model is fitted on earlier installs only. Its error is compared with a naive baseline repeating the last week.
    """
    series = materialize(build_daily_series(ad_events, start_date, horizon_days))
    history = series.filter("day < 0").withColumn(
        "weight", F.exp(-((F.col("day") / _DECAY_DAYS) ** 2))
    )
    future = series.filter("day >= 0")
    weekday_factors = _estimate_weekday_factors(history)
    forecast = (
        future.join(_fit_trends(history), "channel")
        .join(weekday_factors, ["channel", "weekday"], "left")
        .selectExpr(
            "channel",
            "date",
            "actual",
            "greatest(level * (1 + growth * (day - middle)) * coalesce(factor, 1), 0) AS forecast",
            "coalesce(last_week, 0) AS last_week",
        )
    )
    forecast = publish_table(forecast, f"{output_path}/forecast")
    error_metrics = forecast.selectExpr(
        "sum(actual) AS installs",
        "sum(abs(forecast - actual)) AS absolute_error",
        "sum(abs(last_week - actual)) AS last_week_absolute_error",
    )
    publish_table(error_metrics, f"{output_path}/error")
    return forecast.drop("last_week")


def build_daily_series(
    ad_events: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Count distinct installing devices per day since each known channel began; ``day`` is 0 on ``start_date``."""
    channel = F.when(is_organic_publisher("publisher"), "organic").otherwise(
        normalize_text("publisher")
    )
    installs = events_of_kind(ad_events, INSTALL).select(
        channel.alias("channel"), event_date(), "device_id"
    )
    date_spine = (
        installs.filter(F.col("date") < start_date)
        .groupBy("channel")
        .agg(
            F.explode(
                F.sequence(
                    F.min("date"), F.lit(start_date + timedelta(days=horizon_days - 1))
                )
            ).alias("date")
        )
    )
    daily_counts = installs.groupBy("channel", "date").agg(
        F.count_distinct("device_id").alias("actual")
    )
    return (
        date_spine.join(daily_counts, ["channel", "date"], "left")
        .fillna({"actual": 0})
        .withColumns(
            {"day": F.datediff("date", F.lit(start_date)), "weekday": F.weekday("date")}
        )
    )


def _estimate_weekday_factors(history: DataFrame) -> DataFrame:
    window = Window.partitionBy("channel")
    weekday_stats = (
        history.groupBy("channel", "weekday")
        .agg(
            F.expr("sum(weight * actual) AS seen"),
            F.sum("weight").alias("days"),
            F.max_by("actual", "day").alias("last_week"),
        )
        .withColumn(
            "expected",
            F.col("days") * F.sum("seen").over(window) / F.sum("days").over(window),
        )
    )
    pooled_factors = weekday_stats.groupBy("weekday").agg(
        F.expr("(sum(seen) + 1) / (sum(expected) + 1) AS pooled")
    )
    factor = (F.col("seen") + F.col("pooled") * _WEEKDAY_PRIOR) / (
        F.col("expected") + _WEEKDAY_PRIOR
    )
    # Safe to broadcast: the pooled factors have only one row per weekday.
    joined = weekday_stats.join(F.broadcast(pooled_factors), "weekday")
    return joined.select("channel", "weekday", "last_week", factor.alias("factor"))


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit each channel's ``level`` at its weighted mean day (``middle``) and its relative daily ``growth``."""
    terms = {
        "level": "actual",
        "middle": "day",
        "product": "actual * day",
        "square": "pow(day, 2)",
    }
    weighted_means = history.groupBy("channel").agg(
        F.sum("weight").alias("days"),
        *(
            F.expr(f"sum(weight * {term}) / sum(weight) AS {name}")
            for name, term in terms.items()
        ),
    )
    trend_stats = weighted_means.selectExpr(
        "*",
        "days * (product - level * middle) AS rise",
        "days * level * (square - middle * middle) AS evidence",
    )
    pooled_growth = trend_stats.agg(
        F.sum("rise") / (F.sum("evidence") + _GROWTH_PRIOR)
    ).scalar()
    growth = (F.col("rise") + pooled_growth * _GROWTH_PRIOR) / (
        F.col("evidence") + _GROWTH_PRIOR
    )
    return trend_stats.select("channel", "level", "middle", growth.alias("growth"))
