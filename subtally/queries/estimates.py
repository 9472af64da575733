"""Queries based on sketches and ML models. Their results are approximate, so they have no reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs.acquisition import refresh_visitor_sketches
from subtally.models import (
    churn,
    install_forecast,
    promo_conversion,
    segments,
    source_removal,
)
from subtally.periods import Period
from subtally.plans import estimates
from subtally.plans.attribution import Attribution
from subtally.sources.tables import read_table, read_tables
from subtally.workspace import create_scratch_folder

_SPRING_PROMOS = Period(date(2025, 3, 1), date(2025, 5, 15))


def approx_visitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organic, non-organic and total visitors per day, week and month from stored daily sketches."""
    visits = read_table(spark, data_dir, "visits")
    return estimates.estimate_calendar_reach(
        refresh_visitor_sketches(visits, create_scratch_folder(spark))
    )


def approx_tracker_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers by month and tracker, without double-counting payers in the totals."""
    payments, installs = read_tables(spark, data_dir, "payments", "installs")
    return estimates.estimate_tracker_payers(payments, Attribution(installs, payments))


def approx_conversion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from first promo to full-price conversion, per pack."""
    return estimates.estimate_conversion_delays(read_table(spark, data_dir, "payments"))


def approx_placeholder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholder keys: emails and device IDs that are too frequent to belong to one person."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "payments"))


def source_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's attribution share for the video goal from its removal effect."""
    return source_removal.compute_removal_effects(read_table(spark, data_dir, "visits"))


def promo_conversion_model(
    spark: SparkSession, data_dir: str, scored: Period = _SPRING_PROMOS
) -> DataFrame:
    """Predict the conversion probability of each promo user in the ``scored`` period, training on earlier users."""
    payments, installs = read_tables(spark, data_dir, "payments", "installs")
    return promo_conversion.score_promo_takers(
        payments, installs, scored, create_scratch_folder(spark)
    )


def renewal_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict the churn probability of each subscriber who is active at ``cutoff``."""
    payments, installs = read_tables(spark, data_dir, "payments", "installs")
    return churn.score_subscribers(
        payments, installs, cutoff, create_scratch_folder(spark)
    )


def daily_install_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 16)
) -> DataFrame:
    """Return two weeks of forecast and actual daily installs for organic traffic and each paid publisher."""
    ad_events = read_table(spark, data_dir, "ad_events")
    return install_forecast.forecast_installs(
        ad_events, first_day, create_scratch_folder(spark)
    )


def payer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 30)
) -> DataFrame:
    """Group payers into five segments by recency, frequency and monetary value (RFM) of payments before ``as_of``."""
    return segments.segment_payers(
        read_table(spark, data_dir, "payments"), as_of, create_scratch_folder(spark)
    )
