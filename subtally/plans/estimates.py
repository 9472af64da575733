"""Sketch-based approximations of metrics whose exact computation would shuffle every payer or visitor."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import month_start, week_start
from subtally.functions.payments import is_successful
from subtally.functions.traffic import event_date, is_organic_source
from subtally.periods import Period
from subtally.plans.attribution import Attribution
from subtally.plans.cohorts import get_trials

# 2^14 registers give a standard error of 0.8% in at most 16 KiB per sketch.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Pre-aggregate frequency sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def build_daily_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct visitors per day and traffic type."""
    traffic = F.when(is_organic_source("source"), "organic").otherwise("non_organic")
    return (
        visits.filter("visitor_id IS NOT NULL")
        .groupBy(event_date(), traffic.alias("traffic"))
        .agg(F.hll_sketch_agg("visitor_id", _SKETCH_BITS).alias("sketch"))
    )


def _estimate_distinct_count() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))


def _with_all_traffic_rows(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("traffic", F.explode(F.array("traffic", F.lit("all"))))


def estimate_calendar_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per day, week and month by merging the daily sketches."""
    periods = F.create_map(
        F.lit("day"),
        F.col("date"),
        F.lit("week"),
        week_start("date"),
        F.lit("month"),
        month_start("date"),
    )
    return (
        _with_all_traffic_rows(sketches)
        .select(F.explode(periods).alias("grain", "period_start"), "traffic", "sketch")
        .groupBy("grain", "period_start", "traffic")
        .agg(_estimate_distinct_count().alias("users"))
    )


def estimate_period_reach(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct visitors over a date range by merging the daily sketches."""
    period_sketches = _with_all_traffic_rows(period.select(sketches, "date"))
    return period_sketches.groupBy("traffic").agg(
        _estimate_distinct_count().alias("users")
    )


def estimate_tracker_payers(payments: DataFrame, attribution: Attribution) -> DataFrame:
    """Estimate distinct payers by month and first-install tracker. A null marks the total across that dimension."""
    successful_payments = (
        payments.dropna(subset=["email", "paid_at"])
        .filter(is_successful())
        .select(
            month_start("paid_at").alias("month_start"),
            F.xxhash64("email").alias("payer"),
            "device_id",
        )
    )
    return (
        attribution.first_install(successful_payments)
        .groupBy("month_start", "tracker")
        .agg(F.hll_sketch_agg("payer", _SKETCH_BITS).alias("sketch"))
        .cube("month_start", "tracker")
        .agg(_estimate_distinct_count().alias("payers"))
        .filter("payers > 0")
    )


def estimate_conversion_delays(payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from first promo to conversion per pack, in seconds."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        get_trials(payments)
        .filter("delay_seconds IS NOT NULL")
        .groupBy("pack_id")
        .agg(
            F.count("*").alias("conversions"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    payments: DataFrame,
    min_share: float = 0.01,
    fields: Sequence[str] = ("email", "device_id"),
) -> DataFrame:
    """Find values of ``fields`` that occur in at least ``min_share`` of all rows, using one pass and fixed memory.

    The count error is less than a quarter of the threshold, so there are no false negatives and no value below half
    of the threshold is returned.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    partial_sketches = payments.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate({field}, {max_items_tracked}) AS {field}")
            for field in fields
        ),
    )
    # Group by a constant so that empty input, which has no sketches to merge, produces no rows.
    merged_sketches = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        *(
            F.expr(f"approx_top_k_combine({field}, {max_items_tracked}) AS {field}")
            for field in fields
        ),
    )
    top_k_entries = ", ".join(
        f"'{field}', approx_top_k_estimate({field}, {top_k})" for field in fields
    )
    return (
        merged_sketches.selectExpr(
            "rows", f"explode(map({top_k_entries})) AS (field, top)"
        )
        .selectExpr("rows", "field", "inline(top) AS (value, estimated_rows)")
        .filter(
            F.isnotnull("value")
            & (F.col("estimated_rows") >= F.col("rows") * (0.75 * min_share))
        )
        .drop("rows")
    )
