"""Subscription lifecycle metrics and cohort analysis. Duplicate payment rows are counted once throughout.

Windows here run over data pre-aggregated to one row per month, so large subscriptions or cohorts cannot skew them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.dates import (
    DAY_SECONDS,
    month_start,
    seconds_between,
    week_start,
)
from subtally.functions.numbers import MONEY_TOTAL, percent, sum_money
from subtally.functions.payments import is_successful
from subtally.plans.attribution import Attribution
from subtally.plans.lifecycle import (
    CONVERSION,
    RENEWAL,
    SUBSCRIPTION_KEYS,
    deals,
    history_order,
    label_payments,
)


def _value_where(condition: Column, column: str) -> Column:
    """Return ``column`` from the single row of a group that matches ``condition``."""
    return F.max(F.when(condition, F.col(column)))


def summarize_subscriptions(payments: DataFrame, attribution: Attribution) -> DataFrame:
    """Summarize each subscription's first promo, conversion, renewals, revenue and first payment's tracker."""
    deal_type = F.col("deal_type")
    subscriptions = (
        label_payments(payments, keep=["device_id", "amount"], distinct=True)
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(
            _value_where(F.col("first_promo"), "paid_at").alias("promo_at"),
            _value_where(deal_type == CONVERSION, "paid_at").alias("converted_at"),
            F.max("paid_at").alias("last_paid_at"),
            F.count("*").alias("payments"),
            F.count_if("promo").alias("promos"),
            F.count_if(deal_type == RENEWAL).alias("renewals"),
            sum_money("amount").alias("revenue"),
            F.min_by("device_id", F.struct(*history_order())).alias("device_id"),
        )
    )
    return attribution.first_install(subscriptions).select(
        *subscriptions.drop("device_id").columns, "tracker"
    )


def get_trials(payments: DataFrame, promo_cols: Sequence[str] = ()) -> DataFrame:
    """Return subscriptions whose first promo has a timestamp, with ``promo_cols`` from that payment.

    ``converted`` flags a later conversion, and ``delay_seconds`` is the time to convert, if it has a timestamp.
    """
    is_first_promo = F.col("first_promo")
    is_conversion = F.col("deal_type") == CONVERSION
    return (
        label_payments(payments, keep=promo_cols, distinct=True)
        .filter(is_first_promo | is_conversion)
        .groupBy(*SUBSCRIPTION_KEYS)
        .agg(
            _value_where(is_first_promo, "paid_at").alias("promo_at"),
            F.bool_or(is_conversion).alias("converted"),
            seconds_between(
                _value_where(is_first_promo, "paid_at"),
                _value_where(is_conversion, "paid_at"),
            ).alias("delay_seconds"),
            *(
                _value_where(is_first_promo, column).alias(column)
                for column in promo_cols
            ),
        )
        .filter("promo_at IS NOT NULL")
    )


def build_promo_cohorts(payments: DataFrame) -> DataFrame:
    """Compute total conversions, 30-day conversions and the conversion rate per weekly promo cohort and pack."""
    return (
        get_trials(payments)
        .groupBy(week_start("promo_at").alias("week_start"), "pack_id")
        .agg(
            F.count("*").alias("trials"),
            F.count_if("converted").alias("converted"),
            F.count_if(F.col("delay_seconds") <= 30 * DAY_SECONDS).alias(
                "converted_30d"
            ),
        )
        .withColumn("conversion_rate", percent("converted", "trials"))
    )


def build_retention_cohorts(payments: DataFrame, attribution: Attribution) -> DataFrame:
    """Compute monthly retention and cumulative revenue for cohorts defined by conversion month and tracker."""
    labelled_payments = label_payments(
        payments, keep=["device_id", "amount"], distinct=True
    )
    monthly_payments = (
        deals(labelled_payments, CONVERSION, RENEWAL)
        .filter("paid_at IS NOT NULL")
        .groupBy(*SUBSCRIPTION_KEYS, month_start("paid_at").alias("month"))
        .agg(
            F.sum("amount").alias("amount"),
            _value_where(F.col("deal_type") == CONVERSION, "device_id").alias("device"),
        )
    )
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEYS)
    cohort_payments = monthly_payments.select(
        "month",
        "amount",
        F.min("month").over(subscription_window).alias("cohort_month"),
        F.max("device").over(subscription_window).alias("device_id"),
    )
    cohort_keys = ["cohort_month", "tracker"]
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("month_offset")
    return (
        attribution.first_install(cohort_payments)
        .groupBy(
            *cohort_keys,
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(F.count("*").alias("paying"), sum_money("amount").alias("revenue"))
        .select(
            *cohort_keys,
            "month_offset",
            F.first("paying").over(cumulative_window).alias("cohort_size"),
            "paying",
            "revenue",
            F.sum("revenue")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("cumulative_revenue"),
        )
    )


def compute_subscriber_movements(payments: DataFrame) -> DataFrame:
    """Count active, first-time, retained, returned and lapsed payers per pack and month."""
    successful_payments = payments.dropna(
        subset=[*SUBSCRIPTION_KEYS, "paid_at"]
    ).filter(is_successful())
    active_months = successful_payments.select(
        *SUBSCRIPTION_KEYS, month_start("paid_at").alias("month")
    ).distinct()
    monthly_counts = (
        active_months.withColumn(
            "previous",
            F.lag("month").over(
                Window.partitionBy(*SUBSCRIPTION_KEYS).orderBy("month")
            ),
        )
        .groupBy("pack_id", "month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("previous")).alias("first_time"),
            F.count_if(F.add_months("previous", 1) == F.col("month")).alias("retained"),
        )
    )
    # Also emit each month's counts for the next month, where lapsed = previous month's active - retained.
    exploded_counts = monthly_counts.withColumn(
        "ahead", F.explode(F.expr("array(0, 1)"))
    )
    count_cols = ["active", "first_time", "retained"]
    return (
        exploded_counts.groupBy(
            F.add_months("month", "ahead").alias("month_start"), "pack_id"
        )
        .agg(
            *(
                F.expr(f"sum(if(ahead = 0, {column}, 0)) AS {column}")
                for column in count_cols
            ),
            F.expr("sum(if(ahead = 1, active, 0)) AS active_before"),
        )
        .filter(
            F.col("month_start")
            <= successful_payments.agg(F.to_date(F.max("paid_at"))).scalar()
        )
        .selectExpr(
            "month_start",
            "pack_id",
            *count_cols,
            "active - first_time - retained AS returned",
            "active_before - retained AS lapsed",
        )
    )
