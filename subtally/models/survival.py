"""Kaplan-Meier survival curves for full-price subscriptions.

Active subscriptions are right-censored: they stay in the risk set up to their current age and do not count as
lapsed. All window functions run over day-level aggregates, which bounds the size of their partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtally.functions.payments import is_promo, is_successful
from subtally.periods import Period
from subtally.plans.lifecycle import SUBSCRIPTION_KEYS
from subtally.vocabulary import PLACEHOLDER_EMAIL
from subtally.workspace import materialize

DEFAULT_CYCLE_DAYS = 30


def compute_survival_curves(
    payments: DataFrame, cutoff: date, grace_cycles: int = 2
) -> DataFrame:
    """Compute at-risk, lapsed and censored counts and the survival probability by pack and age in days.

    A subscription lapses ``grace_cycles`` of its pack's billing cycles after its last full-price payment. If that
    date is after ``cutoff``, the subscription is censored at ``cutoff`` instead.
    """
    observed = Period(end=Period.day(cutoff).end).select(
        payments.dropna(subset=list(SUBSCRIPTION_KEYS)), "paid_at"
    )
    full_price_payments = observed.filter(
        is_successful() & ~is_promo() & (F.col("email") != PLACEHOLDER_EMAIL)
    )
    payment_days = full_price_payments.groupBy(*SUBSCRIPTION_KEYS).agg(
        F.sort_array(F.collect_set(F.unix_date(F.to_date("paid_at")))).alias("days")
    )
    lifetimes = materialize(
        payment_days.selectExpr(
            "pack_id",
            "days[0] AS first",
            "element_at(days, -1) AS last",
            "transform(slice(days, 2, size(days)), (day, before) -> day - days[before]) AS gaps",
        )
    )

    cutoff_day = F.unix_date(F.lit(cutoff))
    lapse_day = F.col("last") + grace_cycles * F.col("cycle_days")
    counts_by_age = (
        lifetimes.groupBy("pack_id", "first", "last")
        .count()
        .join(_estimate_billing_cycles(lifetimes), "pack_id", "left")
        .fillna({"cycle_days": DEFAULT_CYCLE_DAYS})
        .groupBy(
            "pack_id",
            (F.least(lapse_day, cutoff_day) - F.col("first")).alias("age_days"),
            "cycle_days",
        )
        .agg(
            F.sum("count").alias("ended"),
            F.sum((lapse_day <= cutoff_day).cast("int") * F.col("count")).alias(
                "lapsed"
            ),
        )
    )
    window = Window.partitionBy("pack_id")
    return counts_by_age.withColumn(
        "at_risk", F.sum("ended").over(window.orderBy(F.desc("age_days")))
    ).select(
        "pack_id",
        "age_days",
        "cycle_days",
        "at_risk",
        "lapsed",
        F.expr("ended - lapsed AS censored"),
        F.product(F.expr("1 - lapsed / at_risk"))
        .over(window.orderBy("age_days"))
        .alias("survival"),
    )


def _estimate_billing_cycles(lifetimes: DataFrame) -> DataFrame:
    """Estimate each pack's ``cycle_days`` as the lower median gap between payments, using a histogram of gaps."""
    window = Window.partitionBy("pack_id")
    gap_histogram = (
        lifetimes.select("pack_id", F.explode("gaps").alias("gap"))
        .groupBy("pack_id", "gap")
        .count()
    )
    reaches_median = 2 * F.sum("count").over(window.orderBy("gap")) >= F.sum(
        "count"
    ).over(window)
    upper_half = gap_histogram.withColumn("past_half", reaches_median).filter(
        "past_half"
    )
    return upper_half.groupBy("pack_id").agg(F.min("gap").alias("cycle_days"))
