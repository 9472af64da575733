"""Attribution audit and cohort payback. Both need install timestamps, which the install log does not include."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from subtally.functions.dates import month_start
from subtally.functions.numbers import MONEY_TOTAL, sum_money
from subtally.functions.payments import has_valid_device_id, is_successful
from subtally.operators.merge import first_per_key
from subtally.operators.skew import find_hot_keys, salted_join, split_hot_rows
from subtally.operators.totals import combine_measures
from subtally.plans.attribution import (
    DEVICE_KEYS,
    get_device_installs,
    tracker_or_unknown,
)
from subtally.workspace import materialize

_COHORT_KEYS = ["tracker", "cohort_month"]


def audit_install_timing(
    payments: DataFrame, installs: DataFrame, install_times: DataFrame
) -> DataFrame:
    """Aggregate successful payments and revenue by month, credited tracker, prior tracker and ``outcome``.

    Reports credit a device's first logged install. A payment's prior install is the device's earliest install, unless it
    is later than the payment. The outcome is ``undated`` if the credited install has no timestamp, ``paid_before_install``
    if there is no prior install, ``confirmed`` if both are the same install, and ``earlier_install`` otherwise.
    """
    dated_install = F.when(
        F.isnotnull("installed_at"), F.struct("installed_at", "install_seq", "tracker")
    )
    agg_exprs = F.min(F.struct("install_seq", "installed_at", "tracker")).alias(
        "credited"
    ), F.min(dated_install).alias("earliest")
    devices = (
        _join_install_times(installs, install_times)
        .groupBy(*DEVICE_KEYS)
        .agg(*agg_exprs)
    )
    prior_install = F.when(
        F.col("earliest.installed_at") <= F.col("paid_at"), F.col("earliest")
    )
    outcome = (
        F.when(F.isnull("credited.installed_at"), "undated")
        .when(prior_install.isNull(), "paid_before_install")
        .when(
            prior_install["install_seq"] == F.col("credited.install_seq"), "confirmed"
        )
        .otherwise("earlier_install")
    )
    grouped = _get_device_payments(devices, payments).groupBy(
        month_start("paid_at").alias("month_start"),
        F.col("credited.tracker").alias("credited_tracker"),
        prior_install["tracker"].alias("prior_tracker"),
        outcome.alias("outcome"),
    )
    return grouped.agg(
        F.count("*").alias("payments"), sum_money("amount").alias("revenue")
    )


def compute_payback(
    payments: DataFrame, installs: DataFrame, install_times: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute device count, spend and monthly gross revenue for each tracker's monthly acquisition cohorts.

    A device is acquired at its earliest install, and its revenue counts from then on. ``payback_month`` is the first month
    in which a cohort's cumulative revenue covers its spend. ``tracker_payback_month`` is the first in which revenue across
    all of a tracker's cohorts covers its all-time spend. Each is null if payback is never reached or there is no spend.
    """
    dated_installs = _join_install_times(installs, install_times).filter(
        has_valid_device_id() & F.isnotnull("installed_at")
    )
    acquisitions = first_per_key(
        dated_installs, DEVICE_KEYS, ["installed_at", "install_seq"]
    )
    acquisitions = materialize(
        acquisitions.withColumn("cohort_month", month_start("installed_at")).drop(
            "install_seq"
        )
    )
    charges = spend.filter("date IS NOT NULL").distinct()
    charges = charges.select(
        tracker_or_unknown().alias("tracker"),
        month_start("date").alias("cohort_month"),
        "amount",
    )
    post_install_payments = _get_device_payments(acquisitions, payments).filter(
        "paid_at >= installed_at"
    )
    amount = F.col("amount").cast(MONEY_TOTAL)
    first_month = F.col("cohort_month").alias("month")
    measure_dfs = [
        acquisitions.select(
            *_COHORT_KEYS, first_month, F.lit(1).cast("bigint").alias("devices")
        ),
        charges.select(*_COHORT_KEYS, first_month, amount.alias("spend")),
        post_install_payments.select(
            *_COHORT_KEYS,
            month_start("paid_at").alias("month"),
            amount.alias("revenue"),
        ),
    ]
    # Window partitions are bounded: each tracker has at most one row per (cohort_month, month).
    cohort_window = Window.partitionBy(*_COHORT_KEYS)
    tracker_window = Window.partitionBy("tracker")
    monthly_totals = combine_measures(measure_dfs, [*_COHORT_KEYS, "month"]).select(
        *_COHORT_KEYS,
        "month",
        F.sum("devices").over(cohort_window).alias("devices"),
        F.sum("spend").over(cohort_window).cast(MONEY_TOTAL).alias("spend"),
        "revenue",
        F.sum("revenue")
        .over(cohort_window.orderBy("month"))
        .cast(MONEY_TOTAL)
        .alias("cumulative_revenue"),
        _month_if_paid_back(cohort_window).alias("payback_month"),
        _month_if_paid_back(tracker_window).alias("tracker_payback_month"),
    )
    payback_windows = {
        "payback_month": cohort_window,
        "tracker_payback_month": tracker_window,
    }
    return monthly_totals.withColumns(
        {name: F.min(name).over(window) for name, window in payback_windows.items()}
    )


def _month_if_paid_back(window: WindowSpec) -> Column:
    total_spend = F.sum("spend").over(window)
    cumulative_revenue = F.sum("revenue").over(window.orderBy("month"))
    return F.when(
        (total_spend > 0) & (cumulative_revenue >= total_spend), F.col("month")
    )


def _join_install_times(installs: DataFrame, install_times: DataFrame) -> DataFrame:
    joined = get_device_installs(installs).join(install_times, "install_seq", "left")
    return joined.select(
        *DEVICE_KEYS,
        "install_seq",
        "installed_at",
        tracker_or_unknown().alias("tracker"),
    )


def _get_device_payments(devices: DataFrame, payments: DataFrame) -> DataFrame:
    """Join devices to their distinct successful, dated payments. Deduplication shares the join's shuffle."""
    valid_payments = payments.filter(is_successful()).select(
        "payment_id", *DEVICE_KEYS, "paid_at", "amount"
    )
    valid_payments = valid_payments.dropna(subset=[*DEVICE_KEYS, "paid_at"])
    hot_keys = find_hot_keys(payments, DEVICE_KEYS)
    cold_rows, hot_rows = split_hot_rows(
        valid_payments, DEVICE_KEYS, distinct=True, hot=hot_keys
    )
    return salted_join(
        cold_rows if hot_rows is None else cold_rows.unionByName(hot_rows),
        devices,
        DEVICE_KEYS,
        "inner",
        hot_keys,
    )
