"""Revenue reports by tracker and period, built from payments joined to their attributed trackers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import month_start, week_range
from subtally.functions.numbers import MONEY_TOTAL, sum_money
from subtally.functions.payments import is_successful, payment_label
from subtally.operators.merge import first_per_key, join_null_safe
from subtally.operators.totals import combine_measures
from subtally.periods import Grain
from subtally.plans.attribution import Attribution, weighted_sum, attribution_weight
from subtally.plans.lifecycle import CONVERSION, PROMO, RENEWAL, deals, label_payments

TRACKER_PERIOD_KEYS = ("period_start", "tracker")


def compute_tracker_totals(
    attributed: DataFrame, grain: Grain, *extra_group_cols: str
) -> DataFrame:
    """Aggregate gross ``revenue``, ``payments`` and distinct ``payers`` by period and tracker.

    Rows with a null ``paid_at`` or ``tracker`` are dropped.
    """
    weight = attribution_weight(attributed)
    return (
        attributed.dropna(subset=["paid_at", "tracker"])
        .groupBy(grain.start("paid_at"), "tracker", *extra_group_cols)
        .agg(
            weighted_sum("amount", weight).alias("revenue"),
            F.sum(weight).alias("payments"),
            F.count_distinct("email").alias("payers"),
        )
    )


def pivot_by_deal_type(totals: DataFrame) -> DataFrame:
    """Pivot :func:`compute_tracker_totals` output grouped by ``deal_type`` to one row per period and tracker."""
    conversions = deals(totals, CONVERSION).selectExpr(
        *TRACKER_PERIOD_KEYS, "revenue AS conversion_revenue", "payers"
    )
    renewals = deals(totals, RENEWAL).selectExpr(
        *TRACKER_PERIOD_KEYS, "revenue AS renewal_revenue", "payments AS renewals"
    )
    return combine_measures([conversions, renewals], TRACKER_PERIOD_KEYS)


def deduplicate_all_time(attributed: DataFrame) -> DataFrame:
    """Deduplicate conversions by payer, device, tracker and amount across all periods, keeping the lowest pack ID."""
    dedup_keys = ["email", "device_id", "tracker", "amount"]
    return first_per_key(
        attributed.select(*dedup_keys, "pack_id", "paid_at"), dedup_keys, ["pack_id"]
    )


def deduplicate_per_period(attributed: DataFrame, grain: Grain) -> DataFrame:
    """Deduplicate payments by period, payer, device, tracker and amount, truncating ``paid_at`` to the period start."""
    truncated = attributed.select(
        grain.start("paid_at").alias("paid_at"),
        "email",
        "device_id",
        "tracker",
        "amount",
    )
    return truncated.distinct()


def build_ledger_entries(attributed: DataFrame) -> DataFrame:
    """Return each attributed payment with its week and label. Undated payments are kept with a null week."""
    week = week_range("paid_at").alias("week_range")
    return attributed.select(
        week, "payment_id", "paid_at", "tracker", payment_label().alias("label")
    )


def count_entries_by_week(entries: DataFrame) -> DataFrame:
    """Count ledger entries per week."""
    return entries.groupBy("week_range").agg(F.count("*").alias("week_rows"))


def join_weekly_counts(entries: DataFrame, weekly_counts: DataFrame) -> DataFrame:
    """Join each entry to its week's count. ``weekly_counts`` has one row per week, so it is safe to broadcast."""
    return join_null_safe(entries, F.broadcast(weekly_counts), ["week_range"])


def compute_net_revenue(payments: DataFrame, attribution: Attribution) -> DataFrame:
    """Compute gross, refunded and net revenue by month, pack and first-install tracker, with subtotals.

    Refunds are assigned to the month of the original payment. Distinct payers are counted separately at each
    rollup level.
    """
    successful_payments = (
        payments.dropna(subset=["paid_at", "pack_name"])
        .filter(is_successful())
        .withColumn("month_start", month_start("paid_at"))
        .select(
            "payment_id",
            "month_start",
            "pack_name",
            "email",
            "device_id",
            "amount",
            "refund_amount",
        )
        .distinct()
    )
    rollup_cols = ["month_start", "pack_name", "tracker"]
    totals = (
        attribution.first_install(successful_payments.drop("payment_id"))
        .rollup(*rollup_cols)
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'tracker', 'pack', 'month', 'all') AS level"
            ),
            F.count("*").alias("payments"),
            F.count_distinct("email").alias("payers"),
            sum_money("amount").alias("gross"),
            sum_money("refund_amount").alias("refunded"),
        )
        .filter("payments > 0")
    )
    net = F.expr("gross - refunded").cast(MONEY_TOTAL).alias("net")
    return totals.select(
        "level", *rollup_cols, "payments", "payers", "gross", "refunded", net
    )


def compute_refund_adjusted_conversions(
    payments: DataFrame, attribution: Attribution
) -> DataFrame:
    """Compute conversions and their revenue by month and first-install tracker, before and after refunds.

    ``kept`` counts conversions that were not fully refunded; a partial refund only reduces revenue. Refunds do not
    affect labels and are assigned to the month of the original payment. Duplicate rows and undated conversions are
    dropped.
    """
    labelled = label_payments(
        payments, keep=["device_id", "amount", "refund_amount"], distinct=True
    )
    is_fully_refunded = F.expr(
        "refund_amount > 0 AND refund_amount >= amount"
    ).eqNullSafe(True)
    totals = (
        attribution.first_install(
            deals(labelled, CONVERSION).dropna(subset=["paid_at"])
        )
        .groupBy(month_start("paid_at").alias("month_start"), "tracker")
        .agg(
            F.count("*").alias("conversions"),
            F.count_if(~is_fully_refunded).alias("kept"),
            sum_money("amount").alias("gross"),
            sum_money("refund_amount").alias("refunded"),
        )
    )
    return totals.withColumn("net", F.expr("gross - refunded").cast(MONEY_TOTAL))


def build_install_funnel(payments: DataFrame, attribution: Attribution) -> DataFrame:
    """Count the devices that installed, took a promo, converted and renewed, by first-install tracker."""
    stages = {
        "promo_devices": PROMO,
        "converted_devices": CONVERSION,
        "renewed_devices": RENEWAL,
    }
    deal_type = F.col("deal_type")
    paying_devices = (
        label_payments(payments, keep=["device_id", "amount"], distinct=True)
        .groupBy("device_id")
        .agg(
            *(
                F.bool_or(deal_type == label).alias(stage)
                for stage, label in stages.items()
            ),
            F.sum(F.when(deal_type.isin(CONVERSION, RENEWAL), F.col("amount"))).alias(
                "amount"
            ),
        )
    )
    return (
        attribution.devices()
        .join(paying_devices, "device_id", "left")
        .groupBy("tracker")
        .agg(
            F.count("*").alias("devices"),
            *(F.count_if(stage).alias(stage) for stage in stages),
            sum_money("amount").alias("revenue"),
        )
    )
