"""Payment data quality checks: dropped rows, failure streaks, double charges and billing reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.dates import seconds_between
from subtally.functions.numbers import sum_money
from subtally.functions.payments import is_successful
from subtally.operators.merge import last_per_key
from subtally.operators.ordered import CountBefore, LastBefore, with_running_aggregates
from subtally.plans.lifecycle import SUBSCRIPTION_KEYS
from subtally.vocabulary import BILLING_APP_IDS, PLACEHOLDER_EMAIL

# Columns required by the conversion reports, in the order they are checked.
_OUTCOME_IF_NULL = {
    "email": "no_email",
    "pack_id": "no_pack_id",
    "paid_at": "no_date",
    "pack_name": "no_pack_name",
    "device_id": "no_device",
}


def audit_dropped_payments(payments: DataFrame) -> DataFrame:
    """Total rows, duplicates and amounts per export by the first reason a payment is excluded from reports."""
    outcome = F.when(~is_successful(), "not_successful")
    for column, reason in _OUTCOME_IF_NULL.items():
        outcome = outcome.when(F.isnull(column), reason)
    return payments.groupBy(
        "exported_on", outcome.otherwise("usable").alias("outcome")
    ).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("payment_id")).alias("repeated_rows"),
        sum_money("amount").alias("amount"),
    )


def find_failure_streaks(payments: DataFrame) -> DataFrame:
    """Find each subscription's streaks of consecutive failed attempts and the success that ended each, if any.

    Attempts are grouped by their count of preceding successes, which identifies a streak and its recovery.
    """
    is_success = F.col("success")
    attempts = payments.dropna(subset=[*SUBSCRIPTION_KEYS, "paid_at"]).select(
        *SUBSCRIPTION_KEYS,
        "paid_at",
        "payment_id",
        "cancel_reason",
        "amount",
        is_successful().alias("success"),
    )
    return (
        with_running_aggregates(
            attempts,
            SUBSCRIPTION_KEYS,
            ["paid_at", "payment_id"],
            {"successes": CountBefore(is_success)},
            distinct=True,
        )
        .groupBy(*SUBSCRIPTION_KEYS, "successes")
        .agg(
            F.min(F.struct("paid_at", "payment_id", "cancel_reason")).alias("first"),
            F.count_if(~is_success).alias("attempts"),
            F.max(F.when(is_success, F.col("paid_at"))).alias("recovered_at"),
            F.max(F.when(is_success, F.col("amount"))).alias("recovered_amount"),
        )
        .filter("attempts > 0")
        .selectExpr(
            "first.payment_id",
            *SUBSCRIPTION_KEYS,
            "first.paid_at AS failed_at",
            "first.cancel_reason",
            "attempts",
            "recovered_at",
            "recovered_amount",
        )
    )


def find_double_charges(payments: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Find successful payments that repeat the amount of their subscription's previous one in ``within_seconds``.

    Labelling ignores time gaps, so such a payment counts as a renewal unless it is detected and refunded. Many users
    share the placeholder e-mail, so their payments are also keyed by subscription ID and excluded if it is null.
    """
    is_guest = F.col("email") == PLACEHOLDER_EMAIL
    valid_payments = payments.dropna(subset=[*SUBSCRIPTION_KEYS, "paid_at"]).filter(
        ~is_guest | F.isnotnull("subscription_id")
    )
    charges = valid_payments.filter(is_successful()).select(
        "payment_id",
        *SUBSCRIPTION_KEYS,
        "paid_at",
        "amount",
        F.isnotnull("refund").alias("refunded"),
        F.when(is_guest, F.col("subscription_id")).alias("guest"),
    )
    lag_step = {
        "previous": LastBefore(F.struct("payment_id", "paid_at", "amount", "refunded"))
    }
    return (
        with_running_aggregates(
            charges,
            [*SUBSCRIPTION_KEYS, "guest"],
            ["paid_at", "payment_id"],
            lag_step,
            distinct=True,
        )
        .withColumn("gap_seconds", seconds_between("previous.paid_at", "paid_at"))
        .filter(
            (F.col("gap_seconds") <= within_seconds)
            & (F.col("amount") == F.col("previous.amount"))
        )
        .selectExpr(
            *charges.drop("refunded", "guest").columns,
            "previous.payment_id AS previous_payment_id",
            "gap_seconds",
            "refunded OR previous.refunded AS either_refunded",
        )
    )


def reconcile_billing(
    billing: DataFrame, payments: DataFrame, app_ids: Sequence[int] = BILLING_APP_IDS
) -> DataFrame:
    """Compare each order's latest billing record with the exported payment.

    Billing retains only recent weeks, so a payment is flagged ``not_billed`` only within the records' date range.
    """
    records = billing.filter(
        F.col("app_id").isin(*app_ids) & F.col("order_id").isNotNull()
    )
    orders = last_per_key(
        records.selectExpr("order_id AS payment_id", "id", "price", "created_date"),
        ["payment_id"],
        ["id"],
        records=F.count("*"),
    )
    date_range = orders.selectExpr(
        "struct(min(created_date) AS first, max(created_date) AS last)"
    ).scalar()
    exported_payments = payments.selectExpr(
        "payment_id", "amount", "paid_at", "1 AS exported"
    ).dropDuplicates(["payment_id"])
    outcome = (
        F.when(F.isnull("exported"), "not_exported")
        .when(F.isnull("records"), "not_billed")
        .when(F.expr("price <=> amount"), "matched")
        .otherwise("amount_differs")
    )
    return (
        orders.join(exported_payments, "payment_id", "full")
        .filter(
            F.isnotnull("records")
            | F.col("paid_at").between(date_range["first"], date_range["last"])
        )
        .select(
            "payment_id",
            "price",
            "amount",
            F.expr("coalesce(records, 0) AS records"),
            outcome.alias("outcome"),
        )
    )
