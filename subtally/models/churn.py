"""Churn prediction for active subscribers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.payments import is_promo, is_successful
from subtally.models import scoring
from subtally.operators.skew import distinct_by_key
from subtally.plans.attribution import Attribution
from subtally.plans.lifecycle import SUBSCRIPTION_KEYS
from subtally.workspace import materialize

# Active: paid within the active window before the cutoff. Churned: no payment in the churn window that follows.
ACTIVE_WINDOW_DAYS = 35
CHURN_WINDOW_DAYS = 45

FEATURES = {
    "pack": "pack_id",
    "platform": "last_paid.platform",
    "tracker": "tracker",
    "on_promo": "last_paid.promo",
    "tenure": "least(payments, 8)",
    "failing": "last_attempt_at > last_paid.paid_at",
    "idle_weeks": "idle_days div 7",
    # Billing cycles vary by pack, so the same idle time can signal churn for one pack and be normal for another.
    "pack_idle_weeks": "concat(pack_id, ':', idle_days div 8)",
    "promo_idle_weeks": "concat(last_paid.promo, ':', idle_days div 8)",
}


def score_subscribers(
    payments: DataFrame,
    installs: DataFrame,
    cutoff: date,
    output_path: str,
    num_train_cutoffs: int = 4,
) -> DataFrame:
    """Score the churn risk of subscribers who are active at the start of ``cutoff``.

    The model is trained on snapshots at earlier cutoffs. The latest snapshot's label window closes just as
    ``cutoff`` begins, so later payments cannot leak into training.
    """
    train_cutoffs = [
        cutoff - timedelta(days=CHURN_WINDOW_DAYS + ACTIVE_WINDOW_DAYS * i)
        for i in range(num_train_cutoffs)
    ]
    subscribers = Attribution(installs, payments).first_install(
        get_active_subscribers(payments, [cutoff, *train_cutoffs])
    )
    features = {name: F.expr(expr) for name, expr in FEATURES.items()}
    examples = materialize(
        scoring.with_categorical_features(subscribers, features).select(
            *SUBSCRIPTION_KEYS, "churned", "cutoff", *FEATURES
        )
    )
    model = scoring.train(
        examples.filter(F.col("cutoff") < cutoff), list(FEATURES), "churned"
    )
    scores = scoring.score(model, examples.filter(F.col("cutoff") == cutoff)).drop(
        "cutoff", *FEATURES
    )
    return scoring.publish_scores(model, scores, "churned", output_path)


def get_active_subscribers(payments: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the point-in-time state and ``churned`` label of each active subscription at each cutoff.

    All cutoffs are aggregated in a single pass, which avoids replicating payment attempts per cutoff.
    """
    day_offset = F.datediff("paid_at", F.lit(max(cutoffs)))
    is_paid = is_successful()
    payment = F.struct(
        "paid_at", "payment_id", is_promo().alias("promo"), "platform", "device_id"
    )
    # Failed attempts and payments on or after the latest cutoff need only a timestamp, not the payment details.
    attempts = (
        payments.dropna(subset=[*SUBSCRIPTION_KEYS, "paid_at"])
        .filter(day_offset < CHURN_WINDOW_DAYS)
        .select(
            *SUBSCRIPTION_KEYS,
            "paid_at",
            F.when(is_paid & (day_offset < 0), payment).alias("payment"),
            is_paid.alias("paid"),
        )
    )
    snapshots = F.array(*map(_subscription_state_at, cutoffs)).alias("standings")
    return (
        distinct_by_key(
            attempts,
            SUBSCRIPTION_KEYS,
            lambda df: df.groupBy(*SUBSCRIPTION_KEYS).agg(snapshots),
        )
        .select(*SUBSCRIPTION_KEYS, F.inline("standings"))
        .filter(F.col("last_paid").isNotNull())
        .selectExpr(
            "*",
            "last_paid.device_id",
            "datediff(cutoff, last_paid.paid_at) AS idle_days",
        )
    )


def _subscription_state_at(cutoff: date) -> Column:
    """Aggregate a subscription's payment attempts for one cutoff; ``last_paid`` is null if it is inactive then."""
    day_offset = F.datediff("paid_at", F.lit(cutoff))
    is_paid = F.col("paid")
    return F.struct(
        F.lit(cutoff).alias("cutoff"),
        F.max(
            F.when(day_offset.between(-ACTIVE_WINDOW_DAYS, -1), F.col("payment"))
        ).alias("last_paid"),
        F.max(F.when(day_offset < 0, F.col("paid_at"))).alias("last_attempt_at"),
        F.count_if(is_paid & (day_offset < 0)).alias("payments"),
        (~F.bool_or(is_paid & day_offset.between(0, CHURN_WINDOW_DAYS - 1))).alias(
            "churned"
        ),
    )
