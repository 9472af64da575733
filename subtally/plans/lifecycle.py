"""Labelling of payments by subscription lifecycle stage.

A subscription is keyed by email and pack. Its history is its successful payments ordered by time (nulls last),
then by payment ID. Promos are labelled ``promo``, the conversion payment selected by the policy ``full``,
subsequent autopays ``repeat``, and everything else ``other``. A later promo does not reset the lifecycle.

Each label depends on the full preceding history, so filter by date only after labelling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.numbers import sum_money
from subtally.functions.payments import is_autopay, is_primary, is_promo, is_successful
from subtally.operators.ordered import AnyBefore, CountBefore, with_running_aggregates
from subtally.operators.skew import HotKeys, find_hot_keys, salted_join

SUBSCRIPTION_KEYS = ("email", "pack_id")
PROMO = "promo"
CONVERSION = "full"
RENEWAL = "repeat"
OTHER = "other"

# Columns required for labelling, and additional columns used by most reports.
HISTORY_COLUMNS = (
    *SUBSCRIPTION_KEYS,
    "payment_id",
    "paid_at",
    "promo",
    "autopay",
    "primary",
)
REPORT_COLUMNS = ("pack_name", "device_id", "amount")


class Policy(Enum):
    """Rule for selecting the conversion payment in a subscription's history.

    ``AFTER_PROMO``: the first autopay after a promo.
    ``FIRST_AUTOPAY``: the first autopay.
    ``PROMO_OR_PRIMARY``: the first payment that is an autopay after a promo or a manual purchase with no prior promo.
    """

    AFTER_PROMO = "after_promo"
    FIRST_AUTOPAY = "first_autopay"
    PROMO_OR_PRIMARY = "promo_or_primary"

    def qualifies(self) -> Column:
        """Return a predicate matching conversion candidates; the first match in a history is the conversion."""
        autopay = F.col("autopay")
        had_promo = F.col("_had_promo")
        if self is Policy.FIRST_AUTOPAY:
            return autopay
        if self is Policy.AFTER_PROMO:
            return autopay & had_promo
        return F.when(had_promo, autopay).otherwise(F.col("primary"))


def history_order() -> list[Column | str]:
    """Return the ascending sort keys for a subscription's history."""
    return [F.isnull("paid_at"), "paid_at", "payment_id"]


def select_history_payments(
    payments: DataFrame, keep: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Select ``HISTORY_COLUMNS`` and ``keep`` from successful payments with non-null subscription keys."""
    flags = {"promo": is_promo(), "autopay": is_autopay(), "primary": is_primary()}
    valid_payments = payments.dropna(subset=list(SUBSCRIPTION_KEYS)).filter(
        is_successful()
    )
    return valid_payments.withColumns(flags).select(*HISTORY_COLUMNS, *keep)


def label_histories(
    histories: DataFrame,
    policies: Mapping[str, Policy],
    distinct: bool = False,
    numbered: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``first_promo``, a label column per policy and, if ``numbered``, each payment's ``position``."""
    stages = [
        {"_had_promo": AnyBefore(F.col("promo"))},
        {
            f"_{name}_converted": AnyBefore(policy.qualifies())
            for name, policy in policies.items()
        },
        {"_earlier": CountBefore(F.lit(True))} if numbered else {},
    ]
    return with_running_aggregates(
        histories,
        SUBSCRIPTION_KEYS,
        history_order(),
        *stages,
        distinct=distinct,
        hot=hot,
    ).select(
        *histories.columns,
        F.expr("promo AND NOT _had_promo AS first_promo"),
        *(
            _label(policy, F.col(f"_{name}_converted")).alias(name)
            for name, policy in policies.items()
        ),
        *([F.expr("_earlier + 1 AS position")] if numbered else []),
    )


def _label(policy: Policy, already_converted: Column) -> Column:
    return (
        F.when(F.col("promo"), PROMO)
        .when(already_converted & F.col("autopay"), RENEWAL)
        .when(~already_converted & policy.qualifies(), CONVERSION)
        .otherwise(OTHER)
    )


def label_payments(
    payments: DataFrame,
    policy: Policy = Policy.AFTER_PROMO,
    keep: Sequence[str] = REPORT_COLUMNS,
    distinct: bool = False,
    numbered: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Label successful subscription payments with a ``deal_type``. Duplicates count separately unless ``distinct``."""
    if hot is None:
        hot = find_hot_keys(
            payments.dropna(subset=list(SUBSCRIPTION_KEYS)), SUBSCRIPTION_KEYS
        )
    return label_histories(
        select_history_payments(payments, keep),
        {"deal_type": policy},
        distinct,
        numbered,
        hot,
    )


def deals(labelled: DataFrame, *deal_types: str) -> DataFrame:
    """Filter labelled payments to the given deal types."""
    return labelled.filter(F.col("deal_type").isin(*deal_types))


def compare_policies(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and revenue for each combination of labels across the three policies."""
    policies = {policy.value: policy for policy in Policy}
    labelled = label_histories(select_history_payments(payments, ["amount"]), policies)
    return labelled.groupBy(*policies).agg(
        F.count("*").alias("payments"), sum_money("amount").alias("revenue")
    )


def relabel(labelled: DataFrame | None, batch: DataFrame, policy: Policy) -> DataFrame:
    """Recompute labels for the subscriptions in ``batch``, including their existing ``labelled`` payments.

    ``batch`` comes from :func:`select_history_payments` and may duplicate existing payments. ``old_type`` is null for
    new payments.
    """
    columns = batch.columns
    incoming = batch.withColumn("old_type", F.lit(None).cast("string"))
    if labelled is None:
        relabelled = label_histories(incoming, {"deal_type": policy}, distinct=True)
    else:
        existing = labelled.select(*columns, F.col("deal_type").alias("old_type"))
        hot_keys = find_hot_keys(existing.unionByName(incoming), SUBSCRIPTION_KEYS)
        affected = salted_join(
            existing,
            batch.select(*SUBSCRIPTION_KEYS).distinct(),
            SUBSCRIPTION_KEYS,
            "semi",
            hot_keys,
        )
        deduplicated = (
            affected.unionByName(incoming)
            .groupBy(*columns)
            .agg(F.max("old_type").alias("old_type"))
        )
        relabelled = label_histories(deduplicated, {"deal_type": policy}, hot=hot_keys)
    return relabelled.select(*columns, "deal_type", "old_type")


def filter_label_changes(relabelled: DataFrame) -> DataFrame:
    """Filter the output of :func:`relabel` to payments with a new or changed label."""
    return relabelled.filter("old_type IS DISTINCT FROM deal_type")


def history_sort_key() -> Column:
    """Return a struct sort key equivalent to :func:`history_order`."""
    return F.struct(F.isnull("paid_at").alias("undated"), "paid_at", "payment_id")


def milestones(labelled: DataFrame) -> DataFrame:
    """Return the ``first_promo`` and ``anchor`` payments of each subscription.

    The anchor is the conversion, or the last payment if there is none. The two suffice to label payments after the anchor.
    """
    payment = F.struct(*labelled.columns)
    sort_key = history_sort_key()
    label = F.col("deal_type")
    anchor_priority = F.struct(
        (label == CONVERSION).alias("converts"), sort_key.alias("place")
    )
    return labelled.groupBy(*SUBSCRIPTION_KEYS).agg(
        F.min_by(payment, F.when(label == PROMO, sort_key)).alias("first_promo"),
        F.max_by(payment, anchor_priority).alias("anchor"),
        F.max(anchor_priority)["place"].alias("anchor_place"),
    )
