"""Conversions by period and pack.

Group members are kept as separate rows, never collected into an array, so popular packs produce no oversized rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.payments import payer_label, payment_label
from subtally.operators.skew import salted_join
from subtally.operators.totals import with_grand_total
from subtally.periods import Grain

PACK_PERIOD_KEYS = ("period_start", "pack_name")


def _filter_reportable(conversions: DataFrame) -> DataFrame:
    return conversions.dropna(subset=["paid_at", "pack_name"])


def get_converted_payers(conversions: DataFrame, grain: Grain) -> DataFrame:
    """Return each group's distinct e-mail and device pairs as ``member``, which is null if the device is null."""
    payers = _filter_reportable(conversions).select(
        grain.start("paid_at"), "pack_name", "email", "device_id"
    )
    return payers.distinct().select(*PACK_PERIOD_KEYS, payer_label().alias("member"))


def get_attributed_conversions(attributed_df: DataFrame, grain: Grain) -> DataFrame:
    """Return each group's distinct payment labels, which include the tracker and amount, as ``member``."""
    members = _filter_reportable(attributed_df).select(
        grain.start("paid_at"), "pack_name", payment_label().alias("member")
    )
    return members.distinct()


def count_members(members: DataFrame) -> DataFrame:
    """Count each group's non-null members as ``conversions``; a group with only null members gets 0."""
    return members.groupBy(*PACK_PERIOD_KEYS).agg(
        F.count("member").alias("conversions")
    )


def with_total_conversions(counts: DataFrame) -> DataFrame:
    """Add the ``total`` across all groups; a payer who converted in two groups is counted twice."""
    return with_grand_total(counts, "conversions")


def join_member_counts(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each member to its group's count and the grand total."""
    return salted_join(members, with_total_conversions(counts), PACK_PERIOD_KEYS)
