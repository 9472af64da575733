"""Exclusion of payers listed in free-text notes, such as staff and test accounts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.functions.numbers import MONEY_TOTAL
from subtally.functions.payments import payment_label, extract_tracker_from_app_label
from subtally.operators.skew import find_hot_keys, salted_join
from subtally.operators.totals import combine_measures
from subtally.periods import Grain
from subtally.plans.attribution import Attribution
from subtally.plans.tracker_reports import compute_tracker_totals
from subtally.vocabulary import EXCLUSION_DOMAIN

_EXCLUSION_KEYS = ["email", "device_id"]


def excluded_pairs(notes: DataFrame, domain: str = EXCLUSION_DOMAIN) -> DataFrame:
    """Extract distinct (email, device ID) pairs from the notes, each with its mention count and first note ID."""
    # Match an email address at the domain, an em dash and a lowercase hex device ID.
    entry_pattern = rf"\S+@{re.escape(domain)}\s+—\s+[0-9a-f]+"
    # Anchor each match to the start of a token or the end of the previous match to keep the search linear.
    matches = F.regexp_extract_all(
        "body", F.lit(rf"(?U)(?:\G|(?<!\S)){entry_pattern}"), 0
    )
    parts = F.split("entry", r"(?U)\s++—\s++")
    return (
        notes.select("note_id", F.explode(matches).alias("entry"))
        .groupBy(parts[0].alias("email"), parts[1].alias("device_id"))
        .agg(F.count("*").alias("mentions"), F.min("note_id").alias("first_note_id"))
    )


def apply_exclusions(payments: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop payments that match ``exclusions`` on email and device. Rows with a null in either key are always kept."""
    return salted_join(
        payments, exclusions.select(*_EXCLUSION_KEYS), _EXCLUSION_KEYS, "anti"
    )


def compute_exclusion_impact(payments: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Compute the payment count and revenue removed by each exclusion, and the payments remaining for its email.

    An exclusion that removes nothing is probably a typo. Remaining payments indicate an unlisted device.
    """
    exclusion_flags = exclusions.select(*_EXCLUSION_KEYS, F.lit(1).alias("listed"))
    measures = payments.select(
        *_EXCLUSION_KEYS,
        F.expr("1L AS payments"),
        F.col("amount").cast(MONEY_TOTAL).alias("revenue"),
    )
    totals = combine_measures(
        [exclusion_flags, measures.filter("email IS NOT NULL")], _EXCLUSION_KEYS
    )
    remaining = totals.groupBy("email").agg(
        F.expr("sum(if(listed = 0, payments, 0)) AS remaining_payments")
    )
    hot_keys = find_hot_keys(exclusions, ["email"])
    return salted_join(
        totals.filter("listed = 1").drop("listed"),
        remaining,
        ["email"],
        "inner",
        hot_keys,
    )


def _with_app_fallback(attributed: DataFrame) -> DataFrame:
    return attributed.withColumn(
        "tracker", F.coalesce("tracker_name", extract_tracker_from_app_label())
    )


def build_filtered_ledger(
    payments: DataFrame, exclusions: DataFrame, attribution: Attribution
) -> DataFrame:
    """Return non-excluded payments of any status, once per install. Missing trackers are derived from the app label."""
    filtered = apply_exclusions(
        payments.select("payment_id", *_EXCLUSION_KEYS, "app", "amount"), exclusions
    )
    attributed = _with_app_fallback(attribution.each_install(filtered))
    return attributed.select("payment_id", "tracker", payment_label().alias("label"))


def compute_filtered_totals(
    payments: DataFrame, exclusions: DataFrame, attribution: Attribution
) -> DataFrame:
    """Compute payers and revenue per month and tracker for the payments in :func:`build_filtered_ledger`."""
    filtered = apply_exclusions(
        payments.select("paid_at", *_EXCLUSION_KEYS, "app", "amount"), exclusions
    )
    return compute_tracker_totals(
        _with_app_fallback(attribution.each_tracker(filtered)), Grain.MONTH
    ).drop("payments")
