"""Payment predicates and report labels. The predicates never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtally.functions.text import is_one_of
from subtally.vocabulary import (
    AUTOPAY_TYPE,
    PLACEHOLDER_DEVICE,
    PRIMARY_TYPE,
    SUCCESS_STATUS,
)


def is_successful() -> Column:
    """Return whether the payment succeeded. The status is matched case-insensitively but is not trimmed."""
    return is_one_of("status", [SUCCESS_STATUS])


def is_promo() -> Column:
    """Return whether the payment is for a promotional period."""
    return F.col("is_promo").eqNullSafe(1)


def is_autopay() -> Column:
    """Return whether the payment is an automatic charge at full price."""
    return ~is_promo() & is_one_of("payment_type", [AUTOPAY_TYPE], padded=True)


def is_primary() -> Column:
    """Return whether the payment is a manual purchase at full price."""
    return ~is_promo() & is_one_of("payment_type", [PRIMARY_TYPE], padded=True)


def has_valid_device_id() -> Column:
    """Return whether the device id is neither null nor the placeholder."""
    return F.col("device_id").isNotNull() & (F.col("device_id") != PLACEHOLDER_DEVICE)


def payer_label() -> Column:
    """Return ``email — device``, or null if either is null."""
    return F.concat("email", F.lit(" — "), "device_id")


def payment_label() -> Column:
    """Return ``email — device — [tracker] — 349.00₽``, with null parts left empty."""
    amount = F.col("amount").cast("string")
    parts = [
        "email",
        F.lit(" — "),
        "device_id",
        F.lit(" — ["),
        "tracker",
        F.lit("] — "),
        amount,
        F.lit("₽"),
    ]
    return F.concat_ws("", *parts)


def extract_tracker_from_app_label() -> Column:
    """Extract the text after the first pipe in an app label like ``ANDROID | name``, or null if there is no pipe."""
    return F.when(
        F.col("app").contains("|"), F.regexp_extract("app", r"(?sU)\|\s*(.*)", 1)
    )
