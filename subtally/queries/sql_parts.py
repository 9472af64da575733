"""SQL fragments shared across queries."""

from __future__ import annotations

SPACE = r"\s\x{0b}\x{85}\p{Z}"
SUCCESSFUL = "lower(status) = 'успешно'"
REAL_DEVICE = "device_id <> '0000000000000000'"
PAYMENT_LABEL = "concat(email, ' — ', device_id, ' — [', tracker, '] — ', amount, '₽')"
MONTH = "year(paid_at)::INT AS year, month(paid_at)::INT AS month"
WEEK = "isoyear(paid_at)::INT AS iso_year, week(paid_at)::INT AS iso_week"
WEEK_RANGE = "date_trunc('week', paid_at)::DATE || '/' || (date_trunc('week', paid_at)::DATE + 6)"
DISTINCT_PAYMENTS = "(SELECT DISTINCT * FROM payments)"
FIRST_INSTALLS = "(SELECT * FROM installs QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY install_seq) = 1)"

_CONVERSION_RULES = {
    "after_promo": "kind = 'автоплатеж' AND position > promo_position",
    "first_autopay": "kind = 'автоплатеж'",
    "promo_or_primary": "kind = CASE WHEN position > promo_position THEN 'автоплатеж' ELSE 'первичный' END",
}


def strip_whitespace(text: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def money_or_zero(amount: str) -> str:
    """Build SQL that casts a monetary amount to a decimal, replacing null with 0."""
    return f"coalesce({amount}, 0)::DECIMAL(28,2)"


def is_organic_publisher(publisher: str) -> str:
    """Build a SQL predicate that matches organic publishers."""
    return f"coalesce(lower({strip_whitespace(publisher)}), '') IN ('органика', 'organic', '(organic)', '(not set)', 'none', '')"


def is_organic_source(source: str) -> str:
    """Build a SQL predicate that matches organic traffic sources."""
    return f"coalesce(lower({source}), '') IN ('direct', 'organic', 'internal')"


def round_half_even(expr: str) -> str:
    """Build SQL that rounds an exact numeric expression to an integer using half-even rounding."""
    return f"(CASE WHEN abs(({expr}) % 2) = 0.5 THEN trunc({expr}) ELSE round({expr}) END)::BIGINT"


def labelled(policy: str = "after_promo", payments: str = "payments") -> str:
    """Build a subquery of successful payments with ``position`` and ``deal_type`` columns.

    Labels are derived from the positions of each subscription's first promo and conversion.
    """
    return f"""(
        SELECT *, CASE WHEN kind = 'is promo' THEN 'promo'
                       WHEN position = conversion_position THEN 'full'
                       WHEN position > conversion_position AND kind = 'автоплатеж' THEN 'repeat'
                       ELSE 'other' END AS deal_type
        FROM (
            SELECT *, min(position) FILTER ({_CONVERSION_RULES[policy]})
                      OVER (PARTITION BY email, pack_id) AS conversion_position
            FROM (
                SELECT *, min(position) FILTER (kind = 'is promo') OVER (PARTITION BY email, pack_id) AS promo_position
                FROM (
                    SELECT *, if(is_promo = 1, 'is promo', lower({strip_whitespace("payment_type")})) AS kind,
                           row_number() OVER (PARTITION BY email, pack_id
                                              ORDER BY paid_at NULLS LAST, payment_id) AS position
                    FROM {payments} WHERE {SUCCESSFUL} AND email IS NOT NULL AND pack_id IS NOT NULL))))"""


def with_tracker(relation: str, installs: str = FIRST_INSTALLS) -> str:
    """Build a subquery that left-joins ``installs`` to add ``tracker``, defaulting to ``unknown``."""
    return f"""(
        SELECT r.*, coalesce(i.tracker_name, 'unknown') AS tracker, i.install_seq
        FROM {relation} r LEFT JOIN {installs} i ON i.profile_id = r.device_id)"""
