"""Queries that attribute payments and revenue to ad trackers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs import reports
from subtally.jobs.first_installs import index_installs
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.plans import attribution, exclusions, install_timing, tracker_reports
from subtally.queries.sql_parts import (
    DISTINCT_PAYMENTS,
    FIRST_INSTALLS,
    PAYMENT_LABEL,
    REAL_DEVICE,
    SPACE,
    SUCCESSFUL,
    with_tracker,
    labelled,
    money_or_zero,
)
from subtally.sources.tables import read_table, read_tables
from subtally.workspace import create_scratch_folder


def first_install_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table mapping each device to the tracker of its first install."""
    return attribution.build_device_lookup(read_table(spark, data_dir, "installs"))


FIRST_INSTALL_PER_DEVICE_SQL = """
    SELECT profile_id, min(install_seq) AS install_seq,
           arg_min(coalesce(tracker_name, 'unknown'), install_seq) AS tracker,
           count(*) AS installs, count(DISTINCT tracker_name) AS trackers
    FROM installs WHERE profile_id IS NOT NULL GROUP BY profile_id"""


def attribute_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the tracker of its device's first install, returning one row per input row."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    payments = inputs.payments.select("payment_id", "paid_at", "amount", "device_id")
    return inputs.attribution.first_install(payments).select(
        *payments.columns, "tracker", "install_seq"
    )


ATTRIBUTE_PAYMENTS_SQL = f"""
    SELECT payment_id, paid_at, amount, device_id, tracker, install_seq FROM {with_tracker("payments")}"""


def attribute_from_install_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments like :func:`attribute_payments`, using a reusable bucketed table of first installs."""
    payments, installs = read_tables(spark, data_dir, "payments", "installs")
    attributor = attribution.Attribution(
        installs,
        payments,
        first_installs=index_installs(installs, create_scratch_folder(spark)),
    )
    payments = payments.select("payment_id", "paid_at", "amount", "device_id")
    return attributor.first_install(payments).select(
        *payments.columns, "tracker", "install_seq"
    )


ATTRIBUTE_FROM_INSTALL_INDEX_SQL = ATTRIBUTE_PAYMENTS_SQL


def matched_payment_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to every install on the same device."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    return attribution.join_payments_to_installs(
        inputs.payments, inputs.attribution, all_installs=True
    )


MATCHED_PAYMENT_INSTALLS_SQL = """
    SELECT payment_id, amount, pack_name, device_id, install_seq, tracker_name AS tracker
    FROM payments JOIN installs ON profile_id = device_id"""


def tracker_revenue_all_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments of any status by tracker, attributing each to every install on its device."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    return reports.tracker_revenue(
        inputs, create_scratch_folder(spark), all_installs=True, list_matches=False
    )


TRACKER_REVENUE_ALL_INSTALLS_SQL = f"""
    SELECT tracker_name AS tracker, {money_or_zero("sum(amount)")} AS revenue, count(amount) AS payments
    FROM payments JOIN installs ON profile_id = device_id WHERE tracker_name IS NOT NULL GROUP BY ALL"""


def tracker_revenue_first_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments of any status by tracker, attributing each to its device's first install only."""
    return reports.tracker_revenue(
        PaymentInputs.from_tables(spark, data_dir, "installs"),
        create_scratch_folder(spark),
    )


TRACKER_REVENUE_FIRST_INSTALL_SQL = f"""
    SELECT tracker_name AS tracker, {money_or_zero("sum(amount)")} AS revenue, count(amount) AS payments
    FROM payments JOIN {FIRST_INSTALLS} ON profile_id = device_id WHERE tracker_name IS NOT NULL GROUP BY ALL"""


def reinstall_revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much attributing payments to every install overstates each tracker's revenue."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    return attribution.compute_reinstall_inflation(inputs.payments, inputs.attribution)


REINSTALL_REVENUE_INFLATION_SQL = f"""
    SELECT tracker, count(*) FILTER (is_first) AS first_payments,
           {money_or_zero("sum(amount) FILTER (is_first)")} AS first_revenue,
           count(*) FILTER (NOT is_first) AS all_payments, {money_or_zero("sum(amount) FILTER (NOT is_first)")} AS all_revenue,
           {money_or_zero("sum(if(is_first, -amount, amount))")} AS excess_revenue
    FROM (SELECT true AS is_first, * FROM {with_tracker(DISTINCT_PAYMENTS)}
          UNION ALL SELECT false, * FROM {with_tracker(DISTINCT_PAYMENTS, "installs")})
    WHERE {SUCCESSFUL} GROUP BY tracker"""


def tracker_install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tracker's devices at the promo, conversion and renewal funnel stages."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    return tracker_reports.build_install_funnel(inputs.payments, inputs.attribution)


TRACKER_INSTALL_FUNNEL_SQL = f"""
    SELECT coalesce(tracker_name, 'unknown') AS tracker, count(DISTINCT profile_id) AS devices,
           count(DISTINCT profile_id) FILTER (deal_type = 'promo') AS promo_devices,
           count(DISTINCT profile_id) FILTER (deal_type = 'full') AS converted_devices,
           count(DISTINCT profile_id) FILTER (deal_type = 'repeat') AS renewed_devices,
           {money_or_zero("sum(amount) FILTER (deal_type IN ('full', 'repeat'))")} AS revenue
    FROM {FIRST_INSTALLS} LEFT JOIN {labelled(payments=DISTINCT_PAYMENTS)} ON profile_id = device_id
    WHERE profile_id IS NOT NULL GROUP BY ALL"""


def net_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payer counts and gross, refunded and net revenue by month, pack and tracker, with subtotals."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    return tracker_reports.compute_net_revenue(inputs.payments, inputs.attribution)


NET_REVENUE_ROLLUP_SQL = f"""
    SELECT CASE WHEN month_start IS NULL THEN 'all' WHEN pack_name IS NULL THEN 'month'
                WHEN tracker IS NULL THEN 'pack' ELSE 'tracker' END AS level,
           month_start, pack_name, tracker, count(*) AS payments, count(DISTINCT email) AS payers,
           {money_or_zero("sum(amount)")} AS gross, {money_or_zero("sum(refund_amount)")} AS refunded,
           {money_or_zero("gross - refunded")} AS net
    FROM (SELECT *, date_trunc('month', paid_at)::DATE AS month_start FROM {with_tracker(DISTINCT_PAYMENTS)}
          WHERE {SUCCESSFUL} AND paid_at IS NOT NULL AND pack_name IS NOT NULL)
    GROUP BY ROLLUP (month_start, pack_name, tracker) HAVING count(*) > 0"""


def refund_adjusted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversions and conversion revenue per tracker, before and after refunds."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs")
    return tracker_reports.compute_refund_adjusted_conversions(
        inputs.payments, inputs.attribution
    )


REFUND_ADJUSTED_CONVERSIONS_SQL = f"""
    SELECT date_trunc('month', paid_at)::DATE AS month_start, tracker, count(*) AS conversions,
           count(*) - count(*) FILTER (refund_amount > 0 AND refund_amount >= amount) AS kept,
           {money_or_zero("sum(amount)")} AS gross, {money_or_zero("sum(refund_amount)")} AS refunded,
           {money_or_zero("gross - refunded")} AS net
    FROM {with_tracker(labelled(payments=DISTINCT_PAYMENTS))}
    WHERE deal_type = 'full' AND paid_at IS NOT NULL GROUP BY month_start, tracker"""


def extract_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract (email, device ID) pairs from the exclusion notes."""
    return exclusions.excluded_pairs(read_table(spark, data_dir, "exclusion_notes"))


_ENTRY = rf"([^{SPACE}]+@example\.com)[{SPACE}]+—[{SPACE}]+([0-9a-f]+)"
EXTRACT_EXCLUSIONS_SQL = f"""
    SELECT email, device_id, count(*) AS mentions, min(note_id) AS first_note_id FROM (
        SELECT note_id, unnest(regexp_extract_all(body, '{_ENTRY}', 1)) AS email,
               unnest(regexp_extract_all(body, '{_ENTRY}', 2)) AS device_id
        FROM exclusion_notes)
    GROUP BY ALL"""


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payments and revenue each exclusion removes, and count the remaining payments for its email."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "exclusion_notes")
    return exclusions.compute_exclusion_impact(inputs.payments, inputs.excluded_pairs())


EXCLUSION_IMPACT_SQL = f"""
    WITH pairs AS ({EXTRACT_EXCLUSIONS_SQL}), remaining AS (FROM payments ANTI JOIN pairs USING (email, device_id))
    SELECT *, (SELECT count(*) FROM remaining WHERE remaining.email = removed.email) AS remaining_payments
    FROM (SELECT email, device_id, count(payment_id) AS payments, {money_or_zero("sum(amount)")} AS revenue
          FROM pairs LEFT JOIN payments USING (email, device_id) GROUP BY ALL) removed"""

_REMAINING = rf"""(
    SELECT p.*, coalesce(tracker_name,
                         if(app LIKE '%|%', regexp_replace(app, '^[^|]*\|[{SPACE}]*', ''), NULL)) AS tracker
    FROM (SELECT * FROM payments ANTI JOIN ({EXTRACT_EXCLUSIONS_SQL}) USING (email, device_id)) p
    LEFT JOIN installs ON profile_id = device_id)"""


def remaining_payments_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-excluded payments with each install's tracker, falling back to the tracker in the app label."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs", "exclusion_notes")
    return reports.remaining_payments_ledger(inputs, create_scratch_folder(spark))


REMAINING_PAYMENTS_LEDGER_SQL = (
    f"SELECT payment_id, tracker, {PAYMENT_LABEL} AS label FROM {_REMAINING}"
)


def remaining_payments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-excluded payments into payer counts and revenue by month and tracker."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs", "exclusion_notes")
    return reports.remaining_payments_report(inputs, create_scratch_folder(spark))


REMAINING_PAYMENTS_REPORT_SQL = f"""
    SELECT date_trunc('month', paid_at)::DATE AS month_start, tracker, strftime(paid_at, '%B %Y') AS month_label,
           count(DISTINCT email) AS payers, {money_or_zero("sum(amount)")} AS revenue
    FROM {_REMAINING} WHERE paid_at IS NOT NULL AND tracker IS NOT NULL GROUP BY ALL"""


def attribution_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag revenue attributed to post-payment or non-earliest installs, and report the expected tracker."""
    return install_timing.audit_install_timing(
        *read_tables(spark, data_dir, "payments", "installs", "install_times")
    )


_TIMED_INSTALLS = """(
    SELECT profile_id AS device_id, install_seq, installed_at, coalesce(tracker_name, 'unknown') AS tracker
    FROM installs LEFT JOIN install_times USING (install_seq))"""
ATTRIBUTION_TIMING_AUDIT_SQL = f"""
    WITH paid AS (
        SELECT payment_id, paid_at, amount, first(i ORDER BY install_seq) AS credited,
               first(i ORDER BY installed_at, install_seq) FILTER (installed_at <= paid_at) AS earlier
        FROM {DISTINCT_PAYMENTS} JOIN {_TIMED_INSTALLS} i USING (device_id)
        WHERE {SUCCESSFUL} AND paid_at IS NOT NULL GROUP BY ALL)
    SELECT date_trunc('month', paid_at)::DATE AS month_start, credited.tracker AS credited_tracker,
           earlier.tracker AS prior_tracker,
           CASE WHEN credited.installed_at IS NULL THEN 'undated' WHEN earlier IS NULL THEN 'paid_before_install'
                WHEN credited.install_seq = earlier.install_seq THEN 'confirmed' ELSE 'earlier_install' END AS outcome,
           count(*) AS payments, {money_or_zero("sum(amount)")} AS revenue
    FROM paid GROUP BY ALL"""


def tracker_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend to cumulative revenue per tracker and monthly install cohort, and find the payback month."""
    tables = read_tables(
        spark, data_dir, "payments", "installs", "install_times", "tracker_spend"
    )
    return install_timing.compute_payback(*tables)


TRACKER_PAYBACK_SQL = f"""
    WITH acquired AS (
        SELECT *, date_trunc('month', installed_at)::DATE AS cohort_month FROM {_TIMED_INSTALLS}
        WHERE {REAL_DEVICE} AND installed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY installed_at, install_seq) = 1),
    cohorts AS (
        SELECT tracker, cohort_month, coalesce(devices, 0) AS devices, {money_or_zero("spend")} AS spend
        FROM (SELECT tracker, cohort_month, count(*) AS devices FROM acquired GROUP BY ALL)
        FULL JOIN (SELECT coalesce(tracker_name, 'unknown') AS tracker, date_trunc('month', date)::DATE AS cohort_month,
                          sum(amount) AS spend
                   FROM (SELECT DISTINCT * FROM tracker_spend) WHERE date IS NOT NULL GROUP BY ALL)
        USING (tracker, cohort_month)),
    months AS (
        SELECT tracker, cohort_month, month, {money_or_zero("sum(amount)")} AS revenue
        FROM (SELECT tracker, cohort_month, date_trunc('month', paid_at)::DATE AS month, amount
              FROM {DISTINCT_PAYMENTS} JOIN acquired USING (device_id) WHERE {SUCCESSFUL} AND paid_at >= installed_at
              UNION ALL SELECT tracker, cohort_month, cohort_month, NULL FROM cohorts)
        GROUP BY ALL),
    paid_back AS (
        SELECT tracker, min(month) AS tracker_payback_month
        FROM months m JOIN (SELECT tracker, sum(spend) AS spend FROM cohorts GROUP BY tracker) USING (tracker)
        WHERE spend > 0 AND spend <= (SELECT sum(revenue) FROM months WHERE tracker = m.tracker AND month <= m.month)
        GROUP BY tracker)
    SELECT tracker, cohort_month, month, devices, spend, revenue, {money_or_zero("so_far")} AS cumulative_revenue,
           min(month) FILTER (spend > 0 AND so_far >= spend) OVER (PARTITION BY tracker, cohort_month) AS payback_month,
           tracker_payback_month
    FROM (SELECT *, sum(revenue) OVER (PARTITION BY tracker, cohort_month ORDER BY month) AS so_far FROM months)
    JOIN cohorts USING (tracker, cohort_month) LEFT JOIN paid_back USING (tracker)"""
