"""Queries for subscription summaries, cohort analysis, payer identity and payment audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subtally.models.survival import compute_survival_curves
from subtally.plans import audits, cohorts, identity
from subtally.plans.attribution import Attribution
from subtally.queries.sql_parts import (
    DISTINCT_PAYMENTS,
    REAL_DEVICE,
    SUCCESSFUL,
    with_tracker,
    labelled,
    money_or_zero,
)
from subtally.sources.tables import read_table, read_tables

_LABELLED = labelled(payments=DISTINCT_PAYMENTS)


def subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each subscription's lifecycle: first promo, conversion, renewals, revenue and tracker."""
    payments, installs = read_tables(spark, data_dir, "payments", "installs")
    return cohorts.summarize_subscriptions(payments, Attribution(installs, payments))


SUBSCRIPTION_SUMMARY_SQL = f"""
    SELECT email, pack_id, min(paid_at) FILTER (deal_type = 'promo') AS promo_at,
           min(paid_at) FILTER (deal_type = 'full') AS converted_at, max(paid_at) AS last_paid_at,
           count(*) AS payments, count(*) FILTER (deal_type = 'promo') AS promos,
           count(*) FILTER (deal_type = 'repeat') AS renewals, {money_or_zero("sum(amount)")} AS revenue,
           arg_min(tracker, position) AS tracker
    FROM {with_tracker(_LABELLED)} GROUP BY email, pack_id"""


def promo_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promo-to-full-price conversion rate by weekly cohort and pack."""
    return cohorts.build_promo_cohorts(read_table(spark, data_dir, "payments"))


PROMO_COHORT_CONVERSION_SQL = f"""
    WITH labels AS {_LABELLED}
    SELECT date_trunc('week', p.paid_at)::DATE AS week_start, p.pack_id,
           count(*) AS trials, count(c.email) AS converted,
           count(*) FILTER (c.paid_at <= p.paid_at + INTERVAL 30 DAY) AS converted_30d,
           100 * count(c.email) / count(*) AS conversion_rate
    FROM labels p LEFT JOIN labels c ON c.email = p.email AND c.pack_id = p.pack_id AND c.deal_type = 'full'
    WHERE p.position = p.promo_position AND p.paid_at IS NOT NULL GROUP BY ALL"""


def renewal_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative revenue by conversion month and tracker."""
    payments, installs = read_tables(spark, data_dir, "payments", "installs")
    return cohorts.build_retention_cohorts(payments, Attribution(installs, payments))


RENEWAL_RETENTION_COHORTS_SQL = f"""
    WITH paid AS (SELECT * FROM {with_tracker(_LABELLED)} WHERE deal_type IN ('full', 'repeat') AND paid_at IS NOT NULL),
    members AS (
        SELECT email, pack_id, tracker, date_trunc('month', paid_at)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY tracker, date_trunc('month', paid_at)) AS cohort_size
        FROM paid WHERE deal_type = 'full')
    SELECT *,
           {money_or_zero("sum(revenue) OVER (PARTITION BY cohort_month, tracker ORDER BY month_offset)")} AS cumulative_revenue
    FROM (SELECT cohort_month, m.tracker, date_diff('month', cohort_month, paid_at)::INT AS month_offset, cohort_size,
                 count(DISTINCT (email, pack_id)) AS paying, {money_or_zero("sum(amount)")} AS revenue
          FROM members m JOIN paid USING (email, pack_id) GROUP BY ALL)"""


def monthly_subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned subscribers by month and pack."""
    return cohorts.compute_subscriber_movements(read_table(spark, data_dir, "payments"))


MONTHLY_SUBSCRIBER_MOVEMENTS_SQL = f"""
    WITH months AS (
        SELECT DISTINCT email, pack_id, date_trunc('month', paid_at)::DATE AS month_start,
               date_trunc('month', min(paid_at) OVER (PARTITION BY email, pack_id))::DATE AS since
        FROM payments WHERE {SUCCESSFUL} AND email IS NOT NULL AND pack_id IS NOT NULL AND paid_at IS NOT NULL),
    carried AS (SELECT email, pack_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was FROM months)
    SELECT month_start, pack_id, count(since) AS active, count(*) FILTER (since = month_start) AS first_time,
           count(since) FILTER (was) AS retained, count(*) FILTER (since < month_start AND was IS NULL) AS returned,
           count(*) FILTER (since IS NULL) AS lapsed
    FROM months FULL JOIN carried USING (email, pack_id, month_start)
    WHERE month_start <= (SELECT max(month_start) FROM months) GROUP BY ALL"""


def payer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails linked by shared devices, with device and promo counts per cluster."""
    return identity.build_identity_clusters(read_table(spark, data_dir, "payments"))


PAYER_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE named AS (SELECT DISTINCT * FROM payments WHERE email <> 'guest@example.com'),
    uses AS (SELECT DISTINCT email, device_id FROM named WHERE {REAL_DEVICE}),
    reach(email, other) AS (
        SELECT email, email FROM named
        UNION SELECT r.email, b.email FROM reach r JOIN uses a ON a.email = r.other JOIN uses b USING (device_id)),
    members AS (SELECT email, min(other) AS cluster FROM reach GROUP BY email)
    SELECT * FROM members JOIN (
        SELECT cluster, count(DISTINCT email) AS cluster_emails,
               count(DISTINCT device_id) FILTER ({REAL_DEVICE}) AS cluster_devices,
               count(*) FILTER (is_promo = 1 AND {SUCCESSFUL}) AS cluster_promos
        FROM members JOIN named USING (email) GROUP BY cluster) USING (cluster)"""


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of failed payment attempts and the next successful payment, if any."""
    return audits.find_failure_streaks(read_table(spark, data_dir, "payments"))


FAILED_PAYMENT_RECOVERY_SQL = f"""
    WITH attempts AS (
        SELECT *, coalesce({SUCCESSFUL}, false) AS ok,
               row_number() OVER (PARTITION BY email, pack_id ORDER BY paid_at, payment_id) AS place
        FROM {DISTINCT_PAYMENTS} WHERE email IS NOT NULL AND pack_id IS NOT NULL AND paid_at IS NOT NULL),
    runs AS (
        SELECT email, pack_id, min(place) AS place, count(*) AS failures
        FROM (SELECT *, place - row_number() OVER (PARTITION BY email, pack_id ORDER BY place) AS run
              FROM attempts WHERE NOT ok)
        GROUP BY email, pack_id, run)
    SELECT f.payment_id, f.email, f.pack_id, f.paid_at AS failed_at, f.cancel_reason, failures AS attempts,
           s.paid_at AS recovered_at, s.amount AS recovered_amount
    FROM runs r JOIN attempts f USING (email, pack_id, place)
    LEFT JOIN attempts s ON s.email = r.email AND s.pack_id = r.pack_id AND s.place = r.place + failures"""


def subscription_survival(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 29)
) -> DataFrame:
    """Compute Kaplan-Meier survival curves for full-price subscriptions by pack, censoring those still active."""
    return compute_survival_curves(read_table(spark, data_dir, "payments"), cutoff)


SUBSCRIPTION_SURVIVAL_SQL = f"""
    WITH paid AS (
        SELECT *, day - lag(day) OVER (PARTITION BY email, pack_id ORDER BY day) AS gap FROM (
            SELECT DISTINCT email, pack_id, paid_at::DATE - DATE '2025-06-29' AS day FROM payments
            WHERE {SUCCESSFUL} AND is_promo IS DISTINCT FROM 1 AND email <> 'guest@example.com'
              AND pack_id IS NOT NULL AND day <= 0)),
    cycles AS (SELECT pack_id, coalesce(quantile_disc(gap, 0.5), 30)::INT AS cycle_days FROM paid GROUP BY pack_id),
    lives AS (
        SELECT pack_id, cycle_days, max(day) + 2 * cycle_days AS lapse, (least(lapse, 0) - min(day))::INT AS age_days
        FROM paid JOIN cycles USING (pack_id) GROUP BY email, pack_id, cycle_days)
    SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY pack_id ORDER BY age_days) AS survival FROM (
        SELECT pack_id, age_days, cycle_days,
               sum(count(*)) OVER (PARTITION BY pack_id ORDER BY age_days DESC)::BIGINT AS at_risk,
               count(*) FILTER (lapse <= 0) AS lapsed, count(*) FILTER (lapse > 0) AS censored
        FROM lives GROUP BY pack_id, age_days, cycle_days)"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful payments that duplicate their subscription's previous charge within an hour."""
    return audits.find_double_charges(read_table(spark, data_dir, "payments"))


DOUBLE_CHARGES_SQL = f"""
    SELECT payment_id, email, pack_id, paid_at, amount, lag(payment_id) OVER history AS previous_payment_id,
           date_diff('second', lag(paid_at) OVER history, paid_at) AS gap_seconds,
           coalesce(refund, lag(refund) OVER history) IS NOT NULL AS either_refunded
    FROM {DISTINCT_PAYMENTS} WHERE {SUCCESSFUL} AND email IS NOT NULL AND pack_id IS NOT NULL AND paid_at IS NOT NULL
      AND (email <> 'guest@example.com' OR subscription_id IS NOT NULL)
    WINDOW history AS (PARTITION BY email, pack_id, if(email = 'guest@example.com', subscription_id, NULL)
                       ORDER BY paid_at, payment_id)
    QUALIFY gap_seconds <= 3600 AND amount = lag(amount) OVER history"""


def payment_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and total amount of payments excluded from the conversion reports, by export and reason."""
    return audits.audit_dropped_payments(read_table(spark, data_dir, "payments"))


PAYMENT_DROP_AUDIT_SQL = f"""
    SELECT exported_on,
           CASE WHEN ({SUCCESSFUL}) IS NOT TRUE THEN 'not_successful' WHEN email IS NULL THEN 'no_email'
                WHEN pack_id IS NULL THEN 'no_pack_id' WHEN paid_at IS NULL THEN 'no_date'
                WHEN pack_name IS NULL THEN 'no_pack_name' WHEN device_id IS NULL THEN 'no_device'
                ELSE 'usable' END AS outcome,
           count(*) AS row_count, count(*) - count(DISTINCT payment_id) AS repeated_rows,
           {money_or_zero("sum(amount)")} AS amount
    FROM payments GROUP BY ALL"""


def billing_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the billing database against the payment exports by order ID."""
    return audits.reconcile_billing(
        *read_tables(spark, data_dir, "billing_records", "payments")
    )


BILLING_EXPORT_RECONCILIATION_SQL = f"""
    WITH billed AS (
        SELECT *, count(*) OVER (PARTITION BY order_id) AS records
        FROM billing_records WHERE app_id IN (561, 582) AND order_id IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY order_id))
    SELECT coalesce(order_id, payment_id) AS payment_id, price, amount, coalesce(records, 0) AS records,
           CASE WHEN p.payment_id IS NULL THEN 'not_exported' WHEN order_id IS NULL THEN 'not_billed'
                WHEN price IS NOT DISTINCT FROM amount THEN 'matched' ELSE 'amount_differs' END AS outcome
    FROM billed FULL JOIN {DISTINCT_PAYMENTS} p ON order_id = payment_id
    WHERE order_id IS NOT NULL
       OR paid_at BETWEEN (SELECT min(created_date) FROM billed) AND (SELECT max(created_date) FROM billed)"""
