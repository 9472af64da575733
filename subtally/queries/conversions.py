"""Weekly and monthly conversion and renewal reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs import report_runs, reports
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.queries.sql_parts import (
    MONTH,
    PAYMENT_LABEL,
    WEEK,
    WEEK_RANGE,
    with_tracker,
    labelled,
    money_or_zero,
)
from subtally.sources.tables import read_table
from subtally.workspace import create_scratch_folder

_CONVERTED = "deal_type = 'full' AND paid_at IS NOT NULL"
_RENEWED = "deal_type = 'repeat' AND paid_at IS NOT NULL"
_PAYERS = "count(DISTINCT (email, device_id)) FILTER (device_id IS NOT NULL)"
_REVENUE = f"{money_or_zero('sum(amount)')} AS revenue"


def _load_inputs_with_installs(spark: SparkSession, data_dir: str) -> PaymentInputs:
    return PaymentInputs.from_tables(spark, data_dir, "installs")


def weekly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payers who converted from a promo to full price, by ISO week and pack."""
    return reports.weekly_conversions(
        PaymentInputs.from_tables(spark, data_dir), create_scratch_folder(spark)
    )


WEEKLY_CONVERSIONS_SQL = f"""
    SELECT *, sum(conversions) OVER ()::BIGINT AS total FROM (
        SELECT {WEEK}, pack_name, strftime(date_trunc('week', paid_at), '%d.%m') AS week_start,
               strftime(date_trunc('week', paid_at)::DATE + 6, '%d.%m') AS week_end, {_PAYERS} AS conversions
        FROM {labelled()} WHERE {_CONVERTED} AND pack_name IS NOT NULL GROUP BY ALL)"""


def monthly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payers who converted from a promo to full price, by calendar month and pack."""
    return reports.monthly_conversions(
        PaymentInputs.from_tables(spark, data_dir), create_scratch_folder(spark)
    )


MONTHLY_CONVERSIONS_SQL = f"""
    SELECT *, sum(conversions) OVER ()::BIGINT AS total FROM (
        SELECT {MONTH}, pack_name, monthname(paid_at) AS month_name, {_PAYERS} AS conversions
        FROM {labelled()} WHERE {_CONVERTED} AND pack_name IS NOT NULL GROUP BY ALL)"""


def conversion_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the monthly conversion report: the counts, the total and each group's members."""
    return reports.monthly_conversion_lines(
        PaymentInputs.from_tables(spark, data_dir), create_scratch_folder(spark)
    )


CONVERSION_REPORT_TEXT_SQL = f"""
    WITH members AS (
        SELECT DISTINCT date_trunc('month', paid_at)::DATE AS month_start, pack_name, email || ' — ' || device_id AS who
        FROM {labelled()} WHERE {_CONVERTED} AND pack_name IS NOT NULL),
    packs AS (
        SELECT month_start, pack_name, strftime(month_start, '%B %Y') || ' — ' || pack_name AS title, count(who) AS n
        FROM members GROUP BY ALL)
    SELECT 'summary' AS section, month_start, pack_name, 0::BIGINT AS position, title || ': ' || n AS line FROM packs
    UNION ALL SELECT 'total', NULL, NULL, 0, 'Всего переходов: ' || coalesce(sum(n), 0) FROM packs
    UNION ALL SELECT 'members', month_start, pack_name, 0, title || ':' FROM packs
    UNION ALL SELECT 'members', month_start, pack_name,
                     row_number() OVER (PARTITION BY month_start, pack_name ORDER BY who), '  ' || who
              FROM members WHERE who IS NOT NULL"""


def monthly_attributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly conversions per pack, attributed to the device's first-install tracker."""
    return reports.monthly_attributed_conversions(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


MONTHLY_ATTRIBUTED_CONVERSIONS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY year, month, pack_name) AS conversions, count(*) OVER () AS total FROM (
        SELECT DISTINCT {MONTH}, pack_name, {PAYMENT_LABEL} AS label
        FROM {with_tracker(labelled())} WHERE {_CONVERTED} AND pack_name IS NOT NULL)"""


def weekly_attributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly conversions per pack, attributed to every tracker with an install on the device."""
    return reports.weekly_attributed_conversions(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


WEEKLY_ATTRIBUTED_CONVERSIONS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY week_range, pack_name) AS conversions, count(*) OVER () AS total FROM (
        SELECT DISTINCT {WEEK}, pack_name, {PAYMENT_LABEL} AS label, {WEEK_RANGE} AS week_range
        FROM {with_tracker(labelled(), "installs")} WHERE {_CONVERTED} AND pack_name IS NOT NULL)"""


def monthly_tracker_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversion revenue and converted payers by month and first-install tracker."""
    return reports.monthly_tracker_conversions(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


MONTHLY_TRACKER_CONVERSIONS_SQL = f"""
    SELECT {MONTH}, tracker, monthname(paid_at) AS month_name, {_REVENUE}, count(DISTINCT email) AS payers
    FROM {with_tracker(labelled())} WHERE {_CONVERTED} GROUP BY ALL"""


def monthly_tracker_conversions_all_installs(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Aggregate conversion revenue and converted payers by month and tracker, crediting every install."""
    return reports.monthly_tracker_conversions_all_installs(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


MONTHLY_TRACKER_CONVERSIONS_ALL_INSTALLS_SQL = f"""
    SELECT {MONTH}, tracker, monthname(paid_at) AS month_name, {_REVENUE}, count(DISTINCT email) AS payers
    FROM {with_tracker(labelled(), "installs")} WHERE {_CONVERTED} GROUP BY ALL"""


def monthly_tracker_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate renewal revenue and renewal counts by month and first-install tracker."""
    return reports.monthly_tracker_renewals(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


MONTHLY_TRACKER_RENEWALS_SQL = f"""
    SELECT {MONTH}, tracker, monthname(paid_at) AS month_name, {_REVENUE}, count(*) AS renewals
    FROM {with_tracker(labelled())} WHERE {_RENEWED} GROUP BY ALL"""


def monthly_tracker_first_autopay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and renewals by month and tracker.

    Any first autopay counts as a conversion, and every install is credited.
    """
    return reports.monthly_tracker_first_autopay(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


MONTHLY_TRACKER_FIRST_AUTOPAY_SQL = f"""
    SELECT {MONTH}, tracker,
           {money_or_zero("sum(amount) FILTER (deal_type = 'full')")} AS conversion_revenue,
           count(DISTINCT email) FILTER (deal_type = 'full') AS payers,
           {money_or_zero("sum(amount) FILTER (deal_type = 'repeat')")} AS renewal_revenue,
           count(*) FILTER (deal_type = 'repeat') AS renewals
    FROM {with_tracker(labelled("first_autopay"), "installs")} WHERE ({_CONVERTED}) OR ({_RENEWED}) GROUP BY ALL"""


def weekly_tracker_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversion revenue by week and tracker.

    Conversions are deduplicated by payer, device, tracker and amount across all periods.
    """
    return reports.weekly_tracker_conversions(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


WEEKLY_TRACKER_CONVERSIONS_SQL = f"""
    SELECT {WEEK}, tracker, {WEEK_RANGE} AS week_range, {_REVENUE}, count(*) AS conversions FROM (
        SELECT * FROM {with_tracker(labelled(), "installs")} WHERE deal_type = 'full'
        QUALIFY row_number() OVER (PARTITION BY email, device_id, tracker, amount ORDER BY pack_id) = 1)
    WHERE paid_at IS NOT NULL GROUP BY ALL"""


def weekly_tracker_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate renewal revenue by week and tracker, including subscribers who started at full price."""
    return reports.weekly_tracker_renewals(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


WEEKLY_TRACKER_RENEWALS_SQL = f"""
    SELECT iso_year, iso_week, tracker, week_range, {_REVENUE}, count(*) AS renewals FROM (
        SELECT DISTINCT {WEEK}, tracker, {WEEK_RANGE} AS week_range, email, device_id, amount
        FROM {with_tracker(labelled("promo_or_primary"), "installs")} WHERE {_RENEWED})
    GROUP BY ALL"""


def weekly_renewal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per renewal and install on its device, with the row count for that week."""
    return reports.weekly_renewal_ledger(
        _load_inputs_with_installs(spark, data_dir), create_scratch_folder(spark)
    )


WEEKLY_RENEWAL_LEDGER_SQL = f"""
    SELECT {WEEK_RANGE} AS week_range, payment_id, paid_at, tracker, {PAYMENT_LABEL} AS label,
           count(*) OVER (PARTITION BY date_trunc('week', paid_at)) AS week_rows
    FROM {with_tracker(labelled("promo_or_primary"), "installs")} WHERE deal_type = 'repeat'"""


def monthly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all monthly reports on one snapshot and return their summary metrics."""
    inputs = PaymentInputs.from_tables(spark, data_dir, "installs", "exclusion_notes")
    return report_runs.run_monthly_reports(inputs, create_scratch_folder(spark))


def weekly_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all weekly reports on one snapshot and return their summary metrics."""
    billing = read_table(spark, data_dir, "billing_records")
    return report_runs.run_weekly_reports(
        _load_inputs_with_installs(spark, data_dir),
        billing,
        create_scratch_folder(spark),
    )
