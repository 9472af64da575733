"""Conversion and attribution reports.

Each report takes :class:`PaymentInputs` and an output folder, and returns its metrics. It publishes a ``summary``
table and any detail tables to the folder, and writes the human-readable ``text`` last. A rerun overwrites all outputs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.functions.dates import format_week_bounds
from subtally.jobs import report_text
from subtally.jobs.parallel import run_in_parallel
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.periods import Grain
from subtally.plans import attribution, conversions, exclusions, tracker_reports
from subtally.plans.lifecycle import CONVERSION, RENEWAL, Policy, deals
from subtally.sinks.tables import publish_table
from subtally.sinks.text import publish_lines, publish_text
from subtally.sources.exports import FLAT_PAYMENTS, SECTIONED_BY_POSITION
from subtally.workspace import materialize

SUMMARY, TEXT = "summary", "text"
WEEK, MONTH = Grain.WEEK, Grain.MONTH


def weekly_conversions(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Count and list converted payers by ISO week and pack."""
    members = conversions.get_converted_payers(inputs.deals(policy, CONVERSION), WEEK)
    _, counts = _publish_members(
        members, WEEK, report_text.format_numbered_week(), output
    )
    week_start, week_end = format_week_bounds("period_start")
    return conversions.with_total_conversions(counts).select(
        *WEEK.keys(),
        "pack_name",
        week_start.alias("week_start"),
        week_end.alias("week_end"),
        "conversions",
        "total",
    )


def monthly_conversions(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Count and list converted payers by calendar month and pack."""
    members = conversions.get_converted_payers(inputs.deals(policy, CONVERSION), MONTH)
    _, counts = _publish_members(members, MONTH, MONTH.title(), output)
    return conversions.with_total_conversions(counts).select(
        *MONTH.keys(), "pack_name", MONTH.caption(), "conversions", "total"
    )


def monthly_conversion_lines(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Publish the monthly conversion report as a table with one keyed row per line, and as plain text."""
    payers = conversions.get_converted_payers(inputs.deals(policy, CONVERSION), MONTH)
    members = materialize(payers.distinct())
    rendered = report_text.conversion_lines(
        members, conversions.count_members(members), MONTH.title()
    )
    lines = publish_table(rendered, f"{output}/lines")
    publish_text([report_text.conversion_lines_section(lines)], f"{output}/{TEXT}")
    return lines.withColumnRenamed("period_start", "month_start")


def monthly_attributed_conversions(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Report monthly conversions per pack, attributed to the tracker of the device's first install."""
    attributed = inputs.attribution.first_install(inputs.deals(policy, CONVERSION))
    return _publish_attributed_conversions(attributed, MONTH, output).drop("month_name")


def weekly_attributed_conversions(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Report weekly conversions per pack, attributed to every tracker with an install on the device."""
    return _publish_attributed_conversions(
        inputs.attribution.each_tracker(inputs.deals(policy, CONVERSION)), WEEK, output
    )


def monthly_tracker_conversions(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Report conversion revenue and converted payer counts by month and first-install tracker."""
    attributed = inputs.attribution.first_install(inputs.deals(policy, CONVERSION))
    totals = publish_table(
        tracker_reports.compute_tracker_totals(attributed, MONTH), f"{output}/{SUMMARY}"
    )
    publish_text([report_text.payers_section(totals, MONTH)], f"{output}/{TEXT}")
    return _select_tracker_totals(totals, MONTH, "payers")


def monthly_tracker_renewals(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Report renewal revenue and renewal counts by month and first-install tracker."""
    return _publish_renewals(
        inputs.attribution.first_install(inputs.deals(policy, RENEWAL)), MONTH, output
    )


def weekly_tracker_conversions(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Report weekly conversion revenue by tracker, deduplicated across weeks on payer, device, tracker and amount."""
    deduplicated = tracker_reports.deduplicate_all_time(
        inputs.attribution.each_tracker(inputs.deals(policy, CONVERSION))
    )
    totals = publish_table(
        tracker_reports.compute_tracker_totals(deduplicated, WEEK).drop("payers"),
        f"{output}/{SUMMARY}",
    )
    publish_text(
        [report_text.payers_section(totals, WEEK, "payments")], f"{output}/{TEXT}"
    )
    return _select_tracker_totals(totals, WEEK, F.col("payments").alias("conversions"))


def weekly_tracker_renewals(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.PROMO_OR_PRIMARY
) -> DataFrame:
    """Report weekly renewal revenue by tracker, deduplicated per week on payer, device, tracker and amount."""
    attributed = inputs.attribution.each_tracker(inputs.deals(policy, RENEWAL))
    return _publish_renewals(
        tracker_reports.deduplicate_per_period(attributed, WEEK), WEEK, output
    )


def weekly_renewal_ledger(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.PROMO_OR_PRIMARY
) -> DataFrame:
    """List renewals by week, with one entry per renewal and matching device install."""
    attributed = inputs.attribution.each_install(inputs.deals(policy, RENEWAL))
    entries = publish_table(
        tracker_reports.build_ledger_entries(attributed), f"{output}/entries"
    )
    weekly_counts = publish_table(
        tracker_reports.count_entries_by_week(entries), f"{output}/{SUMMARY}"
    )
    publish_text(
        [report_text.ledger_section(entries, weekly_counts)], f"{output}/{TEXT}"
    )
    return tracker_reports.join_weekly_counts(entries, weekly_counts)


def monthly_tracker_deals(
    inputs: PaymentInputs,
    output: str,
    policy: Policy = Policy.AFTER_PROMO,
    all_installs: bool = False,
) -> DataFrame:
    """Publish the full monthly report: converted payers, plus conversion and renewal revenue by tracker."""
    totals = _publish_full_monthly_report(
        inputs, output, policy, all_installs, with_renewals=True
    )
    return totals.select(
        *MONTH.keys(), "tracker", "deal_type", "revenue", "payments", "payers"
    )


def monthly_tracker_conversions_all_installs(
    inputs: PaymentInputs, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Report converted payers and conversion revenue by month and tracker, attributed across all device installs."""
    totals = _publish_full_monthly_report(
        inputs, output, policy, all_installs=True, with_renewals=False
    )
    return _select_tracker_totals(totals, MONTH, "payers")


def monthly_tracker_first_autopay(inputs: PaymentInputs, output: str) -> DataFrame:
    """Publish the full monthly report with all-install attribution, treating any first autopay as a conversion."""
    totals = _publish_full_monthly_report(
        inputs, output, Policy.FIRST_AUTOPAY, all_installs=True, with_renewals=True
    )
    return tracker_reports.pivot_by_deal_type(totals).select(
        *MONTH.keys(),
        "tracker",
        "conversion_revenue",
        "payers",
        "renewal_revenue",
        "renewals",
    )


def tracker_revenue(
    inputs: PaymentInputs,
    output: str,
    all_installs: bool = False,
    list_matches: bool = True,
) -> DataFrame:
    """Aggregate payments of any status by tracker.

    If ``list_matches`` is set, also publish the individual payment-to-install matches to ``matched``.
    """
    payments = inputs.payments
    installs = inputs.attribution
    tables = {SUMMARY: attribution.tracker_revenue(payments, installs, all_installs)}
    if list_matches:
        tables["matched"] = attribution.join_payments_to_installs(
            payments, installs, all_installs
        )
    totals, *_ = _publish_tables(tables, output)
    publish_text([report_text.revenue_section(totals)], f"{output}/{TEXT}")
    return totals


def remaining_payments_report(inputs: PaymentInputs, output: str) -> DataFrame:
    """Report payer counts and revenue by month and tracker, excluding payers listed in the exclusion notes."""
    filtered_totals = exclusions.compute_filtered_totals(
        inputs.payments, inputs.excluded_pairs(), inputs.attribution
    )
    totals = publish_table(filtered_totals, f"{output}/{SUMMARY}")
    publish_text([report_text.remaining_section(totals)], f"{output}/{TEXT}")
    return totals.select(
        F.col("period_start").alias("month_start"),
        "tracker",
        MONTH.title().alias("month_label"),
        "payers",
        "revenue",
    )


def remaining_payments_ledger(inputs: PaymentInputs, output: str) -> DataFrame:
    """List the payments underlying :func:`remaining_payments_report`, one per line in no particular order."""
    filtered_ledger = exclusions.build_filtered_ledger(
        inputs.payments, inputs.excluded_pairs(), inputs.attribution
    )
    entries = publish_table(filtered_ledger, f"{output}/entries")
    publish_lines(entries.select("label"), f"{output}/{TEXT}")
    return entries


def conversion_report_from_files(
    spark: SparkSession,
    payments_dir: str,
    installs_dir: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`monthly_tracker_deals` on a folder of sectioned exports, using each payment's latest record."""
    read_options = {"layouts": [SECTIONED_BY_POSITION], "strict": strict}
    inputs = PaymentInputs.from_export_folders(
        spark, payments_dir, installs_dir, output, **read_options
    )
    return monthly_tracker_deals(inputs, output)


def tracker_revenue_from_files(
    spark: SparkSession,
    payments_dir: str,
    installs_dir: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Run :func:`tracker_revenue` on a folder of flat exports, counting every exported line and every install."""
    read_options = {"layouts": [FLAT_PAYMENTS], "latest_only": False, "strict": strict}
    inputs = PaymentInputs.from_export_folders(
        spark, payments_dir, installs_dir, output, **read_options
    )
    return tracker_revenue(inputs, output, all_installs=True)


def _publish_tables(tables: dict[str, DataFrame], output: str) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_in_parallel(
        spark,
        *(
            partial(publish_table, df, f"{output}/{name}")
            for name, df in tables.items()
        ),
    )


def _publish_members(
    members: DataFrame, grain: Grain, title: Column, output: str
) -> tuple[DataFrame, DataFrame]:
    members = publish_table(members, f"{output}/members")
    counts = publish_table(conversions.count_members(members), f"{output}/{SUMMARY}")
    publish_text(
        report_text.conversion_sections(members, counts, grain, title),
        f"{output}/{TEXT}",
    )
    return members, counts


def _publish_attributed_conversions(
    attributed: DataFrame, grain: Grain, output: str
) -> DataFrame:
    labels = conversions.get_attributed_conversions(attributed, grain)
    members, counts = _publish_members(labels, grain, grain.title(), output)
    return conversions.join_member_counts(members, counts).select(
        *grain.keys(),
        "pack_name",
        F.col("member").alias("label"),
        grain.caption(),
        "conversions",
        "total",
    )


def _publish_renewals(attributed: DataFrame, grain: Grain, output: str) -> DataFrame:
    totals = publish_table(
        tracker_reports.compute_tracker_totals(attributed, grain).drop("payers"),
        f"{output}/{SUMMARY}",
    )
    publish_text([report_text.renewals_section(totals, grain)], f"{output}/{TEXT}")
    return _select_tracker_totals(totals, grain, F.col("payments").alias("renewals"))


def _publish_full_monthly_report(
    inputs: PaymentInputs,
    output: str,
    policy: Policy,
    all_installs: bool,
    with_renewals: bool,
) -> DataFrame:
    attribute_deals = (
        inputs.attribution.each_tracker
        if all_installs
        else inputs.attribution.first_install
    )
    selected_deals = inputs.deals(
        policy, CONVERSION, *([RENEWAL] if with_renewals else [])
    )
    attributed = materialize(
        attribute_deals(selected_deals.drop("payment_id", "pack_id")).drop(
            "install_seq", "tracker_name"
        )
    )
    tables = {
        "members": conversions.get_attributed_conversions(
            deals(attributed, CONVERSION), MONTH
        ),
        SUMMARY: tracker_reports.compute_tracker_totals(attributed, MONTH, "deal_type"),
    }
    members, totals = _publish_tables(tables, output)
    sections = report_text.conversion_sections(
        members, conversions.count_members(members), MONTH, MONTH.title()
    )
    sections.append(report_text.payers_section(deals(totals, CONVERSION), MONTH))
    if with_renewals:
        sections.append(report_text.renewals_section(deals(totals, RENEWAL), MONTH))
    publish_text(sections, f"{output}/{TEXT}")
    return totals


def _select_tracker_totals(
    totals: DataFrame, grain: Grain, count_col: Column | str
) -> DataFrame:
    return totals.select(
        *grain.keys(), "tracker", grain.caption(), "revenue", count_col
    )
