"""Tests for payment report metrics, text output and multi-report runs."""

from dataclasses import replace
from datetime import date

import pytest

from subtally.jobs import report_runs, reports
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.plans.exclusions import excluded_pairs
from subtally.sinks.tables import Table
from tests.compare import assert_rows
from tests.rows import (
    SAMPLE_INSTALLS,
    SAMPLE_PAYMENTS,
    make_payment,
    read_published_lines,
    table,
)


@pytest.fixture
def inputs(spark):
    notes_df = table(spark, "exclusion_notes", [(1, "a@example.com — aa01")])
    return PaymentInputs(
        table(spark, "payments", SAMPLE_PAYMENTS),
        table(spark, "installs", SAMPLE_INSTALLS),
        notes_df,
    )


def render_report_lines(spark, report_fn, inputs, output_dir, **options):
    report_fn(inputs, str(output_dir), **options)
    return [line for line in read_published_lines(spark, output_dir / "text") if line]


def test_weekly_conversions_use_iso_year_and_rerun_overwrites_output(
    spark, inputs, tmp_path
):
    metrics_df = reports.weekly_conversions(inputs, str(tmp_path)).select(
        "iso_year", "iso_week", "conversions", "total"
    )
    assert_rows(metrics_df, [(2024, 51, 1, 3), (2025, 1, 1, 3), (2025, 6, 1, 3)])
    assert render_report_lines(spark, reports.weekly_conversions, inputs, tmp_path) == [
        "Переходы по неделям и пакетам:",
        "6 Неделя (03.02–09.02) — P10: 1",
        "1 Неделя (30.12–05.01) — P10: 1",
        "51 Неделя (16.12–22.12) — P20: 1",
        "Всего переходов: 3",
        "6 Неделя (03.02–09.02) — P10:",
        "  c@example.com — cc03",
        "1 Неделя (30.12–05.01) — P10:",
        "  a@example.com — aa01",
        "51 Неделя (16.12–22.12) — P20:",
        "  a@example.com — aa01",
    ]


def test_conversion_with_null_device_id_keeps_group_with_zero_count(spark, tmp_path):
    rows = [
        make_payment("1", "2025-05-01", "promo"),
        make_payment("2", "2025-05-08", device_id=None),
    ]
    inputs = PaymentInputs(table(spark, "payments", rows))
    assert_rows(
        reports.monthly_conversions(inputs, str(tmp_path)),
        [(2025, 5, "P10", "May", 0, 0)],
    )
    lines = render_report_lines(
        spark, reports.monthly_conversion_lines, inputs, tmp_path
    )
    assert lines == ["May 2025 — P10: 0", "Всего переходов: 0", "May 2025 — P10:"]


def test_full_monthly_report(spark, inputs, tmp_path):
    assert render_report_lines(
        spark, reports.monthly_tracker_deals, inputs, tmp_path
    ) == [
        "Переходы по месяцам и пакетам:",
        "February 2025 — P10: 1",
        "December 2024 — P10: 1",
        "December 2024 — P20: 1",
        "Всего переходов: 3",
        "February 2025 — P10:",
        "  c@example.com — cc03 — [unknown] — 199.00₽",
        "December 2024 — P10:",
        "  a@example.com — aa01 — [ads] — 349.00₽",
        "December 2024 — P20:",
        "  a@example.com — aa01 — [ads] — 349.00₽",
        "Статистика по трекерам по месяцам:",
        "February 2025 — unknown: 1 пользователей, 199.00₽",
        "December 2024 — ads: 1 пользователей, 698.00₽",
        "Статистика по повторным платежам (repeat) по месяцам и трекерам:",
        "January 2025 — ads: 2 повторных платежей, 698.00₽",
    ]


def test_duplicate_conversions_count_once_under_lowest_pack(inputs, tmp_path):
    conversions_df = reports.weekly_tracker_conversions(inputs, str(tmp_path)).drop(
        "week_range"
    )
    assert_rows(
        conversions_df,
        [
            (2025, 1, "ads", 349, 1),
            (2025, 1, "social", 349, 1),
            (2025, 6, "unknown", 199, 1),
        ],
    )


def test_weekly_renewals_are_sorted_newest_first_then_by_revenue(
    spark, inputs, tmp_path
):
    assert render_report_lines(
        spark, reports.weekly_tracker_renewals, inputs, tmp_path
    )[1:] == [
        "2025-02-24/2025-03-02 — ads: 1 повторных платежей, 349.00₽",
        "2025-02-24/2025-03-02 — unknown: 1 повторных платежей, 349.00₽",
        "2025-01-27/2025-02-02 — ads: 2 повторных платежей, 698.00₽",
        "2025-01-27/2025-02-02 — social: 1 повторных платежей, 349.00₽",
        "2025-01-27/2025-02-02 — unknown: 1 повторных платежей, 349.00₽",
    ]


def test_ledger_is_sorted_oldest_first_with_null_dates_last(
    spark, either_path, inputs, tmp_path
):
    lines = render_report_lines(spark, reports.weekly_renewal_ledger, inputs, tmp_path)[
        1:
    ]
    assert [line.partition("@")[0] for line in lines] == [
        *["2025-01-27/2025-02-02 — [6]:", "a", "a", "a", "a", "b", "b"],
        *["2025-02-24/2025-03-02 — [2]:", "b", "b"],
        *["Без даты — [1]:", "c"],
    ]


@pytest.mark.parametrize(
    ("all_installs", "lines", "matches"),
    [
        (True, ["ads: 9 платежей, 2445.00₽", "social: 8 платежей, 2096.00₽"], 20),
        (False, ["ads: 6 платежей, 1398.00₽", "social: 2 платежей, 698.00₽"], 11),
    ],
)
def test_tracker_revenue(spark, inputs, tmp_path, all_installs, lines, matches):
    assert (
        render_report_lines(
            spark, reports.tracker_revenue, inputs, tmp_path, all_installs=all_installs
        )[1:]
        == lines
    )
    assert Table(spark, f"{tmp_path}/matched").read().count() == matches


def test_remaining_payments_are_sorted_alphabetically_and_fall_back_to_app_label(
    spark, inputs, tmp_path
):
    assert render_report_lines(
        spark, reports.remaining_payments_report, inputs, tmp_path
    )[1:] == [
        "February 2025 — Demo: 2 пользователей, 747.00₽",
        "February 2025 — ads: 1 пользователей, 349.00₽",
        "February 2025 — social: 1 пользователей, 698.00₽",
        "January 2025 — Demo: 2 пользователей, 549.00₽",
        "January 2025 — ads: 1 пользователей, 349.00₽",
        "March 2025 — Demo: 1 пользователей, 349.00₽",
        "March 2025 — ads: 1 пользователей, 349.00₽",
    ]
    ledger_lines = render_report_lines(
        spark, reports.remaining_payments_ledger, inputs, tmp_path
    )
    assert len(ledger_lines) == 13 and " — dd04 — [social] — 349.00₽" in ledger_lines


def test_extracts_exclusions_from_malformed_notes(spark):
    # Synthetic notes. The last contains a very long token that must not slow down pattern matching.
    note_bodies = [
        "•a@example.com\N{NO-BREAK SPACE}—\n0a1B, b@example.com - 11, c@example.org — 22",
        "d@example.com — 33;x@example.com — 44 d@example.com — 33",
        None,
        "z" * 300_000 + " d@example.com — 33",
    ]
    exclusions_df = excluded_pairs(
        table(spark, "exclusion_notes", enumerate(note_bodies))
    )
    assert_rows(
        exclusions_df,
        [
            ("•a@example.com", "0a1", 1, 0),
            ("d@example.com", "33", 3, 1),
            (";x@example.com", "44", 1, 1),
        ],
    )


def test_report_error_names_missing_input(inputs, tmp_path):
    with pytest.raises(ValueError, match="installs"):
        reports.tracker_revenue(PaymentInputs(inputs.payments), str(tmp_path))


def test_failed_run_resumes_from_snapshot(spark, inputs, tmp_path, monkeypatch):
    def failing_step(*_):
        raise RuntimeError("stopped")

    billing_df = table(
        spark,
        "billing_records",
        [{"id": 1, "app_id": 561}, {"id": 2, "app_id": 7}, {"id": 3}],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(
            report_runs.WEEKLY_STEPS,
            "tracker_revenue_first_install",
            report_runs.ReportStep(failing_step),
        )
        report_runs.run_weekly_reports(inputs, billing_df, f"{tmp_path}/run[1]")

    inputs_without_payments = replace(inputs, payments=inputs.payments.limit(0))
    metrics_df = report_runs.run_weekly_reports(
        inputs_without_payments, billing_df.limit(0), f"{tmp_path}/run[1]"
    )
    assert_rows(
        metrics_df.filter("report NOT LIKE 'weekly%' OR report LIKE '%ledger'"),
        [
            ("billing_row_count", None, None, 1, None),
            ("tracker_revenue_first_install", None, "ads", 6, 1398),
            ("tracker_revenue_first_install", None, "social", 2, 698),
            ("weekly_renewal_ledger", date(2025, 1, 27), None, 6, None),
            ("weekly_renewal_ledger", date(2025, 2, 24), None, 2, None),
            ("weekly_renewal_ledger", None, None, 1, None),
        ],
    )
    assert not list(tmp_path.rglob("000002-*"))
