"""Test audits, cohorts and dashboard views against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from subtally.models.survival import compute_survival_curves
from subtally.plans import (
    audits,
    cohorts,
    dashboard,
    exclusions,
    store,
    tracker_reports,
)
from subtally.plans.attribution import Attribution, compute_reinstall_inflation
from tests.compare import assert_rows
from tests.rows import (
    CANCELLED,
    SAMPLE_INSTALLS,
    SAMPLE_PAYMENTS,
    make_df,
    make_payment,
    table,
)

NOV, DEC, JAN, FEB, MAR = (
    date(2024, 11, 1),
    date(2024, 12, 1),
    *(date(2025, month, 1) for month in (1, 2, 3)),
)


def datetime_at_10am(day: str) -> datetime:
    return datetime.fromisoformat(f"{day} 10:00")


@pytest.fixture(scope="module")
def payers(spark):
    return table(spark, "payments", SAMPLE_PAYMENTS + SAMPLE_PAYMENTS[:2])


@pytest.fixture(scope="module")
def attribution(spark, payers):
    return Attribution(table(spark, "installs", SAMPLE_INSTALLS), payers)


def test_double_charges_distinguish_guests_by_subscription_id(spark):
    guest = {"email": "guest@example.com"}
    rows = [
        make_payment("1", "2025-01-01 10:00", refund="Да"),
        make_payment("2", "2025-01-01 11:00"),
        make_payment("3", "2025-01-01 12:00:01"),
        make_payment("4", "2025-01-01 12:01", amount=1),
        make_payment("5", "2025-01-01 10:00", subscription_id=1, **guest),
        make_payment("6", "2025-01-01 10:01", subscription_id=2, **guest),
        make_payment("7", "2025-01-01 10:02", subscription_id=1, **guest),
        make_payment("8", "2025-01-01 10:03", **guest),
        make_payment("9", "2025-01-01 10:04", **guest),
    ]
    double_charges_df = audits.find_double_charges(table(spark, "payments", rows * 2))
    assert_rows(
        double_charges_df.drop("email", "pack_id", "paid_at", "amount"),
        [("2", "1", 3600, True), ("7", "5", 120, False)],
    )


def test_finds_failure_streaks(spark):
    failed = {"status": CANCELLED, "cancel_reason": "no funds"}
    rows = [
        make_payment("1", "2025-01-01 10:00", **failed),
        make_payment("2", "2025-01-02 10:00", status=None),
        make_payment("3", "2025-01-03 10:00"),
        make_payment("4", "2025-01-04 10:00"),
        make_payment("5", "2025-01-05 10:00", **failed),
    ]
    assert_rows(
        audits.find_failure_streaks(table(spark, "payments", rows * 2)).drop(
            "email", "pack_id"
        ),
        [
            (
                "1",
                datetime_at_10am("2025-01-01"),
                "no funds",
                2,
                datetime_at_10am("2025-01-03"),
                349,
            ),
            ("5", datetime_at_10am("2025-01-05"), "no funds", 1, None, None),
        ],
    )


def test_billing_reconciliation(spark):
    orders = [
        ("same", 349, 561),
        ("twice", 349, 561),
        ("twice", 5, 582),
        ("lost", 7, 561),
        ("unbilled", 349, 9),
    ]
    billing_rows = [
        {
            "id": day,
            "order_id": order_id,
            "price": price,
            "app_id": app_id,
            "created_date": f"2025-06-0{day}",
        }
        for day, (order_id, price, app_id) in enumerate(orders, 1)
    ]
    payment_rows = [
        make_payment(order_id, "2025-06-02")
        for order_id in ("same", "same", "twice", "unbilled")
    ]
    payment_rows.append(make_payment("before the first record", "2025-01-01"))
    assert_rows(
        audits.reconcile_billing(
            table(spark, "billing_records", billing_rows),
            table(spark, "payments", payment_rows),
        ),
        [
            ("same", 349, 349, 1, "matched"),
            ("twice", 5, 349, 2, "amount_differs"),
            ("lost", 7, None, 1, "not_exported"),
            ("unbilled", None, 349, 0, "not_billed"),
        ],
    )


def test_dropped_payments(payers):
    assert_rows(
        audits.audit_dropped_payments(payers).drop("exported_on"),
        [
            ("usable", 14, 2, 4 * 1 + 8 * 349 + 2 * 199),
            ("not_successful", 1, 0, 199),
            ("no_date", 1, 0, 199),
            ("no_email", 1, 0, 349),
            ("no_pack_id", 1, 0, 349),
        ],
    )


def test_exclusion_impact(spark, payers):
    exclusions_df = make_df(
        spark,
        "email string, device_id string",
        [("b@example.com", "bb02"), ("c@example.com", "typo")],
    )
    expected = [
        ("b@example.com", "bb02", 3, 1047, 0),
        ("c@example.com", "typo", 0, 0, 5),
    ]
    assert_rows(exclusions.compute_exclusion_impact(payers, exclusions_df), expected)


def test_only_full_refunds_reverse_a_conversion(spark, attribution):
    rows = []
    for pack_id, refund_amount in enumerate([None, 49, 349]):
        common_fields = {"pack_id": pack_id, "device_id": None}
        rows += [
            make_payment(
                f"promo {pack_id}",
                "2024-12-05",
                "promo",
                refund_amount=1,
                **common_fields,
            ),
            make_payment(
                f"conversion {pack_id}",
                "2025-01-05",
                refund_amount=refund_amount,
                **common_fields,
            ),
            make_payment(f"renewal {pack_id}", "2025-02-05", **common_fields),
        ]
    conversions_df = tracker_reports.compute_refund_adjusted_conversions(
        table(spark, "payments", rows * 2), attribution
    )
    assert_rows(conversions_df, [(JAN, "unknown", 3, 2, 1047, 398, 649)])


def test_net_revenue_with_subtotals(spark, attribution):
    rows = [
        make_payment("1", "2025-01-01", refund_amount=49),
        make_payment("2", "2025-01-02", device_id=None),
    ]
    rows += [rows[0], make_payment("3", "2025-01-03", status=CANCELLED)]
    totals = (2, 1, 698, 49, 649)
    assert_rows(
        tracker_reports.compute_net_revenue(
            table(spark, "payments", rows), attribution
        ),
        [
            ("tracker", JAN, "P10", "ads", 1, 1, 349, 49, 300),
            ("tracker", JAN, "P10", "unknown", 1, 1, 349, 0, 349),
            ("pack", JAN, "P10", None, *totals),
            ("month", JAN, None, None, *totals),
            ("all", None, None, None, *totals),
        ],
    )


def test_install_funnel(payers, attribution):
    expected = [
        ("ads", 1, 1, 1, 1, 4 * 349),
        ("unknown", 1, 0, 0, 0, 0),
        ("social", 1, 0, 0, 0, 0),
    ]
    assert_rows(tracker_reports.build_install_funnel(payers, attribution), expected)


def test_reinstall_inflation(payers, attribution):
    assert_rows(
        compute_reinstall_inflation(payers, attribution),
        [
            ("ads", 6, 1398, 9, 2445, 1047),
            ("social", 2, 698, 8, 2096, 1398),
            ("unknown", 7, 1645, 7, 1645, 0),
        ],
    )


def test_subscription_summaries(payers, attribution):
    assert_rows(
        cohorts.summarize_subscriptions(payers, attribution).drop("email"),
        [
            (
                10,
                datetime_at_10am("2024-12-01"),
                datetime_at_10am("2024-12-31"),
                datetime_at_10am("2025-01-30"),
                4,
                1,
                2,
                1048,
                "ads",
            ),
            (
                20,
                datetime_at_10am("2024-11-20"),
                datetime_at_10am("2024-12-20"),
                datetime_at_10am("2024-12-20"),
                2,
                1,
                0,
                350,
                "ads",
            ),
            (10, None, None, datetime_at_10am("2025-03-02"), 3, 0, 0, 1047, "unknown"),
            (
                10,
                datetime_at_10am("2025-01-05"),
                datetime_at_10am("2025-02-06"),
                datetime_at_10am("2025-02-06"),
                4,
                1,
                1,
                598,
                "unknown",
            ),
        ],
    )


def test_promo_cohorts(payers):
    weekly_cohorts = [
        (date(2024, 11, 25), 10, 1),
        (date(2024, 11, 18), 20, 1),
        (date(2024, 12, 30), 10, 0),
    ]
    assert_rows(
        cohorts.build_promo_cohorts(payers),
        [
            (week, pack_id, 1, 1, on_time_count, 100.0)
            for week, pack_id, on_time_count in weekly_cohorts
        ],
    )


def test_retention_cohorts(payers, attribution):
    assert_rows(
        cohorts.build_retention_cohorts(payers, attribution),
        [
            (DEC, "ads", 0, 2, 2, 698, 698),
            (DEC, "ads", 1, 2, 1, 698, 1396),
            (FEB, "unknown", 0, 1, 1, 199, 199),
        ],
    )


def test_subscriber_movements(spark):
    rows = [make_payment(str(day), str(day)) for day in (NOV, DEC, MAR)] + [
        make_payment("b", str(DEC), email="b@example.com")
    ]
    assert_rows(
        cohorts.compute_subscriber_movements(table(spark, "payments", rows)).drop(
            "pack_id"
        ),
        [
            (NOV, 1, 1, 0, 0, 0),
            (DEC, 2, 1, 1, 0, 0),
            (JAN, 0, 0, 0, 0, 2),
            (MAR, 1, 0, 0, 1, 0),
        ],
    )


def test_survival_curves(spark):
    """Payment gaps of 2, 2, 4 and 10 days imply a 2-day billing cycle, so a subscription lapses 4 days after its last payment."""
    payment_days = {
        "a": [1, 3, 5],
        "b": [12, 16],
        "c": [7, 17],
        "d": [1],
        "e": [16, 21],
        "f": [18],
        "guest": [1, 2, 3, 4, 5],
    }
    rows = [
        make_payment("p", f"2025-01-{day:02}", email=f"{user}@example.com")
        for user in payment_days
        for day in payment_days[user]
    ]
    rows += [
        make_payment("p", "2024-12-01", "promo"),
        make_payment("p", "2025-01-10", pack_id=20),
    ]
    assert_rows(
        compute_survival_curves(
            table(spark, "payments", rows), cutoff=date(2025, 1, 20)
        ),
        [
            (10, 2, 2, 6, 0, 1, 1.0),
            (10, 4, 2, 5, 2, 0, 0.6),
            (10, 8, 2, 3, 2, 0, 0.2),
            (10, 13, 2, 1, 0, 1, 0.2),
            (20, 10, 30, 1, 0, 1, 1.0),
        ],
    )


def test_store_peer_benchmark(spark):
    schema = """file_name string, line_no long, exported_on date, app_id long, date date, visitors long, installs long,
        conversion decimal(9,2), peer_p25 decimal(9,2), peer_p75 decimal(9,2)"""
    daily_metrics = [
        ("06", 1, 1, 99),
        ("06", 100, 5, 5),
        ("07", 100, 20, 20),
        ("12", None, 7, Decimal("20.01")),
    ]
    rows = [
        ("a", line_no, FEB, 1, f"2025-01-{day}", *metrics, 10, 20)
        for line_no, (day, *metrics) in enumerate(daily_metrics)
    ]
    assert_rows(
        store.compute_peer_benchmark(make_df(spark, schema, rows)),
        [(1, date(2025, 1, 6), 3, 200, 25, 12.5, 1, 1)],
    )


SHEET = [
    (None, "01.01.25", "1.1.2025", "Итого"),
    ("organic", " 5,0", "6", "11"),
    (None, "x"),
]
GRID = [
    (1, row, column, text)
    for row, texts in enumerate(SHEET, 1)
    for column, text in enumerate(texts, 1)
]
DAILY = [
    {
        "app_id": 1,
        "date": JAN,
        "app_organic": 5,
        "app_non_organic": 2,
        "vod_conversion": 7.8,
    }
]


def test_metric_extraction_uses_last_column_for_duplicate_dates(spark):
    assert_rows(
        dashboard.extract_metric_values(table(spark, "grid_cells", GRID)),
        [(1, 2, JAN, "organic", "6", 6.0)],
    )


def test_drift_compares_numeric_values_in_publish_target_column(spark):
    drift_df = dashboard.detect_drift(
        table(spark, "daily_history", DAILY), table(spark, "grid_cells", GRID)
    )
    assert_rows(drift_df, [(1, 3, 2, JAN, "x", "2"), (1, 19, 2, JAN, None, "7,8")])


def test_weekly_pages(spark):
    daily_df = table(
        spark,
        "daily_history",
        [*DAILY, {"app_id": 1, "date": "2025-01-05", "app_organic": 8}],
    )
    pages_df = dashboard.pivot_weekly_pages(daily_df)
    assert pages_df.count() == 7
    expected_organic_row = (
        1,
        date(2024, 12, 30),
        "app_organic",
        2,
        None,
        None,
        5.0,
        None,
        None,
        None,
        8.0,
    )
    assert_rows(pages_df.filter("row_no = 2"), [expected_organic_row])
