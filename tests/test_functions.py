"""Tests for column expressions and periods. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from subtally.functions import dates, numbers, payments, text, traffic
from subtally.periods import Grain, Period
from tests.rows import make_df

NBSP = "\N{NO-BREAK SPACE}"
NARROW = "\N{NARROW NO-BREAK SPACE}"

CASES = {
    "strip": (text.strip_whitespace, {f"\t a b{NBSP}\n": "a b", " ": "", None: None}),
    "integer": (
        numbers.parse_integer,
        {"007": 7, "-3": -3, "1.0": None, " 1": None, "1\n": None, "9" * 20: None},
    ),
    "money": (
        numbers.parse_decimal,
        {
            "349.5": Decimal("349.50"),
            "-2": -2,
            "1,5": None,
            "1e3": None,
            "NaN": None,
            "9" * 17: None,
            "": None,
        },
    ),
    "typed number": (
        numbers.parse_typed_number,
        {
            f" 7,8{NBSP}": 7.8,
            "-0.25": -0.25,
            "12%": None,
            "1 000": None,
            "-": None,
            "1,2,3": None,
            "": None,
        },
    ),
    "spaced count": (
        numbers.parse_spaced_count,
        {f"1{NBSP}782": 1782, "5": 5, "-": None, "1,5": None},
    ),
    "percent": (
        numbers.parse_percent,
        {f"21,5{NBSP}%": Decimal("21.50"), "30 %": 30, "-": None, "%": None},
    ),
    "timestamp": (
        dates.parse_timestamp,
        {
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            "2025-05-01T10:00:01": datetime(2025, 5, 1, 10, 0, 1),
            "2025-02-30 10:00:00": None,
            "2025-05-01 24:00:00": None,
            "0000-01-01 00:00:00": None,
            "2025-05-01": None,
            "нет данных": None,
        },
    ),
    "day-first date": (
        dates.parse_day_first_date,
        {
            "05.06.25": date(2025, 6, 5),
            "1.2.95": date(2095, 2, 1),
            f" 5.6.2025{NBSP}": date(2025, 6, 5),
            "2025-06-05": date(2025, 6, 5),
            "2025-6-5": None,
            "31.02.25": None,
            "5.6.025": None,
            "Итого, неделя 3": None,
        },
    ),
    "russian date": (
        dates.parse_russian_date,
        {
            f"3 мая 2024{NARROW}г.": date(2024, 5, 3),
            f" 1{NBSP}АВГ.{NBSP}2024 Г. ": date(2024, 8, 1),
            "31 фев. 2024 г.": None,
            "3 май 2024": None,
            "3 мая 24 г.": None,
            "junk": None,
            **{
                f"2 {name} 2024": date(2024, n, 2)
                for n, names in enumerate(dates.RUSSIAN_MONTHS, 1)
                for name in names
            },
        },
    ),
    "organic publisher": (
        traffic.is_organic_publisher,
        {
            " Organic ": True,
            f"ОРГАНИКА{NBSP}": True,
            "(not set)": True,
            "\t": True,
            None: True,
            "Organic Boost": False,
        },
    ),
    "organic source": (
        traffic.is_organic_source,
        {"DiRect": True, " organic": False, "ad": False, None: False},
    ),
    "keyword": (
        lambda column: text.contains_keyword(column, "de.mo^"),
        {"try DE.MO^ free": True, "dexmo^": False, None: False},
    ),
    "quoting": (
        lambda column: text.quote_field(column, ";"),
        {
            " a, b ": " a, b ",
            "a;b": '"a;b"',
            'say "hi"': '"say ""hi"""',
            "a\nb": '"a\nb"',
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_functions(spark, name):
    function, expected = CASES[name]
    values = make_df(spark, "value string", [(value,) for value in expected])
    assert dict(values.select("value", function("value")).collect()) == expected


def test_extracts_tracker_from_app_label(spark):
    expected = {
        "TV |  Demo | beta ": "Demo | beta ",
        f"A |{NBSP}Лайт": "Лайт",
        "A |": "",
        "WEB": None,
        None: None,
    }
    apps = make_df(spark, "app string", [(app,) for app in expected])
    assert (
        dict(apps.select("app", payments.extract_tracker_from_app_label()).collect())
        == expected
    )


def test_labels_handle_null_fields(spark):
    df = make_df(
        spark,
        "email string, device_id string, tracker string, amount decimal(18,2)",
        [{"email": "a"}],
    )
    assert tuple(
        df.select(payments.payer_label(), payments.payment_label()).first()
    ) == (None, "a —  — [] — ₽")


def test_format_decimal_comma_rounds_half_even(spark):
    expected = [
        (7.8, "7,8", "7,80"),
        (40.0, "40,0", "40,00"),
        (2.675, "2,68", "2,68"),
        (0.125, "0,12", "0,12"),
    ]
    expected += [
        (-0.001, "0,0", "0,00"),
        (1e8, "100000000,0", "100000000,00"),
        (float("inf"), None, None),
    ]
    values = make_df(spark, "x double", [row[:1] for row in expected])
    assert (
        values.select(
            "x",
            numbers.format_decimal_comma("x", False),
            numbers.format_decimal_comma("x", True),
        ).collect()
        == expected
    )


def test_rounded_percent_equals_exact_fractions(spark):
    pairs = make_df(
        spark,
        "part long, whole long",
        [(k, n) for n in (7, 32, 160, 4000) for k in range(n + 1)] + [(0, 0)],
    )
    for part, whole, actual in pairs.select(
        "*", numbers.rounded_percent("part", "whole")
    ).collect():
        assert actual == (
            float(round(Fraction(100 * part, whole), 2)) if whole else None
        )


def test_weeks_follow_iso_calendar(spark):
    days = spark.sql(
        "SELECT explode(sequence(DATE '2019-12-20', DATE '2027-01-10')) AS day"
    )
    weeks = days.select("day", Grain.WEEK.start("day")).select(
        "day", *Grain.WEEK.keys(), Grain.WEEK.title()
    )
    for day, year, week, title in weeks.collect():
        assert (year, week) == day.isocalendar()[:2]
        assert (
            title
            == f"{date.fromisocalendar(year, week, 1)}/{date.fromisocalendar(year, week, 7)}"
        )


def test_seconds_between_ignores_daylight_saving(spark):
    times = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [("2025-03-09 02:30", "2025-03-10 02:30:01")],
    )
    assert (
        times.select(dates.seconds_between("a", "b")).first()[0]
        == dates.DAY_SECONDS + 1
    )


@pytest.mark.parametrize("as_of", [date(2025, 1, 6), date(2025, 1, 12)])
def test_last_full_week(as_of):
    assert Period.last_full_week(as_of) == Period(date(2024, 12, 30), date(2025, 1, 6))


def test_period_is_half_open(spark):
    timestamps = [
        "2025-01-04 23:59:59",
        "2025-01-05 00:00",
        "2025-01-05 23:59:59",
        "2025-01-06 00:00",
        None,
    ]
    filtered = Period.day_before(date(2025, 1, 6)).select(
        make_df(spark, "ts timestamp_ntz", zip(timestamps)), "ts"
    )
    assert filtered.select(F.day("ts")).collect() == [(5,), (5,)]
