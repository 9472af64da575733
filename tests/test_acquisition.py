"""Tests for daily KPIs and campaigns. The malformed response bodies are synthetic."""

from datetime import date

import pytest
from subtally.plans import web
from subtally.sinks.tables import Table
from tests.rows import make_response, table

MONDAY = date(2025, 6, 23)
TUESDAY = date(2025, 6, 24)
WEDNESDAY = date(2025, 6, 25)
MON = str(MONDAY)
TUE = str(TUESDAY)
WED = str(WEDNESDAY)


DAILY_RESPONSES = [
    make_response(1, "installs", MON, [("AdNet", [99])]),
    make_response(
        2,
        "installs",
        MON,
        [(" Organic ", [0.1]), ("Органика", [2.2]), (None, [0.2]), ("AdNet", [3.5])],
    ),
    make_response(3, "installs", MON, http_status=500),
    make_response(
        4,
        "web",
        MON,
        [("Direct", [4]), ("internal", [1]), (" organic", [2]), (None, [None])],
        [9, 4.5, 2.675],
    ),
    make_response(5, "installs", WED, body="{}"),
    make_response(6, "web", WED, body="{}"),
    make_response(7, "web", TUE, body='{"data": ['),
]


def make_event(event_id, kind, ts, campaign, device_id="aa01"):
    return {
        "event_id": event_id,
        "kind": kind,
        "ts": ts,
        "campaign": campaign,
        "device_id": device_id,
    }


def test_rolling_visitors_include_days_without_visits(spark):
    visitor_days = [
        (1, "2025-01-01"),
        (1, "2025-01-02"),
        (2, "2025-01-02"),
        (None, "2025-01-05"),
    ]
    visits = table(
        spark,
        "visits",
        [{"visitor_id": visitor_id, "ts": day} for visitor_id, day in visitor_days],
    )
    actual = (
        web.count_rolling_visitors(visits, spans=(1, 3)).orderBy("date").drop("date")
    )
    assert actual.collect() == [(1, 1), (2, 2), (0, 2), (0, 2), (0, 0)]
