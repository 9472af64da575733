"""Small synthetic edge-case tables with frequent ties, nulls, duplicates and near-identical strings."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from subtally.sources.tables import PAYMENT_FIELDS
from tests.rows import (
    AUTOPAY,
    CANCELLED,
    OK,
    PRIMARY,
    export_line,
    flat,
    make_response,
    sectioned,
    table,
)

NBSP = "\N{NO-BREAK SPACE}"
EMAILS = (
    ["guest@example.com"] * 8
    + [f"{name}@example.com" for name in "aAbcdefgя😀ｚ"]
    + ["", None]
)
DEVICES = ["0" * 16, "0a", "0a", "0A", "0b", "1c", None, "2d", "007", ""]
TRACKERS = ["ads", "Ads", "ads ", "unknown", "", "a, b", None]
CAMPAIGNS = ["Demo push", "demo push", "Demo push ", "pandemonium", "Ёлка", "", None]
PUBLISHERS = [
    "AdNet",
    "adnet",
    f"ОРГАНИКА{NBSP}",
    "(Not Set)",
    " ",
    "organic boost",
    None,
]
SOURCES = ["direct", "Direct", " organic", "ad", "", None]
FIGURES = [0, 0.5, 1.5, 2.5, 0.1, 0.2, 2.675, 0.125, -1.5, 7, 1e6, None]


def write_edge_case_tables(spark: SparkSession, output_dir: Path, seed: int) -> str:
    """Write every warehouse table to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    payments = [_random_payment(rng, f"p{i}") for i in range(400)]
    tables = {
        "payments": _with_duplicates(rng, payments),
        "installs": [
            (i - 5, rng.choice(TRACKERS), rng.choice(DEVICES[:-3])) for i in range(20)
        ],
        "billing_records": [_random_billing_record(rng, i) for i in range(80)],
        "exclusion_notes": [
            (1, "a@example.com — 0a\nguest@example.com\t— 0b;b@example.com — 1c"),
            (2, None),
        ],
        "export_lines": _random_export_lines(rng),
        "ad_events": _with_duplicates(rng, [_random_event(rng, i) for i in range(300)]),
        "push_events": _with_duplicates(
            rng, [_random_event(rng, i) for i in range(100)]
        ),
        "visits": _with_duplicates(rng, [_random_event(rng, i) for i in range(300)]),
        "report_responses": [_random_response(rng, i) for i in range(150)],
        "grid_cells": _random_grid_cells(rng),
        "daily_history": [
            _random_daily_record(rng, app_id, day)
            for app_id in (1, 2, 4)
            for day in range(20, 27, app_id)
        ],
        "campaign_history": [
            (1, "2025-06-23", name, rng.choice([0, None]), 0, 0)
            for name in CAMPAIGNS[:-1]
        ]
        * 2,
        "install_times": [
            (i, rng.choice([_random_timestamp(rng)] * 3 + [None]))
            for i in range(-3, 17)
        ],
        "tracker_spend": _with_duplicates(
            rng, [_random_charge(rng, i) for i in range(30)]
        ),
    }
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=60) + rows[:1] * 40
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp around a year boundary or DST transition. Values are often exactly 7 or 30 days apart."""
    days = rng.choice([0, 1, 2, 3, 7, 8, 14, 30, 31, 37, 63, 70, 130])
    return datetime(2024, 12, 29, 2, 30) + timedelta(
        days=days, seconds=rng.choice([0, 0, 1, -9000])
    )


def _random_payment(rng: random.Random, payment_id: str) -> dict:
    choice = rng.choice
    return {
        "payment_id": payment_id,
        "amount": choice(["349.00", "349.00", "0.10", "-5.00", "0.00", None]),
        "status": choice([OK] * 6 + ["УСПЕШНО", OK + " ", CANCELLED, None]),
        "paid_at": choice([_random_timestamp(rng)] * 8 + [None]),
        "pack_id": choice([1, 1, 1, 2, 3, None]),
        "pack_name": choice(["P", "P", 'a; "b"', "100%s", "", None]),
        "email": choice(EMAILS),
        "device_id": choice(DEVICES),
        "cancel_reason": choice(["declined", None]),
        "refund": choice([None, None, "Да"]),
        "refund_amount": choice([None, None, "1.50"]),
        "app": choice(["WEB", "A |", f"A |{NBSP}x | y ", None]),
        "payment_type": choice(
            [AUTOPAY, AUTOPAY, f"\tАВТОПЛАТЕЖ{NBSP}", "Автоплатёж", PRIMARY, None]
        ),
        "is_promo": choice([0, 0, 0, 1, 1, 2, None]),
        "exported_on": choice(["2025-06-02", "2025-06-03"]),
    }


def _random_billing_record(rng: random.Random, record_id: int) -> dict:
    return {
        "id": record_id,
        "order_id": rng.choice(
            [f"p{rng.randrange(30)}", f"other{record_id % 3}", None]
        ),
        "price": rng.choice([349, None]),
        "created_date": rng.choice(["2024-12-30 02:30", "2025-01-28 02:30", None]),
        "app_id": rng.choice([561, 582, 7, None]),
    }


def _random_charge(rng: random.Random, charge_id: int) -> tuple:
    day = rng.choice([_random_timestamp(rng).date()] * 5 + [None])
    return (
        charge_id,
        day,
        rng.choice(TRACKERS),
        rng.choice(["349.00", "698.00", "9000.00", "-400.00", "0", None]),
    )


def _random_event(rng: random.Random, event_id: int) -> dict:
    """Return a row with the columns of all three event logs."""
    choice = rng.choice
    timestamp = _random_timestamp(rng)
    return {
        "event_id": event_id,
        "visit_id": event_id,
        "ts": timestamp,
        "received_at": timestamp,
        "device_id": choice(DEVICES),
        "kind": choice(
            ["impression", "click", "click", "install", "install", "Install", None]
        ),
        "publisher": choice(PUBLISHERS),
        "campaign": choice(CAMPAIGNS),
        "sender_app_id": choice([11, 15, 16]),
        "visitor_id": choice([0, rng.randrange(60), None]),
        "source": choice(SOURCES),
        "goals": choice([["vod", "vod"], [None, "simple"], ["VOD"], [], None]),
    }


def _random_response(rng: random.Random, response_id: int) -> dict:
    choice = rng.choice
    kind = choice(["installs", "web", "funnel", "push", "push", "other"])
    days = ["2025-06-23", "2025-06-23", "2025-06-24", "2025-02-30", "2025-6-23", None]
    dimensions = {"installs": [PUBLISHERS], "web": [SOURCES]}.get(
        kind, [days, CAMPAIGNS]
    )
    entries = [
        (*map(choice, dimensions), rng.choices(FIGURES, k=rng.randrange(5)))
        for _ in range(choice([0, 3, 9]))
    ]
    overrides = {"app_id": choice([1, 2, 3]), "sender_app_id": choice([11, 12, None])}
    overrides |= choice(
        [{}] * 4
        + [{"body": choice(["{}", None, "[]", '{"data": ['])}] * 2
        + [{"http_status": 500}]
    )
    day = choice(["2025-06-16", "2025-06-23", "2025-06-23", "2025-06-25"])
    return make_response(
        response_id,
        kind,
        day,
        entries,
        choice([rng.choices(FIGURES, k=4), [1], None]),
        **overrides,
    )


def _random_grid_cells(rng: random.Random) -> list[tuple]:
    headers = [
        "23.06.25",
        "23.06.25",
        "24.06.25",
        " 22.6.2025 ",
        "2025-06-21",
        "31.06.25",
        "Итого",
        None,
    ]
    values = [
        "0",
        "4",
        "7,8",
        f" 13.13{NBSP}",
        "13,12",
        "-2",
        "12%",
        "",
        'a;"b"\n',
        None,
    ]
    cells = [
        (app_id, row, column)
        for app_id in (1, 2, 3)
        for row in (1, 2, 3, 7, 10, 11)
        for column in range(1, 9)
    ]
    return [
        (*cell, rng.choice(headers if cell[1] == 1 else values))
        for cell in cells
        if rng.random() < 0.85
    ]


def _random_daily_record(rng: random.Random, app_id: int, day: int) -> tuple:
    rates = [
        None if value is None else float(value) for value in rng.choices(FIGURES, k=2)
    ]
    return (app_id, date(2025, 6, day), *rng.choices([0, 12, -1, None], k=5), *rates)


def _random_export_lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def make_csv_line(values: list, separator: str = ",") -> str:
        texts = ["" if value is None else str(value) for value in values]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        fields = [
            q if separator in text or rng.random() < 0.1 else text
            for text, q in zip(texts, quoted)
        ]
        return separator.join(choice([fields] * 12 + [fields[:-1], [*fields, ""], []]))

    def make_payment_line() -> str:
        row = _random_payment(rng, choice([f"p{rng.randrange(150)}"] * 9 + [""]))
        row |= choice(
            [{}] * 6
            + [
                {"amount": "1e2"},
                {"pack_id": "1.0"},
                {"paid_at": "2025-02-30T10:00:00"},
            ]
        )
        return make_csv_line([row.get(name) for name in PAYMENT_FIELDS], ";")

    def make_store_line() -> str:
        day = choice(
            [
                f"{choice([21, 22, 23, 24, 31])}{NBSP}{choice(['июн.', 'ИЮНЯ'])} 2025{choice(['', ' г. '])}"
            ]
            * 6
            + ["-"]
        )
        counts = rng.choices(["0", f"1{NBSP}200", "7", "-", ""], k=2)
        return make_csv_line(
            [
                day,
                *counts,
                *rng.choices(["13,13 %", "7,8%", "30 %", "-"], k=4),
                choice([None, "a, b"]),
            ]
        )

    file_builders = {
        "payments_sectioned": lambda: sectioned(
            *(make_payment_line() for _ in range(60)), totals=(1, "1.5", "?", "")
        ),
        "payments_flat": lambda: flat(*(make_payment_line() for _ in range(20))),
        "installs": lambda: [
            "tracker_name,profile_id",
            *(make_csv_line([choice(TRACKERS), choice(DEVICES)]) for _ in range(6)),
        ],
        "store_page": lambda: [
            "Date,a,b,c,d,e,f,g",
            *(make_store_line() for _ in range(12)),
        ],
    }
    rows = []
    for kind, build_file in file_builders.items():
        for name, app_id in zip("aBя😀", (1, 1, 2, None)):
            metadata = (
                kind,
                app_id if kind == "store_page" else None,
                choice(["2025-06-01", "2025-06-02"]),
            )
            rows += [
                (f"{name}/{kind}.csv", line_no, *metadata, text)
                for line_no, text in enumerate(build_file(), 1)
            ]
    return rows + _make_malformed_exports()


def _make_malformed_exports() -> list[tuple]:
    """Build payment exports with extra, missing, corrupt or reordered header columns and rows of varying width."""
    corruptions = {
        "wide": lambda columns: [*columns, ""],
        "cut": lambda columns: columns[:-1],
        "garbled": lambda columns: [*columns[:2], "?"],
        "swapped": lambda columns: [*columns[:-2], columns[-1], columns[-2]],
        "doubled": lambda columns: [*columns, columns[2]],
    }
    rows = []
    for kind, build_file, header_index in (
        ("payments_flat", flat, 0),
        ("payments_sectioned", sectioned, 10),
    ):
        for name, corrupt in corruptions.items():
            payment_line = export_line(f"{name} {kind}", payment_type="7", is_promo="1")
            lines = build_file(
                payment_line, payment_line + ";", payment_line.rpartition(";")[0]
            )
            lines[header_index] = ";".join(corrupt(lines[header_index].split(";")))
            rows += [
                (f"{name}/{kind}.csv", line_no, kind, None, "2025-06-02", text)
                for line_no, text in enumerate(lines, 1)
            ]
    return rows
