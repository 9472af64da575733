"""Tests that incremental updates scan a bounded number of rows as history grows and match a full recompute."""

import random
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from subtally.jobs import dashboards
from subtally.jobs.grid_index import GridIndex
from subtally.jobs.labels import IncrementalLabels
from subtally.plans.dashboard import extract_layout_cells
from subtally.plans.lifecycle import Policy, label_payments
from subtally.sinks import tables
from subtally.sinks.tables import Table
from subtally.sources.tables import read_table, stream_table
from subtally.streaming import exports, payments
from subtally.streaming.acquisition import maintain_visitor_kpis
from subtally.streaming.runner import Schedule
from tests.compare import assert_rows
from tests.rows import export_line, flat, make_df, make_payment, count_input_rows, table

GROUP_ROWS = 200


@pytest.fixture(autouse=True)
def small_row_groups(monkeypatch):
    monkeypatch.setattr(tables, "ROW_GROUP_ROWS", GROUP_ROWS)


def rows_scanned(rows):
    """Return the number of rows output by file scans, before filtering. The plan must have no shuffles."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def _payments(numbers, day):
    """Build ten payments per payer, with every third payment assigned to the placeholder email."""
    payers = {
        number: f"{number // 10 if number % 3 else 'guest'}@example.com"
        for number in numbers
    }
    return [
        make_payment(
            f"{day}/{i}", day, "autopay" if i % 10 else "promo", email=payers[i]
        )
        for i in payers
    ]


def _make_visits(numbers, day):
    return [
        {"visit_id": number + int(day[-2:]) * 10**6, "visitor_id": number, "ts": day}
        for number in numbers
    ]


def _make_export_lines(numbers, day):
    lines = flat(*(export_line(f"p{number}") for number in numbers))
    return [
        (f"{day}.csv", line_no, "payments_flat", None, day, line)
        for line_no, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize(
    ("job", "name", "make"),
    [
        (payments.maintain_weekly_conversions, "payments", _payments),
        (maintain_visitor_kpis, "visits", _make_visits),
        (exports.ingest_export_lines, "export_lines", _make_export_lines),
    ],
)
def test_small_batch_scan_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, job, name, make
):
    def run_batch(folder, rows):
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(
            f"{folder}/in"
        )
        job(
            stream_table(spark, f"{folder}/in", name),
            f"{folder}/out",
            Schedule(state_partitions=2),
        ).wait()

    # Twelve keys, one with a late-arriving row that predates all others.
    batch = make(range(0, 110, 10), "2025-06-03") + make([121], "2025-06-01")
    scanned_counts, original_read = [], Table.read
    for size in (6_000, 60_000):
        run_batch(tmp_path / str(size), make(range(size), "2025-06-02"))
        reads = []
        with monkeypatch.context() as patch:
            patch.setattr(
                Table,
                "read",
                lambda *args, **kwargs: reads.append(original_read(*args, **kwargs))
                or reads[-1],
            )
            run_batch(tmp_path / str(size), batch)
        scanned_counts.append(sum(map(rows_scanned, reads)))
    assert 0 < min(scanned_counts) and max(scanned_counts) <= 2 * 13 * GROUP_ROWS


def test_daily_publish_scan_stays_bounded_as_grid_grows(spark, tmp_path):
    def publish(grid, *days):
        daily = [
            {"app_id": app, "date": day, "app_non_organic": 2}
            for app in range(5)
            for day in days
        ]
        return dashboards.publish_kpis(
            table(spark, "daily_history", daily),
            grid,
            f"{tmp_path}/out",
            cost_ratios=True,
        )

    scanned_counts = []
    for width in (100, 1000):
        key_exprs = [
            "id % 5 AS app_id",
            "int(id div 5 % 20 + 1) AS row_no",
            "int(id div 100 + 1) AS col_no",
        ]
        text_expr = "if(row_no = 1, date_format(DATE '2025-06-01' - col_no, 'dd.MM.yy'), string(row_no)) AS cell_text"
        cells = (
            spark.range(100 * width).selectExpr(*key_exprs).selectExpr("*", text_expr)
        )
        grid = dashboards.grid_table(spark, f"{tmp_path}/{width}")
        grid.replace(cells)
        publish(grid, "2025-06-01")
        scanned_counts.append(
            count_input_rows(spark, partial(publish, grid, "2025-05-31", "2025-06-02"))
        )
        changed = grid.read().filter(
            f"app_id = 0 AND (col_no = 1 AND row_no = 4 OR col_no > {width} AND row_no = 1)"
        )
        expected = [(1, "5,50"), (width + 1, "01.06.25"), (width + 2, "02.06.25")]
        assert_rows(changed.select("col_no", "cell_text"), expected)
    assert 0 < min(scanned_counts) and max(scanned_counts) <= 15 * GROUP_ROWS


def test_grid_index_stays_in_sync_after_upsert_and_replace(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_SEPARATE_WRITES", 2)
    monkeypatch.setattr(tables, "REWRITE_SHARE", 100)
    grid = dashboards.grid_table(spark, str(tmp_path))
    headers = make_df(spark, "header string", zip("abc"))
    writes = [
        (
            grid.upsert,
            [
                (1, 1, 1, "a"),
                (1, 1, 2, "a"),
                (1, 11, 1, "5"),
                (1, 11, 2, "6"),
                (2, 9, 4, None),
            ],
        ),
        (
            grid.upsert,
            [
                (1, 1, 3, "b"),
                (1, 7, 3, "2"),
                (1, 1, 4, "a"),
                (2, 2, 1, "x"),
                (3, 1, 1, "c"),
            ],
        ),
        (grid.upsert, [(1, 1, 1, None)]),
        (grid.upsert, [(1, 11, 3, "7"), (2, 1, 5, "b")]),
        (grid.replace, [(1, 1, 2, "c")]),
    ]
    for write, cells in writes:
        write(table(spark, "grid_cells", cells))
        assert_rows(
            GridIndex(grid).cells_for(headers),
            extract_layout_cells(grid.read()).drop("header"),
        )


@pytest.mark.parametrize("policy", Policy)
def test_incremental_labels_match_full_recompute(spark, awkward_dir, tmp_path, policy):
    """Payments arrive mostly in time order, with some duplicates, covering both in-order appends and relabelling."""
    df = read_table(spark, awkward_dir, "payments")
    ordered = df.orderBy(F.asc_nulls_last("paid_at"), "payment_id").collect()
    rng = random.Random(0)
    batch_ids = [
        rng.randrange(3) if rng.random() < 0.1 else 3 * i // len(ordered)
        for i in range(len(ordered))
    ]
    incremental = IncrementalLabels(spark, str(tmp_path), policy)
    for batch_id in range(3):
        incremental.add(
            table(
                spark,
                "payments",
                [
                    row
                    for row, row_batch in zip(ordered, batch_ids)
                    if row_batch == batch_id
                ],
            )
        )
    expected = label_payments(df, policy, distinct=True)
    assert_rows(
        incremental.labels.read().select("payment_id", "deal_type"),
        expected.select("payment_id", "deal_type"),
    )
