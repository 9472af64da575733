"""Tests for reading, writing and exporting dashboards."""

import csv
import io
from datetime import date

import pytest

from subtally.jobs import dashboards
from subtally.jobs.dashboards import MissingDates
from subtally.periods import Period
from subtally.plans import dashboard, sheets
from subtally.sinks.tables import Table
from subtally.sources.exports import STORE_HEADER
from subtally.sources.files import SheetError
from tests.compare import assert_rows
from tests.rows import read_published_lines, table, write_files

CELLS = [
    (1, 1, 2, "01.06.25"),
    (1, 1, 3, "01.06.25"),
    (1, 1, 4, " 02.06.25"),
    (1, 3, 2, "kept"),
    (1, 9, 6, None),
]
DAILY_RECORDS = [
    {"app_id": 1, "date": "2025-06-01", "app_organic": 5, "vod_conversion": 40.0},
    {"app_id": 1, "date": "2025-06-03"},
    {"app_id": 1, "date": "2025-06-02", "new_users": 0},
    {"app_id": 2, "date": "2025-06-02"},
]
EXISTING_COLUMN_UPDATES = [(1, 2, 2, "5"), (1, 19, 2, "40,0")]


@pytest.fixture
def grid(spark, tmp_path):
    return dashboards.grid_table(
        spark, f"{tmp_path}/grid", table(spark, "grid_cells", CELLS)
    )


def test_new_date_columns_are_appended_in_order_idempotently(spark, grid, tmp_path):
    appended_cells = [
        (1, 1, 7, "02.06.25"),
        (1, 18, 7, "0"),
        (1, 1, 8, "03.06.25"),
        (2, 1, 1, "02.06.25"),
    ]
    for new_column_count in (3, 0):
        dashboards.publish_kpis(
            table(spark, "daily_history", DAILY_RECORDS), grid, str(tmp_path)
        )
        assert_rows(grid.read(), CELLS + EXISTING_COLUMN_UPDATES + appended_cells)
        assert (
            Table(spark, f"{tmp_path}/appended_columns").read().count()
            == new_column_count
        )


def test_skip_policy_ignores_missing_dates(spark, grid, tmp_path):
    dashboards.publish_kpis(
        table(spark, "daily_history", DAILY_RECORDS),
        grid,
        str(tmp_path),
        missing=MissingDates.SKIP,
    )
    assert_rows(grid.read(), CELLS + EXISTING_COLUMN_UPDATES)


def test_fail_policy_raises_on_missing_dates_before_writing(spark, grid, tmp_path):
    daily_history = table(spark, "daily_history", DAILY_RECORDS)
    with pytest.raises(
        dashboards.MissingDatesError, match=r"3 dates .* 02\.06\.25 \(app 1\)"
    ):
        dashboards.publish_kpis(
            daily_history, grid, str(tmp_path), missing=MissingDates.FAIL
        )
    assert not list(tmp_path.iterdir())
    dashboards.publish_kpis(
        daily_history,
        grid,
        str(tmp_path),
        Period.day(date(2025, 6, 1)),
        MissingDates.FAIL,
    )
    assert_rows(grid.read(), CELLS + EXISTING_COLUMN_UPDATES)


def test_cost_ratios_with_zero_and_missing_inputs(spark):
    columns = {
        2: ("1.6.25", "100", "4", "5"),
        3: ("2.6.25", "100,0", "0", "0"),
        4: ("3.6.25", "n/a", "1", None),
    }
    cells = [
        (1, row, column, text)
        for column, texts in columns.items()
        for row, text in zip((1, 11, 3, 7), texts)
    ]
    ratios = dashboard.cost_ratios(table(spark, "grid_cells", cells)).select(
        "col_no", *dashboard.COST_RATIO_ROWS
    )
    assert_rows(ratios, [(2, 25.0, 20.0), (3, None, 100.0), (4, None, None)])


# Two columns with the same date, each with its own spend, installs and payers, and a stale ratio.
DUPLICATE_DATE_CELLS = [
    (1, row, column, text)
    for column, texts in {
        2: ("01.06.25", "100", "1", "5", "9"),
        3: ("01.06.25", "60", "3", "0", "9"),
    }.items()
    for row, text in zip((1, 11, 3, 7, 4), texts)
]


def test_cost_ratios_are_computed_per_column_for_duplicate_dates(spark, tmp_path):
    grid = dashboards.grid_table(
        spark, str(tmp_path), table(spark, "grid_cells", DUPLICATE_DATE_CELLS)
    )
    ratios = (
        dashboards.publish_cost_ratios(grid)
        .filter("written")
        .select("row_no", "col_no", "cell_text")
    )
    assert_rows(
        ratios, [(4, 2, "100,00"), (5, 2, "20,00"), (4, 3, "20,00"), (5, 3, "60,00")]
    )


def test_two_digit_year_collision_reports_earlier_date_as_unpublished(spark, tmp_path):
    records = [
        {"app_id": 1, "date": f"{year}-06-01", "new_users": year}
        for year in (1925, 2025)
    ]
    grid = dashboards.grid_table(spark, f"{tmp_path}/grid")
    dashboards.publish_kpis(table(spark, "daily_history", records), grid, str(tmp_path))
    assert_rows(grid.read(), [(1, 1, 1, "01.06.25"), (1, 18, 1, "2025")])
    assert_rows(
        Table(spark, f"{tmp_path}/unpublished_days").read(),
        [(1, date(1925, 6, 1), "01.06.25")],
    )


def test_store_sync_updates_only_cells_outside_tolerance(spark, tmp_path):
    existing = {1: " ", 2: "n/a", 3: "13,1199", 4: "13,12", 5: " 13.14 "}
    cells = [(42, 1, day + 1, f"{day}.5.25") for day in existing] + [
        (42, 10, day + 1, existing[day]) for day in existing
    ]
    grid = dashboards.grid_table(
        spark, f"{tmp_path}/grid", table(spark, "grid_cells", cells)
    )
    header = ",".join(STORE_HEADER)
    files = {
        "app42/2025-05-07.csv": [
            header,
            *(f'{day} мая 2025 г.,1,1,"13,13 %",-,-,-,' for day in range(1, 7)),
        ],
        "app42/2025-05-08.csv": [
            header,
            "1 мая 2025 г.,1,1,-,-,-,-,",
            "Итого,1,1,5 %,-,-,-,",
            "1,2",
        ],
    }
    folder = write_files(tmp_path / "in", files)

    actions = dashboards.sync_store_folder(folder, grid, str(tmp_path)).orderBy("date")
    assert [row.action for row in actions.collect()] == [
        *["updated"] * 3,
        "current",
        "current",
        "date_missing",
    ]
    assert_rows(
        grid.read().filter("row_no = 10").select("cell_text"),
        zip(["13,13"] * 3 + ["13,12", " 13.14 "]),
    )
    rejected = Table(spark, f"{tmp_path}/rejected").read().select("line_no", "reason")
    assert_rows(
        rejected,
        [(2, "unreadable_conversion"), (3, "unreadable_date"), (4, "wrong_width")],
    )
    assert (
        dashboards.sync_store_folder(folder, grid, str(tmp_path))
        .filter("action = 'updated'")
        .isEmpty()
    )


def test_sheet_export_round_trip_preserves_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sheets, "BLOCK_ROWS", 2)
    expected = [
        (1, 1, 1, " a, b "),
        (1, 1, 3, 'a "x"; b'),
        (1, 3, 2, "a\r\nb"),
        (1, 5, 20_000, '"'),
        (2, 1, 1, "я"),
    ]
    cells = table(
        spark,
        "grid_cells",
        [
            *expected,
            (1, 2, 2, ""),
            (1, 6, 20_001, None),
            (1, 0, 1, "x"),
            (3, 1, -1, "x"),
        ],
    )
    assert_rows(
        sheets.lines_to_cells(dashboards.export_sheets(cells, str(tmp_path))), expected
    )

    text = "\n".join(read_published_lines(spark, tmp_path, "app_id=1"))
    rows = list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    assert [len(row) for row in rows] == [20_001] * 6
    assert [
        (1, r, c, cell)
        for r, row in enumerate(rows, 1)
        for c, cell in enumerate(row, 1)
        if cell
    ] == expected[:4]


def test_sheet_import_overwrites_only_matching_app(spark, either_path, tmp_path):
    cells = table(spark, "grid_cells", [(1, 9, 9, "gone"), (2, 1, 1, "other app")])
    folder = write_files(
        tmp_path / "in",
        {"app1/a.csv": [';"x', "", '""y"";";z', ""], "app1/b.csv": ["last"]},
        "\r\n",
    )
    imported = dashboards.import_sheets(
        folder, dashboards.grid_table(spark, f"{tmp_path}/grid", cells)
    )
    assert_rows(
        imported,
        [
            (1, 1, 2, 'x\r\n\r\n"y";'),
            (1, 1, 3, "z"),
            (1, 3, 1, "last"),
            (2, 1, 1, "other app"),
        ],
    )


def test_sheet_import_treats_mid_cell_quote_as_literal(spark, either_path, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"app1/a.csv": ['TV 55";5', 'paid;"6', '7";2" x', '"a', '";b"c;"', 'd"']},
    )
    imported = dashboards.import_sheets(
        folder, dashboards.grid_table(spark, f"{tmp_path}/grid")
    )
    rows = [['TV 55"', "5"], ["paid", "6\n7", '2" x'], ["a\n", 'b"c', "\nd"]]
    assert_rows(
        imported,
        [
            (1, r, c, cell)
            for r, row in enumerate(rows, 1)
            for c, cell in enumerate(row, 1)
        ],
    )


@pytest.mark.parametrize(
    ("name", "last", "fault"),
    [("app1/a.csv", '"open', "quoted"), ("a.csv", "", "app42")],
)
def test_malformed_sheet_or_missing_app_id_leaves_grid_unchanged(
    grid, tmp_path, name, last, fault
):
    with pytest.raises(SheetError, match=fault):
        dashboards.import_sheets(
            write_files(tmp_path / "in", {name: ["a;b", last, "c"]}), grid
        )
    assert_rows(grid.read(), CELLS)
