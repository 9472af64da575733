"""Tests for pivoting dashboards to wide tables with one column per date and unpivoting them back."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subtally.jobs import dashboards
from subtally.periods import Period
from subtally.plans import wide
from subtally.plans.dashboard import KPI_ROWS
from subtally.sources.tables import SCHEMAS, read_table
from tests.compare import assert_rows
from tests.rows import make_df, get_physical_plan

JUNE = [None, *Period(date(2025, 6, 1), date(2025, 7, 1)).days()]


def make_df_with_column_names(spark, column_names, column_types, *rows):
    schema = ", ".join(
        f"c{i} {data_type}" for i, data_type in enumerate(column_types.split())
    )
    return make_df(spark, schema, rows).toDF(*column_names)


def test_pivot_creates_requested_date_columns_in_order_even_if_empty(spark):
    rows = [
        ("a", JUNE[1], 1),
        ("a", JUNE[2], 2),
        ("a", JUNE[2], 3),
        (None, "1925-06-02", 4),
        ("b", JUNE[9], 5),
    ]
    long_df = make_df_with_column_names(
        spark, ["the.`id`", "date", "value"], "string date long", *rows, ("c", None, 6)
    )
    wide_df = wide.pivot_dates(
        long_df, ["the.`id`"], [JUNE[2], JUNE[1], JUNE[3], JUNE[2], date(1925, 6, 2)]
    )
    assert wide_df.columns == [
        "the.`id`",
        "02.06.25",
        "01.06.25",
        "03.06.25",
        "02.06.1925",
    ]
    assert_rows(
        wide_df,
        [
            ("a", 3, 1, None, None),
            (None, None, None, None, 4),
            *((key, *[None] * 4) for key in "bc"),
        ],
    )
    assert_rows(wide.pivot_dates(long_df, ["the.`id`"], []), zip([*"abc", None]))
    unpivoted_df = wide.unpivot_dates(wide_df, ["the.`id`"]).drop("header")
    assert_rows(
        unpivoted_df,
        [("a", JUNE[1], 1), ("a", JUNE[2], 3), (None, date(1925, 6, 2), 4)],
    )


def test_pivot_rejects_dates_exceeding_spreadsheet_column_limit(spark, monkeypatch):
    monkeypatch.setattr(wide, "MOST_DATE_COLUMNS", 2)
    with pytest.raises(ValueError, match="at most 2 dates"):
        wide.pivot_dates(
            make_df(
                spark, "id long, date date, value long", [(1, day, 1) for day in JUNE]
            ),
            ["id"],
        )


def test_pivot_unpivot_round_trip(spark, samples):
    daily_df = read_table(spark, str(samples / "sf0.01"), "daily_history")
    metric_rows = [
        (row.app_id, metric, row.date, row[metric])
        for row in daily_df.collect()
        for metric in KPI_ROWS
    ]
    long_df = wide.unpivot_dates(wide.pivot_kpis(daily_df), ["app_id", "metric"])
    assert_rows(
        long_df.drop("header"),
        [(*key, float(value)) for *key, value in metric_rows if value is not None],
    )


def test_unpivot_skips_non_date_columns_and_uses_last_duplicate_date_column(spark):
    padded_header = "\N{NO-BREAK SPACE}3.6.2025\t"
    column_names = [
        "01.06.25",
        "02.06.25",
        "app",
        "Итого",
        "31.02.25",
        "2025-06-01",
        padded_header,
        "02.06.25",
        "4.6.25",
        "2025-6-5",
    ]
    wide_df = make_df_with_column_names(
        spark,
        column_names,
        "long " * 10,
        range(10),
        [0, 1, 20, 3, 4, None, None, 7, 8, 9],
    )
    long_df = wide.unpivot_dates(wide_df, ["app", "4.6.25"])
    expected = [
        (JUNE[1], "2025-06-01", 5),
        (JUNE[2], "02.06.25", 7),
        (JUNE[3], padded_header, 6),
    ]
    assert_rows(long_df, [*((2, 8, *cell) for cell in expected), (20, 8, *expected[1])])
    assert "Exchange" not in get_physical_plan(long_df)


def test_unpivot_preserves_value_types_or_casts_to_string_or_number(spark):
    wide_df = make_df_with_column_names(
        spark,
        ["id", "1.6.25", "2.6.25", "3.6.25"],
        "long int decimal(9,3) string",
        (1, 2, "2.675", " 7,8"),
    )
    assert_rows(
        wide.unpivot_dates(wide_df.drop("3.6.25"), ["id"]).select("value"),
        zip(map(Decimal, ["2", "2.675"])),
    )
    assert_rows(
        wide.unpivot_dates(wide_df, ["id"]).select("value"), zip(["2", "2.675", " 7,8"])
    )
    assert_rows(
        wide.unpivot_dates(wide_df, ["id"], as_numbers=True).select("value"),
        zip([2.0, 2.675, 7.8]),
    )


def test_unpivot_returns_no_rows_without_date_columns_and_rejects_invalid_id_columns(
    spark,
):
    wide_df = make_df_with_column_names(
        spark, ["id", "value", "twice", "twice"], "long long long long", (1, 2, 3, 4)
    )
    long_df = wide.unpivot_dates(wide_df, ["id"])
    assert (long_df.columns, long_df.collect()) == (
        ["id", "date", "header", "value"],
        [],
    )
    for id_column in ("value", "twice", "absent"):
        with pytest.raises(ValueError, match=id_column):
            wide.unpivot_dates(wide_df, [id_column])


def test_wide_dashboard_edits_update_only_matching_cells(spark, tmp_path):
    sheet = [
        [None, "1.6.25", "Итого", "02.06.25", "2025-06-01"],
        ["spend", "old", "9", "5", "4"],
        ["payers", "1"],
    ]
    cells = {
        (1, row, column): text
        for row, row_values in enumerate(sheet, 1)
        for column, text in enumerate(row_values, 1)
    }
    initial_df = make_df(
        spark,
        SCHEMAS["grid_cells"],
        [(*cell_key, text) for cell_key, text in cells.items()],
    )
    grid = dashboards.grid_table(spark, f"{tmp_path}/grid", initial_df)
    wide_df = wide.pivot_cells(grid.read(), [JUNE[1], JUNE[3]])
    assert_rows(wide_df, [(1, 2, "spend", "4", None)])

    edited_df = wide_df.select(
        "*", F.lit("5,5").alias("2.6.25"), F.lit("7").alias("9.6.25")
    )
    unmatched_edit = (1, 2, None, JUNE[9], None, "7")
    for expected in (
        [(1, 2, 4, JUNE[2], "5", "5,5"), unmatched_edit],
        [unmatched_edit],
    ):
        assert_rows(
            dashboards.apply_wide_edits(edited_df, grid, str(tmp_path)), expected
        )
        assert_rows(
            grid.read(),
            [
                (*cell_key, text)
                for cell_key, text in {**cells, (1, 2, 4): "5,5"}.items()
            ],
        )
