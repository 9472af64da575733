"""Tests for loading export folders into typed tables. The malformed lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest

from subtally.jobs import exports as jobs
from subtally.jobs import reports
from subtally.jobs.landing import LandingTables
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.plans.exports import find_payment_revisions
from subtally.queries.exports import (
    EXPORT_FILES_TO_CONVERSION_REPORT_SQL,
    EXPORT_FILES_TO_TRACKER_REVENUE_SQL,
)
from subtally.sinks.tables import Table
from subtally.sources import exports
from subtally.sources.files import read_export_folder
from subtally.sources.quoting import merge_multiline_records
from subtally.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import (
    CANCELLED,
    export_line,
    flat,
    read_published_lines,
    sectioned,
    table,
    write_files,
)


def write_export_files(lines, folder):
    ordered = lines.orderBy("file_name", "line_no").collect()
    return write_files(
        folder,
        {
            name: [row.line for row in rows]
            for name, rows in groupby(ordered, lambda r: r[0])
        },
    )


def test_export_folder_round_trips_with_small_input_splits(spark, samples, tmp_path):
    lines = read_table(spark, str(samples / "sf0.01"), "export_lines")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        actual = read_export_folder(spark, write_export_files(lines, tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(actual, lines)


def test_handles_special_characters_in_paths_crlf_and_bom(spark, tmp_path):
    name = "may 100%/a+b (2025-05-01 - 2025-05-31).csv"
    header, *data = flat(export_line("p1"))
    folder = write_files(
        tmp_path / "in box",
        {name: ["\N{ZERO WIDTH NO-BREAK SPACE}" + header, *data]},
        "\r\n",
    )
    metadata = ("payments_flat", None, date(2025, 5, 31))
    assert_rows(
        read_export_folder(spark, folder),
        [(name, 1, *metadata, header), (name, 2, *metadata, data[0])],
    )


def test_malformed_lines_are_rejected_and_reload_is_idempotent(spark, tmp_path):
    lines = sectioned(
        export_line("p1", pack_name='"Сказки; ""мини"""', device_id="007", email=" a "),
        export_line("p2", amount="n/a", paid_at="2025-02-30 10:00:00"),
        export_line(""),
        export_line("p3") + ";",
        "p4;349.00",
        header=" ; ".join(exports.PAYMENT_HEADER).upper(),
    )
    folder = write_files(tmp_path / "in", {"a.csv": lines})
    output = str(tmp_path / "out")
    for _ in range(2):
        loaded = jobs.load_export_folder(
            spark, folder, exports.SECTIONED_PAYMENTS, output, strict=True
        )
        assert_rows(
            loaded.select(
                "line_no", "amount", "paid_at", "pack_name", "device_id", "email"
            ),
            [
                (12, 349, datetime(2025, 5, 1, 10), 'Сказки; "мини"', "007", " a "),
                (13, None, None, None, None, None),
            ],
        )
        rejected = Table(spark, f"{output}/rejected").read().select("line_no", "reason")
        assert_rows(
            rejected, [(14, "no_payment_id"), (15, "wrong_width"), (16, "wrong_width")]
        )


def reverse_columns(lines, separator=";"):
    return [separator.join(reversed(line.split(separator))) for line in lines]


PAID_LINE = export_line("p1", email="a@example.com", device_id="aa01")
STORE_LINES = [",".join(exports.STORE_HEADER), "1 мая 2025 г.,9,3,33 %,-,-,-,"]


@pytest.mark.parametrize(
    ("layout", "lines", "expected"),
    [
        (
            exports.SECTIONED_PAYMENTS,
            sectioned(PAID_LINE),
            {"email": "a@example.com", "device_id": "aa01", "amount": 349},
        ),
        (
            exports.FLAT_PAYMENTS,
            flat(PAID_LINE),
            {"row_no": 1, "email": "a@example.com", "device_id": "aa01"},
        ),
        (
            exports.INSTALL_LOG,
            ["tracker_name,profile_id", "ads,007"],
            {"tracker_name": "ads", "profile_id": "007"},
        ),
        (
            exports.STORE_PAGE,
            STORE_LINES,
            {"date": date(2025, 5, 1), "visitors": 9, "conversion": 33},
        ),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_resolves_columns_by_header_name(spark, tmp_path, layout, lines, expected):
    folder = write_files(
        tmp_path / "in", {"swapped.csv": reverse_columns(lines, layout.separator)}
    )
    loaded = jobs.load_export_folder(
        spark, folder, layout, f"{tmp_path}/out", strict=True
    )
    assert_rows(loaded.select(*expected), [expected.values()])


def test_invalid_header_is_reported_or_raises_in_strict_mode(spark, tmp_path):
    lines = sectioned("x;5;p1;6", PAID_LINE, header='Другое;" СУММА ";id платежа;Сумма')
    folder = write_files(tmp_path / "in", {"odd.csv": lines})
    output = f"{tmp_path}/out"
    with pytest.raises(exports.UnexpectedHeaderError, match="odd.csv"):
        jobs.load_export_folder(
            spark, folder, exports.SECTIONED_PAYMENTS, output, strict=True
        )
    assert not (tmp_path / "out").exists()

    loaded = jobs.load_export_folder(spark, folder, exports.SECTIONED_PAYMENTS, output)
    assert_rows(loaded.select("payment_id", "amount", "status"), [("p1", 5, None)])
    rejected = Table(spark, f"{output}/rejected").read()
    assert_rows(
        rejected.select("line_no", "reason"),
        [(11, "unexpected_header"), (13, "wrong_width")],
    )
    report = jobs.LoadedFiles(spark, output).table.read()
    header_issues = report.select(
        "missing_captions", "repeated_captions", "unknown_captions"
    )
    assert_rows(
        header_issues, [(list(exports.PAYMENT_HEADER[2:]), ["Сумма"], ["Другое"])]
    )


def test_unknown_header_name_falls_back_to_column_position(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"log.csv": ["tracker,profile_id", "ads,007"]}
    )
    loaded = jobs.load_export_folder(
        spark, folder, exports.INSTALL_LOG, f"{tmp_path}/out"
    )
    assert_rows(loaded.select("tracker_name", "profile_id"), [("ads", "007")])
    assert_rows(
        Table(spark, f"{tmp_path}/out/rejected").read().select("reason"),
        [("unexpected_header",)],
    )


@pytest.mark.parametrize(
    ("layout", "lines"),
    [
        (exports.SECTIONED_BY_POSITION, sectioned(PAID_LINE)[:12]),
        (exports.FLAT_PAYMENTS, flat(PAID_LINE)),
        (exports.INSTALL_LOG, ["tracker_name,profile_id", "ads,007"]),
        (exports.STORE_PAGE, STORE_LINES),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_trailing_separator_in_header_does_not_drop_rows(spark, layout, lines):
    *preamble, header, line = lines
    files = {
        "whole": [*lines, line],
        "damaged": [
            *preamble,
            header + layout.separator,
            line,
            line + layout.separator,
        ],
    }
    rows = [
        (name, i, layout.kind, 1, "2025-05-01", text)
        for name in files
        for i, text in enumerate(files[name], 1)
    ]
    records = (
        layout.records(table(spark, "export_lines", rows))
        .select(*layout.fields)
        .collect()
    )
    assert len(records) == 4 and len(set(records)) == 1


def test_parses_additional_iso_timestamp_formats_when_enabled(spark, tmp_path):
    times = {
        "2025-05-01": datetime(2025, 5, 1),
        "2025-05-01T10": datetime(2025, 5, 1, 10),
        " 2025-03-09 02:30 ": datetime(2025, 3, 9, 2, 30),
        "2025-05-01 10:00:07.25": datetime(2025, 5, 1, 10, 0, 7, 250_000),
        "20250501T100007,000001Z": datetime(2025, 5, 1, 10, 0, 7, 1),
        "2025-05-01T23:59:59-03:00": datetime(2025, 5, 1, 23, 59, 59),
        **dict.fromkeys(
            ["2025-02-30", "2025-05-01 25:00", "2025-05", "01.05.2025", "today"]
        ),
    }
    folder = write_files(
        tmp_path / "in",
        {"a.csv": flat(*(export_line(text, paid_at=text) for text in times))},
    )
    loaded = jobs.load_export_folder(
        spark, folder, exports.FLAT_PAYMENTS, f"{tmp_path}/out", any_iso_time=True
    )
    assert_rows(loaded.select("payment_id", "paid_at"), times.items())
    assert (
        exports.FLAT_PAYMENTS.records(read_export_folder(spark, folder))
        .filter("paid_at IS NOT NULL")
        .isEmpty()
    )


def test_parses_multiline_quoted_fields_when_enabled(spark, either_path, tmp_path):
    texts = {"p1": ('a;\n\n"b"', "c\nd"), "p2": ("one line", None), "p3": ("\n", None)}
    quoted = {
        key: ['"' + (text or "").replace('"', '""') + '"' for text in texts[key]]
        for key in texts
    }
    lines = [
        export_line(key, pack_name=name, cancel_reason=reason)
        for key, (name, reason) in quoted.items()
    ]
    lines += [
        export_line("p4", pack_name='TV 55"'),
        'p5;"never closed',
        export_line("p6"),
    ]
    folder = write_files(tmp_path / "in", {"a.csv": flat(*lines)})
    output = f"{tmp_path}/out"
    loaded = jobs.load_export_folder(
        spark, folder, exports.FLAT_PAYMENTS, output, quoted_breaks=True
    )
    expected = [
        (2, *texts["p1"]),
        (6, *texts["p2"]),
        (7, *texts["p3"]),
        (9, 'TV 55"', None),
        (11, None, None),
    ]
    assert_rows(loaded.select("line_no", "pack_name", "cancel_reason"), expected)
    assert_rows(
        Table(spark, f"{output}/rejected").read().select("line_no", "reason"),
        [(10, "wrong_width")],
    )


def test_payment_inputs_apply_lenient_parsing_to_both_layouts(spark, tmp_path):
    first, second = (
        export_line(key, pack_name='"a\nb"', paid_at="2025-05-01")
        for key in ("p1", "p2")
    )
    folder = write_files(
        tmp_path / "in", {"a.csv": flat(first), "b.csv": sectioned(second)}
    )
    options = {"any_iso_time": True, "quoted_breaks": True}
    payments = PaymentInputs.from_export_folders(
        spark, folder, None, f"{tmp_path}/out", **options
    ).payments
    assert_rows(
        payments.select("pack_name", "paid_at"), [("a\nb", datetime(2025, 5, 1))] * 2
    )


def test_quoted_field_exceeding_line_limit_is_not_merged(spark):
    texts = ['"a', "b", 'c"', '"d', "e", "f", 'g"']
    lines = table(
        spark,
        "export_lines",
        [("f", i, "k", None, "2025-05-01", text) for i, text in enumerate(texts)],
    )
    assert_rows(
        merge_multiline_records(lines, ";", most_lines=3).select("line"),
        zip(['"a\nb\nc"', *texts[3:]]),
    )


def test_detects_layout_from_header_and_rejects_unknown_layouts(spark, tmp_path):
    files = {
        "titled.csv": ["Report, May", *sectioned(PAID_LINE)[1:]],
        "blank.csv": ["", *flat(PAID_LINE)[1:]],
        "semicolons.csv": ["tracker_name;profile_id", "ads;007"],
    }
    folder = write_files(tmp_path / "in", files)
    output = f"{tmp_path}/out"
    assert (
        jobs.load_export_folder(
            spark, folder, exports.SECTIONED_PAYMENTS, output
        ).count()
        == 1
    )
    rejected = (
        Table(spark, f"{output}/rejected").read().filter("reason = 'unknown_layout'")
    )
    assert_rows(
        rejected.select(*exports.LINEAGE_COLUMNS),
        [("blank.csv", 2), ("semicolons.csv", 1), ("semicolons.csv", 2)],
    )
    for strict_job in (
        lambda: jobs.PaymentArchive(spark, output).merge(
            read_export_folder(spark, folder), strict=True
        ),
        lambda: reports.tracker_revenue_from_files(
            spark, folder, folder, output, strict=True
        ),
    ):
        with pytest.raises(
            exports.UnexpectedHeaderError, match="2 files .* blank.csv, semicolons.csv"
        ):
            strict_job()


def test_rejects_sectioned_export_without_header(spark, tmp_path):
    lines = read_export_folder(
        spark, write_files(tmp_path / "in", {"a.csv": sectioned(PAID_LINE)})
    ).filter("line_no != 11")
    assert jobs.load_exports(
        lines, exports.SECTIONED_PAYMENTS, f"{tmp_path}/out"
    ).isEmpty()
    assert_rows(
        Table(spark, f"{tmp_path}/out/rejected").read().select("line_no", "reason"),
        [(12, "no_header")],
    )


def test_reloading_overwritten_export_replaces_its_rows(spark, tmp_path):
    for ids, truncated_lines in (
        (["may1", "may2"], ["cut;line"]),
        (["jun1", "jun2", "jun3"], []),
        (["may1"], []),
    ):
        files = {
            "ReportPayments.csv": sectioned(*map(export_line, ids), *truncated_lines),
            "other.csv": sectioned(PAID_LINE),
        }
        folder = write_files(tmp_path / "in", files)
        loaded = jobs.load_export_folder(
            spark, folder, exports.SECTIONED_PAYMENTS, f"{tmp_path}/out"
        )
        assert_rows(loaded.select("payment_id"), zip([*ids, "p1"]))
        assert_rows(
            Table(spark, f"{tmp_path}/out/rejected").read().select("line"),
            zip(truncated_lines),
        )


def test_late_arriving_older_install_log_is_ranked_first(spark, tmp_path):
    header = "tracker_name,profile_id"
    output = str(tmp_path / "out")
    folder = write_files(
        tmp_path / "in",
        {"a_2025-02-01.csv": [header, '"x, y",007', ",", "", "z,007", "a,b,c"]},
    )
    jobs.load_export_folder(spark, folder, exports.INSTALL_LOG, output)
    write_files(tmp_path / "in", {"b_2025-01-01.csv": [header, ",007"]})
    loaded = jobs.load_export_folder(spark, folder, exports.INSTALL_LOG, output)
    expected = [
        (None, "007", 1),
        ("x, y", "007", 2),
        ("z", "007", 3),
        (None, None, None),
    ]
    assert_rows(loaded.select("tracker_name", "profile_id", "install_no"), expected)


def test_control_totals(spark, tmp_path):
    lines = [
        export_line("p1"),
        export_line("p1", refund_amount="0.5"),
        export_line("p2", amount="?"),
    ]
    files = {
        "good.csv": sectioned(*lines, totals=(3, 698, 1, 0.5)),
        "cut.csv": sectioned(*lines, "p3;1", totals=(3, 698, 1, 0.5)),
        "blank.csv": sectioned(totals=(0, "", 0, 0)),
    }
    totals = jobs.check_control_totals(
        read_export_folder(spark, write_files(tmp_path / "in", files)), str(tmp_path)
    )
    refund_total = Decimal("0.5")
    assert_rows(
        totals.filter("balanced"),
        [("good.csv", 3, 698, 1, refund_total, 3, 698, 1, refund_total, 0, True)],
    )
    assert read_published_lines(spark, tmp_path / "unbalanced") == [
        "blank.csv",
        "cut.csv",
    ]


OLD_EXPORT = {
    "old_2025-05-02.csv": sectioned(
        export_line("p1"), export_line("p2"), export_line("p2")
    )
}
NEW_EXPORT = {
    "new_2025-05-09.csv": flat(export_line("p1", status=CANCELLED, amount=""))
}
MERGED = [("p1", None, "new_2025-05-09.csv", 2), ("p2", 349, "old_2025-05-02.csv", 2)]


@pytest.mark.parametrize(
    "arrivals", [(OLD_EXPORT, NEW_EXPORT, OLD_EXPORT), (NEW_EXPORT, OLD_EXPORT)]
)
def test_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, tmp_path, arrivals
):
    for batch_no, files in enumerate(arrivals):
        archive = jobs.PaymentArchive(spark, f"{tmp_path}/out")
        archive.merge(
            read_export_folder(spark, write_files(tmp_path / str(batch_no), files))
        )
    assert_rows(
        archive.payments.read().select("payment_id", "amount", "file_name", "versions"),
        MERGED,
    )


def test_replacing_merged_export_retracts_its_payments(spark, tmp_path):
    archive, [name] = jobs.PaymentArchive(spark, f"{tmp_path}/out"), NEW_EXPORT
    for ids in (["p1", "gone"], ["p3"]):
        files = OLD_EXPORT | {name: flat(*map(export_line, ids))}
        archive.merge(read_export_folder(spark, write_files(tmp_path / "in", files)))
    expected = [
        ("p1", "old_2025-05-02.csv", 1),
        ("p2", "old_2025-05-02.csv", 2),
        ("p3", name, 1),
    ]
    assert_rows(
        archive.payments.read().select("payment_id", "file_name", "versions"), expected
    )


def test_revisions_compare_last_record_per_file_with_previous_file(spark, tmp_path):
    files = {
        "a_2025-05-01.csv": sectioned(export_line("p1"), export_line("p2")),
        "b_2025-05-02.csv": flat(
            export_line("p1", amount="349"),
            export_line("p2", amount="1"),
            export_line("p2"),
        ),
        "c_2025-05-03.csv": flat(export_line("p1", amount="?")),
        "d_2025-05-04.csv": sectioned(
            export_line("p1"), export_line("p2", refund="Да")
        ),
    }
    lines = read_export_folder(spark, write_files(tmp_path, files))
    layouts = exports.PAYMENT_LAYOUTS
    revisions = find_payment_revisions(
        exports.ParsedLines.of(
            exports.with_header_metadata(lines, layouts), layouts
        ).payments()
    )
    assert_rows(
        revisions.selectExpr(
            "payment_id",
            "left(old_file_name, 1)",
            "left(file_name, 1)",
            "new_amount",
            "new_refund",
        ),
        [
            ("p1", "b", "c", None, None),
            ("p1", "c", "d", 349, None),
            ("p2", "b", "d", 349, "Да"),
        ],
    )


def test_mixed_folder_sync_applies_overwrites_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped")

    log = ["tracker_name,profile_id", "ads,007"]
    initial_files = {
        "pay.csv": sectioned(export_line("may1"), export_line("may2"), "cut"),
        "log_2025-05-01.csv": [*log, "old,007"],
        "log_2025-05-02.csv": log,
        "app1/store.csv": STORE_LINES,
        "notes.txt": ["one", "", "two"],
    }
    tables = LandingTables(spark, f"{tmp_path}/out")
    folder = write_files(tmp_path / "in", initial_files)
    tables.sync_folder(folder)
    write_files(
        tmp_path / "in",
        {
            "pay.csv": reverse_columns(flat(export_line("jun1"))),
            "log_2025-05-03.csv": log,
        },
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(tables.rejected, "append", simulate_failure)
        tables.sync_folder(folder)

    assert_rows(
        tables.sync_folder(folder),
        [
            ("pay.csv", "pay.csv", "payments_flat", 1, 0, "replaced", 2, True),
            ("log_2025-05-01.csv", "log.csv", "installs", 2, 0, "loaded", 0, False),
            ("log_2025-05-02.csv", "log.csv", "installs", 1, 0, "replaced", 2, False),
            ("log_2025-05-03.csv", "log.csv", "installs", 1, 0, "unchanged", 0, True),
            ("app1/store.csv", "app1/store.csv", "store_page", 1, 0, "loaded", 0, True),
            ("notes.txt", "notes.txt", "unknown", 0, 2, "loaded", 0, True),
        ],
    )
    assert_rows(
        tables.payments.read().select("file_name", "payment_id", "amount"),
        [("pay.csv", "jun1", 349)],
    )
    assert_rows(
        tables.installs.read().select("file_name", "tracker_name", "install_no"),
        [("log.csv", "ads", 1)],
    )
    assert_rows(tables.store_page.read().select("app_id", "conversion"), [(1, 33)])
    assert_rows(
        tables.rejected.read().select(*exports.LINEAGE_COLUMNS),
        [("notes.txt", 1), ("notes.txt", 3)],
    )


@pytest.mark.parametrize("runs", ["123", "12 3", "23 1"])
def test_first_install_is_independent_of_file_batching(spark, tmp_path, runs):
    tables = LandingTables(spark, str(tmp_path))
    logs = dict(zip("123", "aba"))
    for run in runs.split():
        files = {
            day: enumerate(["tracker_name,profile_id", f"{logs[day]},007"], 1)
            for day in run
        }
        rows = [
            (
                f"{logs[day]}_2025-05-0{day}.csv",
                line_no,
                "installs",
                None,
                f"2025-05-0{day}",
                line,
            )
            for day in files
            for line_no, line in files[day]
        ]
        tables.sync(table(spark, "export_lines", rows))
    installs = tables.installs.read().select(
        "tracker_name", "exported_on", "install_no"
    )
    assert_rows(installs, [("a", date(2025, 5, 1), 1), ("b", date(2025, 5, 2), 2)])


def test_interrupted_merge_completes_on_retry(spark, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise RuntimeError("stopped")

    archive = jobs.PaymentArchive(spark, f"{tmp_path}/out")
    archive.merge(read_export_folder(spark, write_files(tmp_path / "old", OLD_EXPORT)))
    new_lines = read_export_folder(spark, write_files(tmp_path / "new", NEW_EXPORT))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(archive.payments, "upsert", simulate_failure)
        archive.merge(new_lines)
    assert_rows(archive.payments.read().select("amount"), [(349,), (349,)])
    archive.merge(new_lines)
    assert_rows(
        archive.payments.read().select("payment_id", "amount", "file_name", "versions"),
        MERGED,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (reports.conversion_report_from_files, EXPORT_FILES_TO_CONVERSION_REPORT_SQL),
        (reports.tracker_revenue_from_files, EXPORT_FILES_TO_TRACKER_REVENUE_SQL),
    ],
    ids=["conversions", "revenue"],
)
def test_reports_from_mixed_folder_match_reference_sql(
    spark, samples, tmp_path, job, statement
):
    data_dir = str(samples / "sf0.01")
    folder = write_export_files(
        read_table(spark, data_dir, "export_lines"), tmp_path / "landing"
    )
    assert_matches_sql(
        job(spark, folder, folder, f"{tmp_path}/out"), statement, data_dir
    )
    assert not Table(spark, f"{tmp_path}/out/rejected").read().isEmpty()
