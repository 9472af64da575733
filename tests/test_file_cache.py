"""Tests that folder-level jobs read only new and changed files and still match a full reload."""

import os

from subtally.jobs import dashboards
from subtally.jobs.exports import check_export_folder
from subtally.jobs.file_cache import FileCache
from subtally.jobs.manifest import Scan
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.sources.exports import FLAT_PAYMENTS, INSTALL_HEADER, STORE_HEADER
from subtally.sources.tables import SCHEMAS
from tests.compare import assert_rows
from tests.rows import (
    export_line,
    flat,
    make_df,
    read_published_lines,
    sectioned,
    write_files,
)


def corrupt_preserving_metadata(path):
    """Overwrite a file with invalid data, preserving its size and timestamps, so that a re-read is detectable."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_cache_tracks_added_changed_and_deleted_files(spark, tmp_path):
    def read_cached(scan_options=Scan(), **settings):
        cache = FileCache(spark, str(folder), f"{tmp_path}/out", **settings)
        return cache.read(
            lambda lines: lines.filter("line != ''").select("line", "file_name"),
            scan_options,
        )

    write_files(folder := tmp_path / "in [1]", {name: ["old"] for name in "abcde"})
    assert_rows(read_cached(), [("old", name) for name in "abcde"])
    corrupt_preserving_metadata(folder / "a")
    write_files(folder, {"b": ["revised"], "c": [], "f": ["new"]})
    (folder / "d").write_text("\N{BYTE ORDER MARK}", encoding="utf-8")
    (folder / "e").unlink()
    changed_rows = [("revised", "b"), ("new", "f")]
    assert_rows(read_cached(), [("old", "a"), *changed_rows])
    assert_rows(read_cached(strict=True), [("????", "a"), *changed_rows])
    assert_rows(read_cached(Scan(recheck=True)), [("????", "a"), *changed_rows])


def test_control_totals_include_cached_files(spark, tmp_path):
    balanced = sectioned(export_line("a"), totals=(1, "349.00", 0, 0))
    folder = write_files(
        tmp_path / "in", {"a.csv": balanced, "b.csv": sectioned(export_line("b"))}
    )
    check_export_folder(spark, folder, f"{tmp_path}/out")
    corrupt_preserving_metadata(tmp_path / "in/a.csv")
    write_files(
        tmp_path / "in", {"b.csv": balanced, "c.csv": sectioned(export_line("c"))}
    )
    totals = check_export_folder(spark, folder, f"{tmp_path}/out")
    assert_rows(
        totals.select("file_name", "balanced"),
        [("a.csv", True), ("b.csv", True), ("c.csv", False)],
    )
    assert read_published_lines(spark, tmp_path / "out/unbalanced") == ["c.csv"]


def test_payment_inputs_merge_cached_exports_with_new_revisions(spark, tmp_path):
    # The two folders use the same file name.
    file_name = "2025-06-01.csv"
    payments_dir = write_files(
        tmp_path / "payments", {file_name: flat(export_line("a"), export_line("b"))}
    )
    logs_dir = write_files(
        tmp_path / "logs", {file_name: [",".join(INSTALL_HEADER), "ads,aa01"]}
    )
    PaymentInputs.from_export_folders(
        spark, payments_dir, logs_dir, f"{tmp_path}/out", [FLAT_PAYMENTS]
    )
    corrupt_preserving_metadata(tmp_path / "payments" / file_name)
    corrupt_preserving_metadata(tmp_path / "logs" / file_name)
    write_files(
        tmp_path / "payments", {"2025-06-08.csv": flat(export_line("b", amount="1"))}
    )
    inputs = PaymentInputs.from_export_folders(
        spark, payments_dir, logs_dir, f"{tmp_path}/out", [FLAT_PAYMENTS]
    )
    assert_rows(
        inputs.payments.selectExpr("payment_id", "int(amount)"), [("a", 349), ("b", 1)]
    )
    assert_rows(inputs.installs.drop("install_seq"), [("ads", "aa01")])


def test_corrects_mistyped_cell_from_cached_export(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": [",".join(STORE_HEADER), '1 мая 2025 г.,9,2,"21,5 %",-,-,-,']},
    )
    header = (7, 1, 2, "01.05.25")
    grid = dashboards.grid_table(
        spark, f"{tmp_path}/grid", make_df(spark, SCHEMAS["grid_cells"], [header])
    )
    dashboards.sync_store_folder(folder, grid, f"{tmp_path}/out", app_id=7)
    corrupt_preserving_metadata(tmp_path / "in/a.csv")
    grid.upsert(make_df(spark, SCHEMAS["grid_cells"], [(7, 10, 2, "12,5")]))
    actions = dashboards.sync_store_folder(folder, grid, f"{tmp_path}/out", app_id=7)
    assert_rows(actions.select("old_text", "action"), [("12,5", "updated")])
    assert_rows(grid.read(), [header, (7, 10, 2, "21,50")])
