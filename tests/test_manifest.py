"""Tests that incremental folder loads read only new or changed files and match a full load."""

import os

import pytest

from subtally.cli import main
from subtally.jobs import exports as jobs
from subtally.jobs.manifest import Manifest, Scan
from subtally.sinks.tables import Table
from subtally.sources.exports import FLAT_PAYMENTS, INSTALL_HEADER, INSTALL_LOG
from tests.compare import assert_rows
from tests.rows import export_line, flat, count_input_rows, write_files


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in [1]").mkdir()
    return tmp_path / "in [1]"


@pytest.fixture
def load(spark, folder, tmp_path):
    """Provide a function that loads the folder and returns all payment IDs loaded so far."""

    def run_load(**scan_options):
        loaded_df = jobs.load_export_folder(
            spark,
            str(folder),
            FLAT_PAYMENTS,
            f"{tmp_path}/out",
            scan=Scan(**scan_options),
        )
        return loaded_df.select("payment_id")

    return run_load


def write_export_with_mtime(folder, file_name, *payment_ids, second=1_750_000_000):
    write_files(folder, {file_name: flat(*map(export_line, payment_ids))})
    os.utime(folder / file_name, (second, second))


@pytest.fixture
def stopped_load(load, monkeypatch):
    """Provide a load that fails after storing its records, or just before if ``storing`` is false."""
    original_store_records = jobs.store_records

    def run_failing_load(storing=True, **scan_options):
        def failing_store_records(*args):
            if storing:
                original_store_records(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(jobs, "store_records", failing_store_records)
            load(**scan_options)

    return run_failing_load


def test_incremental_load_reads_only_new_file(spark, folder, load):
    for file_index in range(10):
        write_export_with_mtime(
            folder, f"{file_index}.csv", *(f"p{file_index}.{i}" for i in range(1000))
        )
    assert count_input_rows(spark, load) > 10_000
    write_export_with_mtime(folder, "late 100%/a+b {c}.csv", "late")
    assert count_input_rows(spark, load) < 500
    assert count_input_rows(spark, load) < 50
    assert load().count() == 10_001


def test_overwritten_file_replaces_rows_and_recheck_detects_content_only_changes(
    spark, folder, load, tmp_path
):
    write_export_with_mtime(folder, "a.csv", "a1")
    write_export_with_mtime(folder, "b.csv", "b1")
    write_export_with_mtime(folder, "c.csv", "c1")
    load()
    write_export_with_mtime(folder, "a.csv", "a2", second=1_750_000_001)
    write_export_with_mtime(folder, "b.csv", "b22")
    write_export_with_mtime(folder, "c.csv", "c2")
    write_export_with_mtime(folder, "d.csv", "d1")
    file_states_df = (
        Manifest(spark, f"{tmp_path}/out").survey(str(folder)).orderBy("file_name")
    )
    assert [row.state for row in file_states_df.collect()] == [
        "changed",
        "changed",
        "unchanged",
        "new",
    ]
    assert_rows(load(files_per_batch=2), zip(["a2", "b22", "c1", "d1"]))
    assert_rows(load(recheck=True), zip(["a2", "b22", "c2", "d1"]))


def test_failed_load_keeps_committed_batches_and_resumes_without_duplicates(
    spark, folder, load, tmp_path, monkeypatch
):
    def fail_after_storing_b(table, arrivals, layout):
        original_store_records(table, arrivals, layout)
        if not arrivals.files.filter("file_name = 'b.csv'").isEmpty():
            raise RuntimeError("stopped")

    original_store_records = jobs.store_records
    write_export_with_mtime(folder, "a.csv", "a")
    write_export_with_mtime(folder, "b.csv", "b")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(jobs, "store_records", fail_after_storing_b)
        load(files_per_batch=1)
    # aa.csv sorts before the partially loaded b.csv, which must still be tracked after aa.csv's batch commits.
    write_export_with_mtime(folder, "aa.csv", "aa")
    assert_rows(load(files_per_batch=1), zip(["a", "aa", "b"]))
    manifest_df = Table(spark, f"{tmp_path}/out/manifest", ["file_name"]).read()
    assert_rows(
        manifest_df.select("file_name", "batch"),
        [("a.csv", 1), ("aa.csv", 2), ("b.csv", 3)],
    )


def test_file_restored_after_failed_load_is_reloaded(folder, load, monkeypatch):
    def fail_after_storing(*args):
        original_store_records(*args)
        raise RuntimeError("stopped")

    original_store_records = jobs.store_records
    write_export_with_mtime(folder, "a.csv", "old")
    load()
    write_export_with_mtime(folder, "a.csv", "wrong")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(jobs, "store_records", fail_after_storing)
        load()
    write_export_with_mtime(folder, "a.csv", "old")
    assert_rows(load(), [("old",)])


def test_empty_folder_produces_empty_table(folder, load):
    assert load().isEmpty()
    write_export_with_mtime(folder, "a.csv", "a")
    assert_rows(load(), [("a",)])


def test_consecutive_failed_loads_leave_no_stale_rows(folder, load, stopped_load):
    write_export_with_mtime(folder, "a.csv", "old")
    load()
    write_export_with_mtime(folder, "a.csv", "wrong")
    stopped_load()
    write_export_with_mtime(folder, "a.csv", "old")
    stopped_load(storing=False)
    assert_rows(load(), [("old",)])


def test_mirror_removes_rows_of_deleted_or_emptied_files_and_reloads_restored_files(
    folder, load
):
    for name in "abcd":
        write_export_with_mtime(folder, f"{name}.csv", name)
    load(mirror=True)
    (folder / "b.csv").unlink()
    (folder / "c.csv").write_bytes(b"")
    (folder / "d.csv").write_text("\N{BYTE ORDER MARK}", encoding="utf-8")
    assert_rows(load(), zip("abc"))
    assert_rows(load(mirror=True), zip("a"))
    write_export_with_mtime(folder, "b.csv", "b")
    assert_rows(load(mirror=True), zip("ab"))


def test_mirror_removes_partially_loaded_rows_and_recovers_from_own_failure(
    folder, load, stopped_load
):
    write_export_with_mtime(folder, "a.csv", "a")
    load()
    write_export_with_mtime(folder, "half.csv", "half")
    stopped_load()
    (folder / "a.csv").unlink()
    (folder / "half.csv").unlink()
    stopped_load(mirror=True)
    write_export_with_mtime(folder, "a.csv", "a")
    assert_rows(load(mirror=True), [("a",)])


def test_deleting_export_reverts_its_changes(spark, folder, tmp_path, capsys):
    def run_cli(*command):
        main([*command, str(folder), "--output", f"{tmp_path}/out"])

    initial_export = flat(export_line("revised"), export_line("same"))
    bad_export = [
        *flat(export_line("revised", amount="1"), export_line("added")),
        "too;short",
    ]
    write_files(
        folder, {"2025-06-01.csv": initial_export, "2025-06-08.csv": bad_export}
    )
    run_cli("merge-exports")
    (folder / "2025-06-08.csv").unlink()
    run_cli("pending-files")
    assert "|gone |2025-06-08.csv|" in capsys.readouterr().out
    run_cli("merge-exports", "--mirror")
    archive = jobs.PaymentArchive(spark, f"{tmp_path}/out")
    payments_df = archive.payments.read().selectExpr(
        "payment_id", "int(amount)", "versions"
    )
    assert_rows(payments_df, [("revised", 349, 1), ("same", 349, 1)])
    assert archive.rejected.read().isEmpty()


def test_deleting_install_log_renumbers_remaining_installs(spark, folder, tmp_path):
    header = ",".join(INSTALL_HEADER)
    write_files(
        folder,
        {
            "2025-06-01.csv": [header, "ads,aa01"],
            "2025-06-08.csv": [header, "social,aa01"],
        },
    )
    jobs.load_export_folder(spark, str(folder), INSTALL_LOG, f"{tmp_path}/out")
    (folder / "2025-06-01.csv").unlink()
    installs_df = jobs.load_export_folder(
        spark, str(folder), INSTALL_LOG, f"{tmp_path}/out", scan=Scan(mirror=True)
    )
    assert_rows(installs_df.select("tracker_name", "install_no"), [("social", 1)])


def test_recheck_reparses_loaded_files_with_new_parse_options(spark, folder, tmp_path):
    def load_timestamps(scan=Scan(), **parse_options):
        loaded_df = jobs.load_export_folder(
            spark,
            str(folder),
            FLAT_PAYMENTS,
            f"{tmp_path}/out",
            scan=scan,
            **parse_options,
        )
        return loaded_df.selectExpr("string(paid_at)")

    write_files(folder, {"a.csv": flat(export_line("a", paid_at="2025-05-01"))})
    assert_rows(load_timestamps(), [(None,)])
    assert_rows(
        load_timestamps(Scan(recheck=True), any_iso_time=True),
        [("2025-05-01 00:00:00",)],
    )
