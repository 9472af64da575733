"""Tests that table and text writes are atomic and scratch data stays in the shared folder."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from subtally.jobs.parallel import run_in_parallel
from subtally.sinks import tables
from subtally.sinks.tables import Table
from subtally.sinks.text import Section, publish_text
from subtally.streaming.runner import add_to_totals
from subtally.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.compare import assert_rows
from tests.rows import make_df, read_published_lines


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value long", rows)


@pytest.mark.parametrize(
    ("share", "kinds", "superseded"),
    [
        (0.25, ["full", "changes", "changes"], [1, 2, 3]),
        (100, ["full", "merged", "changes"], [2, 3, 4, 5]),
    ],
    ids=["large upserts", "small upserts"],
)
def test_upserts_apply_to_initial_rows_and_are_compacted(
    spark, tmp_path, monkeypatch, share, kinds, superseded
):
    monkeypatch.setattr(tables, "MOST_SEPARATE_WRITES", 2)
    monkeypatch.setattr(tables, "REWRITE_SHARE", share)
    table = Table(
        spark,
        str(tmp_path),
        ["key"],
        initial=make_key_value_df(spark, ("old", 0), (None, 0)),
    )
    expected = {"old": 0}
    for step in range(1, 6):
        table.upsert(make_key_value_df(spark, (None, step), (f"k{step}", step)))
        expected |= {None: step, f"k{step}": step}
        assert_rows(Table(spark, str(tmp_path), ["key"]).read(), expected.items())
    assert [version.kind for version in table.versions.current()] == kinds
    assert [
        int(Path(path).name.partition("-")[0]) for path in table.versions.superseded()
    ] == superseded


@pytest.mark.parametrize("keys", [(), ("key", "value")], ids=["appends", "upserts"])
def test_compacting_small_writes_preserves_deletes(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr(tables, "MOST_SEPARATE_WRITES", 3)
    monkeypatch.setattr(tables, "REWRITE_SHARE", 10_000)
    table, expected = Table(spark, str(tmp_path), keys), []
    for step, (key, num_rows, deleted_key) in enumerate(
        [("a", 2, ""), ("b", 9000, ""), *zip("cdaef", [1] * 5, "a dx ")]
    ):
        rows = [(key, 10_000 * step + i) for i in range(num_rows)]
        (table.upsert if keys else table.append)(
            make_key_value_df(spark, *rows),
            make_key_value_df(spark, (deleted_key, 0)).select("key"),
        )
        expected = [row for row in expected if row[0] != deleted_key] + rows
    assert_rows(Table(spark, str(tmp_path), keys).read(), expected)
    # Compaction skips the large second write and merges the small writes after it.
    assert [version.number for version in table.versions.current()] == [1, 2, 9, 10]


def test_reading_upserted_table_requires_keys(spark, tmp_path):
    for value in (1, 2):
        Table(spark, str(tmp_path), ["key"]).upsert(
            make_key_value_df(spark, ("a", value))
        )
    with pytest.raises(ValueError, match="keys"):
        Table(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "pack [7]"))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 3
    table.append(table.read())
    assert table.read().count() == 6


def test_micro_batch_replay_is_idempotent(spark, tmp_path):
    for batch_id in (0, 0, 1, 1, 2):
        table = Table(spark, str(tmp_path))
        table.begin_batch(batch_id)
        assert (table.read().count() if table.exists() else 0) == batch_id
        table.append(make_key_value_df(spark, ("batch", batch_id)))
    assert_rows(table.read(), [("batch", 0), ("batch", 1), ("batch", 2)])
    with pytest.raises(ValueError, match="checkpoint"):
        table.begin_batch(0)


def test_micro_batch_replay_is_idempotent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_SEPARATE_WRITES", 1)
    for batch_id in (0, 1, 2, 2, 3, 3):
        table = Table(spark, str(tmp_path), ["key"])
        table.begin_batch(batch_id)
        add_to_totals(table, make_key_value_df(spark, ("batches", 1)))
    assert_rows(table.read(), [("batches", 4)])


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_text_is_sorted_across_files_and_overwritten_on_rerun(spark, tmp_path):
    numbers_df = spark.range(300_000).selectExpr("id", "md5(string(id)) AS noise")
    large_section = Section(
        numbers_df, F.concat_ws(" ", "id", "noise"), [-F.col("id")], "Down:"
    )
    output_dir = publish_text(
        [large_section, Section(spark.range(1), F.lit("конец"))], str(tmp_path)
    )
    assert len(list(Path(output_dir).glob("part-*"))) > 1
    first_words = [line.split(" ")[0] for line in read_published_lines(spark, tmp_path)]
    assert first_words == ["Down:", "", *map(str, reversed(range(300_000))), "конец"]

    publish_text([Section(spark.range(1), F.lit("short"))], str(tmp_path))
    assert read_published_lines(spark, tmp_path) == ["short"]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            create_scratch_folder(spark),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark)),
        ]
    assert [
        Path(path.removeprefix("file:")).exists()
        for path in (unscoped_dir, *scoped_dirs)
    ] == [True, False, False]
