"""Tests that streaming jobs match their batch equivalents after each input, including restarts and replays."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from subtally.functions.numbers import sum_money
from subtally.functions.payments import has_valid_device_id, is_successful
from subtally.operators import skew
from subtally.periods import Grain
from subtally.plans import conversions, web
from subtally.plans.attribution import Attribution
from subtally.plans.lifecycle import CONVERSION, deals, label_payments
from subtally.sinks.tables import Table
from subtally.sources.exports import FIXED_WIDTH_PAYMENTS
from subtally.sources.tables import read_tables, stream_table
from subtally.streaming import acquisition, exports, payments, runner
from tests.compare import assert_rows
from tests.rows import export_line, flat, make_payment, sectioned, table, write_files

SCHEDULE = runner.Schedule(state_partitions=2)


def append_input_file(rows, input_dir):
    rows.coalesce(1).write.mode("append").parquet(str(input_dir))


def split_into_overlapping_batches(rows):
    """Split rows into two overlapping batches by hash, not time, so the second has late and duplicate rows."""
    bucket = F.pmod(F.hash(rows.columns[0]), F.lit(5))
    return rows.filter(bucket <= 2), rows.filter(bucket >= 2)


def run_with_crash_and_restart(start_stream, monkeypatch):
    """Crash after a micro-batch writes all its tables but before Spark commits it, then restart the stream."""
    original_scratch_scope = runner.scratch_scope

    @contextmanager
    def crashing_scope():
        with original_scratch_scope():
            yield
        raise RuntimeError("crashed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(runner, "scratch_scope", crashing_scope)
        start_stream().wait()
    return start_stream().wait()


def labels_of(rows):
    return label_payments(rows, distinct=True).select(
        "payment_id", "email", "pack_id", "paid_at", "deal_type"
    )


def weekly_conversions_of(rows):
    converted_payers_df = conversions.get_converted_payers(
        deals(label_payments(rows), CONVERSION), Grain.WEEK
    )
    return conversions.count_members(converted_payers_df).select(
        *Grain.WEEK.keys(), "pack_name", "conversions"
    )


def tracker_revenue_of(rows, installs):
    attributed_df = Attribution(installs, rows).first_install(
        rows.distinct().filter(is_successful()).dropna(subset="paid_at")
    )
    return attributed_df.groupBy(F.to_date("paid_at"), "tracker").agg(
        F.count("*"), sum_money("amount")
    )


def visitor_kpis_of(rows):
    daily_df = web.compute_goal_rates(rows).join(web.count_daily_visitors(rows), "date")
    return daily_df.select(
        "date", "visits", "users", "new_users", "vod_visits", "simple_visits"
    )


@pytest.mark.parametrize(
    ("job", "counterpart", "inputs"),
    [
        (payments.maintain_labels, labels_of, "payments"),
        (payments.maintain_weekly_conversions, weekly_conversions_of, "payments"),
        (payments.maintain_tracker_revenue, tracker_revenue_of, "payments installs"),
        (acquisition.maintain_visitor_kpis, visitor_kpis_of, "visits"),
    ],
)
def test_stream_equals_batch(
    spark, samples, tmp_path, monkeypatch, job, counterpart, inputs
):
    table_names = inputs.split()
    source_df, *static_dfs = read_tables(spark, str(samples / "sf0.001"), *table_names)
    first_batch_df, second_batch_df = split_into_overlapping_batches(source_df)

    def start_stream():
        return job(
            stream_table(spark, f"{tmp_path}/in", table_names[0]),
            *static_dfs,
            f"{tmp_path}/out",
            SCHEDULE,
        )

    append_input_file(first_batch_df, tmp_path / "in")
    assert_rows(start_stream().wait().read(), counterpart(first_batch_df, *static_dfs))
    append_input_file(second_batch_df, tmp_path / "in")
    assert_rows(
        run_with_crash_and_restart(start_stream, monkeypatch).read(),
        counterpart(source_df, *static_dfs),
    )


def test_week_is_removed_when_late_payment_moves_its_only_conversion(spark, tmp_path):
    append_input_file(
        table(
            spark,
            "payments",
            [make_payment("1", "2025-01-01", "promo"), make_payment("3", "2025-03-03")],
        ),
        tmp_path / "in",
    )
    append_input_file(
        table(spark, "payments", [make_payment("2", "2025-02-03")]), tmp_path / "in"
    )
    append_input_file(table(spark, "payments", []), tmp_path / "in")
    stream_df = stream_table(spark, f"{tmp_path}/in", "payments", files_per_batch=1)
    assert_rows(
        payments.maintain_weekly_conversions(stream_df, f"{tmp_path}/out")
        .wait()
        .read(),
        [(2025, 6, "P10", 1)],
    )


def test_installs_join_payments_regardless_of_arrival_order(spark, samples, tmp_path):
    table_names = ("ad_events", "payments")
    events_df, payments_df = read_tables(spark, str(samples / "sf0.01"), *table_names)
    expected_df = (
        events_df.filter("kind = 'install'")
        .join(payments_df.filter(is_successful() & has_valid_device_id()), "device_id")
        .filter("paid_at BETWEEN ts AND ts + INTERVAL 7 DAYS")
        .select("event_id", "payment_id", "device_id")
        .distinct()
    )
    for batch_dfs in zip(
        split_into_overlapping_batches(events_df),
        split_into_overlapping_batches(payments_df),
    ):
        for name, batch_df in zip(table_names, batch_dfs):
            append_input_file(batch_df, tmp_path / name)
        stream_dfs = [
            stream_table(spark, f"{tmp_path}/{name}", name) for name in table_names
        ]
        join_job = payments.match_installs_to_payments(
            *stream_dfs, f"{tmp_path}/out", SCHEDULE
        ).wait()
    assert_rows(join_job.read().select(*expected_df.columns), expected_df)
    with pytest.raises(ValueError, match="cannot be resumed"):
        payments.match_installs_to_payments(
            *stream_dfs, f"{tmp_path}/out", SCHEDULE, window_days=3
        )


def test_hot_device_ids_are_salted_on_both_join_sides(
    spark, tmp_path, monkeypatch, every_big_key_hot
):
    counts_by_device = {"kiosk": (60, 2), "shop": (2, 60)}
    salt_columns = set()
    original_scatter = skew._scatter_and_copy
    monkeypatch.setattr(
        skew,
        "_scatter_and_copy",
        lambda *args: salt_columns.add(args[-1]) or original_scatter(*args),
    )
    install_devices = [
        device
        for device, (num_installs, _) in counts_by_device.items()
        for _ in range(num_installs)
    ]
    payment_devices = [
        device
        for device, (_, num_payments) in counts_by_device.items()
        for _ in range(num_payments)
    ]
    event_rows = [
        {"event_id": i, "kind": "install", "device_id": device, "ts": "2025-01-01"}
        for i, device in enumerate(install_devices)
    ]
    payment_rows = [
        make_payment(str(i), "2025-01-08", device_id=device)
        for i, device in enumerate(payment_devices)
    ]
    rows_by_table = {"ad_events": event_rows, "payments": payment_rows}
    for name in rows_by_table:
        append_input_file(table(spark, name, rows_by_table[name] * 2), tmp_path / name)
    stream_dfs = [
        stream_table(spark, f"{tmp_path}/{name}", name) for name in rows_by_table
    ]
    matched_df = (
        payments.match_installs_to_payments(*stream_dfs, f"{tmp_path}/out", SCHEDULE)
        .wait()
        .read()
    )
    assert_rows(
        matched_df.groupBy("device_id").count(), [("kiosk", 120), ("shop", 120)]
    )
    assert salt_columns == {"_left_salt", "_right_salt"}


def test_stream_writes_to_path_with_brackets(spark, tmp_path):
    append_input_file(table(spark, "installs", [(1, "ads", "d")]), tmp_path / "in")
    streaming_job = runner.append_to_folder(
        stream_table(spark, f"{tmp_path}/in", "installs"),
        f"{tmp_path}/run[1]",
        SCHEDULE,
    )
    assert_rows(streaming_job.wait().read(), [(1, "ads", "d")])


def test_export_files_are_ingested_incrementally(spark, tmp_path, monkeypatch):
    def start_stream():
        return exports.ingest_export_folder(
            spark, input_dir, f"{tmp_path}/out", files_per_batch=2
        )

    # The truncated line and the unparseable amount are synthetic.
    initial_export = sectioned(
        export_line("p1"), export_line("p2", amount="10"), "cut;line"
    )
    initial_files = {
        "b [1]/2025-05-02.csv": initial_export,
        "installs.csv": ["tracker_name,profile_id"],
    }
    input_dir = write_files(tmp_path / "in[1]", initial_files)
    assert_rows(start_stream().wait().read(), [("b [1]/2025-05-02.csv", 2, 1, 2, 359)])

    new_files = {
        "2025-05-01.csv": flat(export_line("p2")),
        "2025-05-03.csv": flat(export_line("p1", amount="?")),
    }
    write_files(Path(input_dir), {**new_files, "2025-05-04.csv": sectioned()}, "\r\n")
    assert_rows(
        run_with_crash_and_restart(start_stream, monkeypatch).read(),
        [
            ("2025-05-01.csv", 1, 0, 0, 0),
            ("b [1]/2025-05-02.csv", 2, 1, 1, 10),
            ("2025-05-03.csv", 1, 0, 1, 0),
            ("2025-05-04.csv", 0, 0, 0, 0),
        ],
    )
    rejected_df = Table(spark, f"{tmp_path}/out/rejected").read()
    assert_rows(
        rejected_df.select("file_name", "line_no", "line"),
        [("b [1]/2025-05-02.csv", 14, "cut;line")],
    )


def test_fixed_width_exports_reject_rows_with_unexpected_field_count(spark, tmp_path):
    # The malformed headers and lines are synthetic.
    truncated_lines = sectioned(
        export_line("p1", amount="10"), export_line("p2").rpartition(";")[0]
    )
    extra_field_lines = flat(export_line("p3", amount="20"), export_line("p4") + ";")
    truncated_lines[10], extra_field_lines[0] = (
        truncated_lines[10].rpartition(";")[0],
        extra_field_lines[0] + ";",
    )
    input_dir = write_files(
        tmp_path / "in", {"cut.csv": truncated_lines, "wide.csv": extra_field_lines}
    )
    streaming_job = exports.ingest_export_folder(
        spark, input_dir, f"{tmp_path}/out", layouts=FIXED_WIDTH_PAYMENTS
    )
    assert_rows(
        streaming_job.wait().read(),
        [("cut.csv", 1, 1, 1, 10), ("wide.csv", 1, 1, 1, 20)],
    )


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    append_input_file(
        table(
            spark, "ad_events", [{"event_id": 1, "kind": "click", "ts": "2025-01-01"}]
        ),
        tmp_path / "in",
    )
    original_conf = spark.conf.getAll
    stream_df = stream_table(spark, f"{tmp_path}/in", "ad_events")
    streaming_job = acquisition.maintain_campaign_funnel(
        stream_df, str(tmp_path), SCHEDULE
    )
    state_operator = streaming_job.wait().queries[0].lastProgress.stateOperators[0]
    assert state_operator.numShufflePartitions == 2 and any(
        "rocksdb" in name for name in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf
