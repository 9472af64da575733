"""Tests that CLI commands dispatch to their jobs."""

import json
import uuid

import pytest

from subtally.cli import main
from subtally.jobs.dashboards import grid_table
from subtally.sinks.tables import Table
from subtally.sources.tables import read_table
from tests.rows import (
    AUTOPAY,
    export_line,
    read_published_lines,
    sectioned,
    write_files,
)


@pytest.fixture
def run(spark, samples, tmp_path):
    """Return a CLI runner that replaces the DATA, FILES and DATABASE placeholders with sample input paths."""
    payment_line = export_line(
        "p1", email="a", pack_id="1", pack_name="P", device_id="d", payment_type=AUTOPAY
    )
    files = {
        "payments.csv": sectioned(payment_line),
        "installs.csv": ["tracker_name,profile_id", "ads,d"],
        "app1000000/store.csv": ["Date,a,b,c,d,e,f,g", "1 июня 2025,9,3,33 %,-,-,-,"],
    }
    database_config = tmp_path / "database.json"
    database_config.write_text(
        json.dumps({"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"})
    )
    inputs = {
        "DATA": samples / "sf0.001",
        "FILES": write_files(tmp_path / "in", files),
        "DATABASE": database_config,
    }

    def run_command(command):
        main(
            [
                *(str(inputs.get(arg, arg)) for arg in command.split()),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        return tmp_path / "out"

    return run_command


@pytest.mark.parametrize(
    ("command", "published"),
    [
        ("query campaign_funnel --data DATA", ""),
        ("report tracker_revenue --data DATA --all-installs", "matched"),
        ("load-exports installs FILES --strict", "records"),
        (
            "load-exports payments_sectioned FILES --recheck --any-iso-time --quoted-breaks",
            "manifest",
        ),
        ("merge-exports FILES", "payments"),
        ("check-exports FILES", "totals"),
        ("watch-exports FILES", "files"),
        ("refresh-dashboards --data DATA --as-of 2025-06-20", "grid"),
        ("refresh-kpis --data DATA --as-of 2025-06-20", "daily_history"),
        ("refresh-kpis --data DATA --database DATABASE", "grid"),
        (
            "refresh-campaigns --data DATA --as-of 2025-07-02 --keyword news",
            "campaign_history",
        ),
        ("refresh-campaigns --data DATA --database DATABASE", "changes"),
        ("sync-store FILES --data DATA", "actions"),
    ],
)
def test_commands_publish_their_tables(spark, run, command, published):
    assert not Table(spark, str(run(command) / published)).read().isEmpty()


def test_report_reads_payment_files_with_policy_override(spark, run):
    output = run(
        "report monthly_tracker_conversions --payment-files FILES --policy first_autopay"
    )
    assert (
        read_published_lines(spark, output / "text")[-1]
        == "May 2025 — ads: 1 пользователей, 349.00₽"
    )


@pytest.mark.parametrize(
    ("command", "tracker"), [("merge-exports", "unknown"), ("sync-landing", "ads")]
)
def test_report_reads_tables_from_upstream_command(spark, run, command, tracker):
    output = run(f"{command} FILES")
    run(
        f"report monthly_tracker_conversions --data DATA --from {output} --policy first_autopay"
    )
    assert (
        read_published_lines(spark, output / "text")[-1]
        == f"May 2025 — {tracker}: 1 пользователей, 349.00₽"
    )


def test_publish_kpis_reads_refreshed_history(spark, run):
    output = run("refresh-kpis --data DATA --as-of 2025-06-20")
    run(f"publish-kpis --from {output} --grid {output}/another --cost-ratios")
    assert not grid_table(spark, f"{output}/another").read().isEmpty()


def test_dashboard_commands_can_be_chained(spark, run):
    run("publish-kpis --data DATA")
    run("publish-costs")
    output = run("export-sheets")
    cost_cell = (
        grid_table(spark, f"{output}/grid")
        .read()
        .filter("row_no = 4 AND col_no > 1")
        .dropna()
        .first()
    )
    sheet_lines = read_published_lines(
        spark, output / "sheets", f"app_id={cost_cell.app_id}"
    )
    assert sheet_lines[3].split(";")[cost_cell.col_no - 1] == cost_cell.cell_text


def test_stream_processes_available_data_and_terminates(spark, samples, run, tmp_path):
    read_table(spark, str(samples / "sf0.001"), "ad_events").write.parquet(
        f"{tmp_path}/landing/ad_events.parquet"
    )
    assert (
        not Table(
            spark,
            str(run(f"stream campaign_funnel --data {tmp_path}/landing") / "funnel"),
        )
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "report tracker_revenue --data DATA --policy after_promo",
            "no choice of policy",
        ),
        ("publish-kpis --data DATA --date 2025-06-01 --as-of 2025-06-01", "either"),
        ("extract-billing", "needs --database"),
    ],
)
def test_invalid_option_combinations_are_rejected(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)


def test_pending_files_are_listed(run, capsys):
    run("pending-files FILES")
    assert "new  |app1000000/store.csv" in capsys.readouterr().out


def test_wide_table_export_import_round_trip(spark, run):
    output = run("export-wide --data DATA --between 2024-06-03 2024-12-31")
    assert Table(spark, f"{output}/wide").read().columns[-1] == "31.12.24"
    run(f"import-wide {output}/wide")
    assert Table(spark, f"{output}/long").read().columns == [
        "app_id",
        "metric",
        "date",
        "header",
        "value",
    ]


def test_report_with_install_index_matches_baseline(spark, run):
    baseline = read_published_lines(
        spark, run("report tracker_revenue --data DATA") / "text"
    )
    index = run("index-installs --data DATA")
    assert (
        read_published_lines(
            spark,
            run(f"report tracker_revenue --data DATA --first-installs {index}")
            / "text",
        )
        == baseline
    )


def test_sync_app_database_populates_configured_tables(spark, samples, run, tmp_path):
    url = json.loads((tmp_path / "database.json").read_text())["url"]
    for name, column_types in (
        ("daily_history", "date DATE"),
        ("campaign_history", "campaign VARCHAR(500)"),
    ):
        empty_df = (
            read_table(spark, str(samples / "sf0.001"), name).drop("app_id").limit(0)
        )
        empty_df.write.option("createTableColumnTypes", column_types).jdbc(url, name)
    tables_config = tmp_path / "tables.json"
    tables_config.write_text(
        json.dumps(
            {
                "days": {"name": "daily_history"},
                "campaigns": {"name": "campaign_history"},
            }
        )
    )
    run(
        f"sync-app-database --data DATA --database DATABASE --app-id 1000000 --tables {tables_config}"
    )
    assert not any(
        spark.read.jdbc(url, name).isEmpty()
        for name in ("daily_history", "campaign_history")
    )


def test_importing_unmodified_wide_dashboard_produces_no_edits(spark, run):
    output = run("export-wide --cells --data DATA --between 2025-06-01 2025-06-29")
    run(f"import-wide {output}/wide --cells --data DATA")
    assert Table(spark, f"{output}/edits").read().isEmpty()
