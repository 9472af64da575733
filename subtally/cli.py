"""Command-line interface: ``python -m subtally <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subtally import vocabulary
from subtally.jobs import (
    acquisition,
    billing,
    dashboards,
    exports,
    report_runs,
    reports,
)
from subtally.jobs.app_database import AppDatabase, AppTable
from subtally.jobs.first_installs import first_installs_table, index_installs
from subtally.jobs.landing import LandingTables
from subtally.jobs.manifest import Manifest, Scan
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.periods import ALL_DATES, Period
from subtally.plans import wide
from subtally.plans.campaigns import PushCampaign
from subtally.plans.lifecycle import Policy
from subtally.queries.catalog import get_queries_by_name
from subtally.session import build_session
from subtally.sinks.tables import KeyedTable, Table, publish_table
from subtally.sources.exports import (
    ARRIVAL_ORDER,
    LAYOUTS,
    LINEAGE_COLUMNS,
    PAYMENT_LAYOUTS,
)
from subtally.sources.jdbc import Database, read_billing_records
from subtally.sources.tables import SCHEMAS, read_table, stream_table
from subtally.streaming import acquisition as acquisition_streams
from subtally.streaming import payments as payment_streams
from subtally.streaming.exports import ingest_export_folder
from subtally.streaming.runner import Schedule
from subtally.workspace import Folder, literal_path

Arguments = argparse.Namespace

REPORTS = {
    report.__name__: report
    for report in (
        reports.weekly_conversions,
        reports.weekly_attributed_conversions,
        reports.weekly_tracker_conversions,
        reports.weekly_tracker_renewals,
        reports.weekly_renewal_ledger,
        reports.monthly_conversions,
        reports.monthly_attributed_conversions,
        reports.monthly_tracker_conversions,
        reports.monthly_tracker_conversions_all_installs,
        reports.monthly_tracker_renewals,
        reports.monthly_tracker_first_autopay,
        reports.monthly_tracker_deals,
        reports.tracker_revenue,
        reports.remaining_payments_report,
        reports.remaining_payments_ledger,
    )
}

# Stream name -> (start function, streaming input tables, static input tables).
STREAMS = {
    "payment_labels": (payment_streams.maintain_labels, ["payments"], []),
    "weekly_conversions": (
        payment_streams.maintain_weekly_conversions,
        ["payments"],
        [],
    ),
    "tracker_revenue": (
        payment_streams.maintain_tracker_revenue,
        ["payments"],
        ["installs"],
    ),
    "install_payment_match": (
        payment_streams.match_installs_to_payments,
        ["ad_events", "payments"],
        [],
    ),
    "campaign_funnel": (
        acquisition_streams.maintain_campaign_funnel,
        ["ad_events"],
        [],
    ),
    "visitor_kpis": (acquisition_streams.maintain_visitor_kpis, ["visits"], []),
    "daily_kpis": (acquisition_streams.maintain_daily_kpis, ["report_responses"], []),
}

# Key columns of the warehouse tables that jobs publish under the same table name.
_OUTPUT_TABLE_KEYS = {
    "payments": ["payment_id"],
    "installs": LINEAGE_COLUMNS,
    **acquisition.HISTORY_KEYS,
}


def _database(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _app_tables(path: str) -> dict[str, AppTable]:
    return {
        role: AppTable(**config)
        for role, config in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }


_OPTIONS = {
    "query": dict(
        choices=sorted(get_queries_by_name()),
        metavar="QUERY",
        help="one of %(choices)s",
    ),
    "report": dict(choices=REPORTS, metavar="REPORT", help="one of %(choices)s"),
    "stream": dict(choices=STREAMS, metavar="STREAM", help="one of %(choices)s"),
    "layout": dict(choices=LAYOUTS),
    "folder": dict(help="folder of the files to read"),
    "--data": dict(
        default=".",
        help="folder of warehouse tables, each named <table>.parquet (default: here)",
    ),
    "--from": dict(
        dest="earlier",
        action="append",
        default=[],
        help="an earlier output to take tables from",
    ),
    "--payment-layout": dict(
        choices=[layout.kind for layout in PAYMENT_LAYOUTS],
        help="read only these exports",
    ),
    "--table": dict(
        help="the history's table in the database, which may exist already"
    ),
    "--cost-ratios": dict(
        action="store_true", help="write the two cost ratios along with the KPIs"
    ),
    "--payment-files": dict(
        help="folder of payment exports to read instead of the payments table"
    ),
    "--install-files": dict(help="folder of install logs that go with --payment-files"),
    "--policy": dict(
        choices=[policy.value for policy in Policy],
        help="which payment is the conversion",
    ),
    "--all-installs": dict(
        action="store_true", help="credit every install of a device, not only the first"
    ),
    "--exclusion-domain": dict(
        default=vocabulary.EXCLUSION_DOMAIN, help="the mail domain of excluded payers"
    ),
    "--app-ids": dict(
        type=int,
        nargs="+",
        default=vocabulary.BILLING_APP_IDS,
        help="apps in billing's numbering",
    ),
    "--app-id": dict(
        type=int, help="the app of the files, unless they lie in subfolders like app42"
    ),
    "--date": dict(type=date.fromisoformat, help="work on this day only"),
    "--as-of": dict(
        type=date.fromisoformat,
        help="work on the last day or week that is over on this date",
    ),
    "--campaign": dict(
        default=vocabulary.PUSH_CAMPAIGN,
        help="the campaign whose impressions are push receipts",
    ),
    "--keyword": dict(
        default=vocabulary.PUSH_KEYWORD,
        help="what the pushes of that campaign have in their name",
    ),
    "--database": dict(
        type=_database,
        help='JSON file with "url", and perhaps "options" and "connections"',
    ),
    "--grid": dict(help="the table of dashboard cells (default: <output>/grid)"),
    "--missing": dict(
        choices=[policy.value for policy in dashboards.MissingDates],
        default="append",
        help="for new dates",
    ),
    "--strict": dict(
        action="store_true",
        help="stop at a file that fits no layout or has a faulty header",
    ),
    "--recheck": dict(
        action="store_true",
        help="read all files, not only those whose length or time has changed",
    ),
    "--mirror": dict(
        action="store_true",
        help="withdraw the rows of files that have left the folder or are empty",
    ),
    "--any-iso-time": dict(
        action="store_true",
        help="also read bare dates, fractional seconds and the like",
    ),
    "--quoted-breaks": dict(
        action="store_true", help="also read quoted fields that hold line breaks"
    ),
    "--first-installs": dict(
        help="the output of index-installs for the same installs, to credit payments from"
    ),
    "--add": dict(
        action="store_true",
        help="the installs are only new ones, to be added to those indexed before",
    ),
    "--folder-per": dict(
        choices=["day", "week", "month"],
        default="month",
        help="how the history is partitioned",
    ),
    "--tables": dict(
        type=_app_tables,
        default={},
        help='JSON file that describes the "days" and "campaigns" tables',
    ),
    "--between": dict(
        type=date.fromisoformat,
        nargs=2,
        metavar="DAY",
        help="a column for each of these days",
    ),
    "--cells": dict(
        action="store_true", help="the wide table is that of the dashboards' own cells"
    ),
    "--ids": dict(
        nargs="+",
        default=["app_id", "metric"],
        help="the columns that identify a row of the wide table",
    ),
    "--every": dict(
        help="keep running, with a batch every such interval; otherwise catch up and end"
    ),
}


def _query(spark: SparkSession, args: Arguments) -> None:
    """Publish the result of a named query as a table."""
    publish_table(
        get_queries_by_name()[args.query](spark, args.data), args.output
    ).show(truncate=60)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Publish one payment report."""
    report = REPORTS[args.report]
    cli_options = {
        "policy": args.policy and Policy(args.policy),
        "all_installs": args.all_installs,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(
        options.keys() - inspect.signature(report).parameters.keys()
    ):
        raise SystemExit(
            f"{args.report} offers no choice of {' or '.join(unsupported)}"
        )
    first_installs = (
        args.first_installs and first_installs_table(spark, args.first_installs).read()
    )
    report(
        replace(_load_payment_inputs(spark, args), first_installs=first_installs),
        args.output,
        **options,
    )


def _monthly_run(spark: SparkSession, args: Arguments) -> None:
    """Publish all monthly reports from a single snapshot, or resume an interrupted run."""
    report_runs.run_monthly_reports(_load_payment_inputs(spark, args), args.output)


def _weekly_run(spark: SparkSession, args: Arguments) -> None:
    """Publish all weekly reports from a single snapshot, or resume an interrupted run."""
    if args.database:
        records = read_billing_records(spark, args.database, args.app_ids)
    else:
        records = _table(spark, args, "billing_records")
    report_runs.run_weekly_reports(
        _load_payment_inputs(spark, args), records, args.output, args.app_ids
    )


def _extract_billing(spark: SparkSession, args: Arguments) -> None:
    """Extract records for the selected apps from the billing database."""
    if not args.database:
        raise SystemExit("extract-billing needs --database")
    print(
        f"Loaded {billing.extract_billing(spark, args.database, args.output, args.app_ids).count()} rows."
    )


def _load_exports(spark: SparkSession, args: Arguments) -> None:
    """Load export files of one layout into a typed table."""
    layout = LAYOUTS[args.layout]
    scan = Scan(args.recheck, mirror=args.mirror)
    exports.load_export_folder(
        spark,
        args.folder,
        layout,
        args.output,
        args.strict,
        scan,
        **_get_parsing_options(args),
    )


def _pending_files(spark: SparkSession, args: Arguments) -> None:
    """List files added, changed or deleted since the last load into the output, without opening them."""
    manifest = Manifest(spark, args.output)
    deleted = manifest.departed(args.folder).withColumn("state", F.lit("gone"))
    pending = (
        manifest.survey(args.folder)
        .filter("state != 'unchanged'")
        .unionByName(deleted, allowMissingColumns=True)
    )
    pending.select("state", "file_name", "length", "modified").orderBy(
        "file_name"
    ).show(100, truncate=False)


def _index_installs(spark: SparkSession, args: Arguments) -> None:
    """Store each device's first install in a bucketed table for reuse across reports."""
    index_installs(_table(spark, args, "installs"), args.output, args.add)


def _merge_exports(spark: SparkSession, args: Arguments) -> None:
    """Merge overlapping payment exports into one current row per payment."""
    archive = exports.PaymentArchive(spark, args.output)
    archive.merge_folder(
        args.folder,
        args.strict,
        Scan(args.recheck, mirror=args.mirror),
        **_get_parsing_options(args),
    )


def _check_exports(spark: SparkSession, args: Arguments) -> None:
    """Validate sectioned payment exports against their control totals."""
    exports.check_export_folder(
        spark, args.folder, args.output, args.strict, Scan(args.recheck)
    )


def _watch_exports(spark: SparkSession, args: Arguments) -> None:
    """Merge payment exports as they land in a folder."""
    ingest_export_folder(
        spark, args.folder, args.output, Schedule(args.every), strict=args.strict
    ).wait()


def _sync_landing(spark: SparkSession, args: Arguments) -> None:
    """Sync typed tables with a landing folder of mixed-layout exports that are overwritten in place."""
    LandingTables(spark, args.output).sync_folder(
        args.folder, args.strict, Scan(args.recheck)
    )


def _refresh_dashboards(spark: SparkSession, args: Arguments) -> None:
    """Compute daily KPIs and cost ratios from stored responses and update only the dashboards."""
    responses = _table(spark, args, "report_responses")
    acquisition.refresh_dashboards(
        responses, _grid(spark, args), args.output, _get_period(args)
    )


def _refresh_kpis(spark: SparkSession, args: Arguments) -> None:
    """Compute daily KPIs from stored responses and update the history table and dashboards."""
    responses = _table(spark, args, "report_responses")
    history = _get_history_table(spark, args, "daily_history")
    acquisition.refresh_daily_kpis(
        responses, history, _grid(spark, args), args.output, _get_period(args)
    )


def _refresh_campaigns(spark: SparkSession, args: Arguments) -> None:
    """Merge campaign responses into the campaign history: the last full week with --as-of, otherwise all weeks."""
    responses = _table(spark, args, "report_responses")
    history = _get_history_table(spark, args, "campaign_history")
    push = PushCampaign(args.campaign, args.keyword)
    if args.as_of:
        acquisition.refresh_last_campaign_week(
            responses, history, args.output, args.as_of, push
        )
    else:
        acquisition.refresh_campaigns(responses, history, args.output, push=push)


def _sync_app_database(spark: SparkSession, args: Arguments) -> None:
    """Merge one app's KPIs and daily campaign metrics into its own database tables, which have no app column."""
    if not args.database or args.app_id is None:
        raise SystemExit("sync-app-database needs --database and --app-id")
    responses = _table(spark, args, "report_responses")
    push = PushCampaign(args.campaign, args.keyword)
    AppDatabase(spark, args.database, args.app_id, **args.tables).sync(
        responses, args.output, args.as_of, push
    )


def _publish_kpis(spark: SparkSession, args: Arguments) -> None:
    """Write the daily history to the dashboards."""
    daily_kpis = _table(spark, args, "daily_history")
    policy = dashboards.MissingDates(args.missing)
    dashboards.publish_kpis(
        daily_kpis,
        _grid(spark, args),
        args.output,
        _get_period(args),
        policy,
        args.cost_ratios,
    )


def _publish_costs(spark: SparkSession, args: Arguments) -> None:
    """Write cost per install and cost per payer to the dashboards."""
    dashboards.publish_cost_ratios(_grid(spark, args))


def _sync_store(spark: SparkSession, args: Arguments) -> None:
    """Correct the dashboards' store-page conversion rates from store exports."""
    grid = _grid(spark, args)
    scan = Scan(args.recheck)
    dashboards.sync_store_folder(
        args.folder, grid, args.output, args.app_id, args.strict, scan
    )


def _export_sheets(spark: SparkSession, args: Arguments) -> None:
    """Write each app's dashboard as a wide sheet."""
    dashboards.export_sheets(_grid(spark, args).read(), f"{args.output}/sheets")


def _import_sheets(spark: SparkSession, args: Arguments) -> None:
    """Replace dashboards with the wide sheets in a folder."""
    dashboards.import_sheets(args.folder, _grid(spark, args), args.app_id)


def _export_wide(spark: SparkSession, args: Arguments) -> None:
    """Publish the daily history or the dashboards as a wide table with metrics as rows and dates as columns."""
    dates = (
        args.between
        and Period(args.between[0], args.between[1] + timedelta(days=1)).days()
    )
    if args.cells:
        wide_df = wide.pivot_cells(_grid(spark, args).read(), dates)
    else:
        wide_df = wide.pivot_kpis(_table(spark, args, "daily_history"), dates)
    publish_table(wide_df, f"{args.output}/wide")


def _import_wide(spark: SparkSession, args: Arguments) -> None:
    """Unpivot a wide Parquet table's date columns and publish the result, or apply its edits to the dashboards."""
    published = Table(spark, args.folder)
    wide_df = (
        published.read()
        if published.exists()
        else spark.read.parquet(literal_path(args.folder))
    )
    if args.cells:
        dashboards.apply_wide_edits(wide_df, _grid(spark, args), args.output)
    else:
        publish_table(
            wide.unpivot_dates(wide_df, args.ids, as_numbers=True),
            f"{args.output}/long",
        )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table incrementally as Parquet files land in the warehouse table folders."""
    start_stream, streaming_names, static_names = STREAMS[args.stream]
    streaming_dfs = [
        stream_table(spark, f"{args.data}/{name}.parquet", name)
        for name in streaming_names
    ]
    static_dfs = [_table(spark, args, name) for name in static_names]
    start_stream(*streaming_dfs, *static_dfs, args.output, Schedule(args.every)).wait()


_PARSING_OPTIONS = ["--recheck", "--strict", "--any-iso-time", "--quoted-breaks"]
_PAYMENT_OPTIONS = "--data --from --payment-files --payment-layout --install-files --exclusion-domain".split()
_PAYMENT_OPTIONS += _PARSING_OPTIONS
_HISTORY_OPTIONS = ["--data", "--database", "--table", "--folder-per", "--as-of"]
_APP_DATABASE_OPTIONS = ["--data", "--database", "--app-id", "--tables", "--as-of"]
_DASHBOARD_OPTIONS = ["--data", "--grid", "--date", "--as-of"]
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], list[str]]] = {
    "query": (_query, ["query", "--data"]),
    "report": (
        _report,
        ["report", *_PAYMENT_OPTIONS, "--policy", "--all-installs", "--first-installs"],
    ),
    "index-installs": (_index_installs, ["--data", "--from", "--add"]),
    "monthly-run": (_monthly_run, _PAYMENT_OPTIONS),
    "weekly-run": (_weekly_run, [*_PAYMENT_OPTIONS, "--database", "--app-ids"]),
    "extract-billing": (_extract_billing, ["--database", "--app-ids"]),
    "load-exports": (
        _load_exports,
        ["layout", "folder", *_PARSING_OPTIONS, "--mirror"],
    ),
    "pending-files": (_pending_files, ["folder"]),
    "merge-exports": (_merge_exports, ["folder", *_PARSING_OPTIONS, "--mirror"]),
    "check-exports": (_check_exports, ["folder", "--strict", "--recheck"]),
    "watch-exports": (_watch_exports, ["folder", "--every", "--strict"]),
    "sync-landing": (_sync_landing, ["folder", "--strict", "--recheck"]),
    "refresh-kpis": (_refresh_kpis, [*_HISTORY_OPTIONS, "--grid", "--date"]),
    "refresh-dashboards": (_refresh_dashboards, _DASHBOARD_OPTIONS),
    "refresh-campaigns": (
        _refresh_campaigns,
        [*_HISTORY_OPTIONS, "--campaign", "--keyword"],
    ),
    "sync-app-database": (
        _sync_app_database,
        [*_APP_DATABASE_OPTIONS, "--campaign", "--keyword"],
    ),
    "publish-kpis": (
        _publish_kpis,
        [*_DASHBOARD_OPTIONS, "--from", "--missing", "--cost-ratios"],
    ),
    "publish-costs": (_publish_costs, ["--data", "--grid"]),
    "sync-store": (
        _sync_store,
        ["folder", "--data", "--grid", "--app-id", "--strict", "--recheck"],
    ),
    "export-sheets": (_export_sheets, ["--data", "--grid"]),
    "import-sheets": (_import_sheets, ["folder", "--data", "--grid", "--app-id"]),
    "export-wide": (
        _export_wide,
        ["--data", "--from", "--between", "--cells", "--grid"],
    ),
    "import-wide": (_import_wide, ["folder", "--ids", "--cells", "--data", "--grid"]),
    "stream": (_stream, ["stream", "--data", "--from", "--every"]),
}


def _read_optional_table(
    spark: SparkSession, args: Arguments, name: str
) -> DataFrame | None:
    """Read a table published by an earlier command, falling back to the warehouse. Return None if not found."""
    for folder in (*getattr(args, "earlier", ()), args.data):
        if (
            published := Table(
                spark, f"{folder}/{name}", _OUTPUT_TABLE_KEYS.get(name, ())
            )
        ).exists():
            df = published.read()
            if name == "installs":
                df = df.withColumn("install_seq", F.struct(*ARRIVAL_ORDER))
            return df.select(*StructType.fromDDL(SCHEMAS[name]).names)
    return (
        read_table(spark, args.data, name)
        if Folder(spark, args.data).holds(f"{name}.parquet")
        else None
    )


def _table(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    if (df := _read_optional_table(spark, args, name)) is None:
        raise SystemExit(f"there is no table {name} in {args.data}")
    return df


def _load_payment_inputs(spark: SparkSession, args: Arguments) -> PaymentInputs:
    if args.payment_files:
        layouts = (
            [LAYOUTS[args.payment_layout]] if args.payment_layout else PAYMENT_LAYOUTS
        )
        folders = args.payment_files, args.install_files, args.output
        options = {
            "layouts": layouts,
            "strict": args.strict,
            "scan": Scan(args.recheck),
            **_get_parsing_options(args),
        }
        inputs = PaymentInputs.from_export_folders(spark, *folders, **options)
    elif args.install_files:
        raise SystemExit("--install-files goes with --payment-files")
    else:
        inputs = PaymentInputs(
            _table(spark, args, "payments"),
            _read_optional_table(spark, args, "installs"),
        )
    notes = _read_optional_table(spark, args, "exclusion_notes")
    return replace(
        inputs, exclusion_notes=notes, exclusion_domain=args.exclusion_domain
    )


def _get_parsing_options(args: Arguments) -> dict[str, bool]:
    return {"any_iso_time": args.any_iso_time, "quoted_breaks": args.quoted_breaks}


def _get_history_table(spark: SparkSession, args: Arguments, name: str) -> KeyedTable:
    if args.database:
        return acquisition.history_in_database(spark, name, args.database, args.table)
    initial_df = _read_optional_table(spark, args, name)
    return acquisition.history_table(
        spark, name, f"{args.output}/{name}", initial_df, args.folder_per
    )


def _grid(spark: SparkSession, args: Arguments) -> Table:
    return dashboards.grid_table(
        spark,
        args.grid or f"{args.output}/grid",
        _read_optional_table(spark, args, "grid_cells"),
    )


def _get_period(args: Arguments) -> Period:
    if args.date and args.as_of:
        raise SystemExit("give either --date or --as-of")
    if args.date:
        return Period.day(args.date)
    return Period.day_before(args.as_of) if args.as_of else ALL_DATES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="subtally")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument("--output", required=True, help="folder to publish in")
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
