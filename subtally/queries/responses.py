"""Queries that build the KPI and campaign histories from stored analytics API responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs import acquisition, dashboards
from subtally.periods import Period
from subtally.plans import kpis
from subtally.plans.dashboard import COST_RATIO_ROWS
from subtally.queries.dashboards import COST_INPUTS_SQL
from subtally.queries.sql_parts import (
    round_half_even,
    is_organic_publisher,
    is_organic_source,
)
from subtally.sources import responses as stored
from subtally.sources.tables import read_table, read_tables
from subtally.workspace import create_scratch_folder

_IS_USABLE = (
    "http_status = 200 AND json_type(if(json_valid(body), body, 'null')) = 'OBJECT'"
)
_BODY = '{"data": [{"dimensions": [{"id": "TEXT", "name": "TEXT"}], "metrics": ["TEXT"]}], "totals": ["TEXT"]}'
_USABLE = f"""(
    SELECT *, from_json(if(json_valid(body), body, NULL), '{_BODY}') AS doc
    FROM report_responses WHERE {_IS_USABLE})"""
_LATEST = f"""(
    SELECT * FROM {_USABLE} QUALIFY response_id = max(response_id)
    OVER (PARTITION BY app_id, date_from, kind, if(kind = 'push', sender_app_id, NULL)))"""
_METRIC_NAMES = """(
    SELECT kind, unnest(names) AS metric, generate_subscripts(names, 1) AS place FROM (VALUES
        ('installs', ['devices']), ('web', ['users', 'new_users', 'vod_conversion', 'simple_conversion']),
        ('funnel', ['impressions', 'clicks', 'installations']), ('push', ['received'])) AS kinds(kind, names))"""
_ENTRY_DATE = (
    r"try_cast(regexp_extract(entry.dimensions[1].name, '^\d{4}-\d\d-\d\d$') AS DATE)"
)


def _unnest_entries(responses: str) -> str:
    return f"(SELECT *, unnest(doc.data) AS entry, generate_subscripts(doc.data, 1)::INT AS entry_no FROM {responses})"


def _decimal_or_zero(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS DECIMAL(30,12)), 0)"


def flatten_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid responses into a long-format table with one row per entry and metric."""
    return acquisition.flatten_responses(
        read_table(spark, data_dir, "report_responses"), create_scratch_folder(spark)
    )


FLATTEN_REPORT_ROWS_SQL = f"""
    SELECT response_id, entry_no, metric, app_id, kind,
           if(kind IN ('installs', 'web'), date_from, {_ENTRY_DATE}) AS date,
           CASE kind WHEN 'installs' THEN entry.dimensions[1].name WHEN 'web' THEN entry.dimensions[1].id
                     ELSE entry.dimensions[2].name END AS dimension,
           try_cast(entry.metrics[place] AS DOUBLE) AS value
    FROM {_unnest_entries(_USABLE)} JOIN {_METRIC_NAMES} USING (kind)"""


def flatten_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported total and the sum of entries for each metric of every valid response."""
    return stored.total_metrics(
        stored.usable(read_table(spark, data_dir, "report_responses"), *stored.METRICS)
    )


FLATTEN_REPORT_TOTALS_SQL = f"""
    SELECT response_id, metric, app_id, kind, date_from, coalesce(try_cast(doc.totals[place] AS DOUBLE), 0) AS total,
           coalesce(list_sum([try_cast(entry.metrics[place] AS DOUBLE) FOR entry IN doc.data]), 0) AS entry_sum
    FROM {_USABLE} JOIN {_METRIC_NAMES} USING (kind)"""


def report_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily reports that must be backfilled to complete the KPI history."""
    return kpis.fetch_gaps(read_table(spark, data_dir, "report_responses"))


REPORT_FETCH_GAPS_SQL = f"""
    WITH daily AS (SELECT *, date_from AS date FROM report_responses WHERE kind IN ('installs', 'web')),
    needed AS (
        SELECT app_id, unnest(['installs', 'web']) AS kind, date FROM (
            SELECT app_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
            FROM daily GROUP BY app_id))
    SELECT app_id, kind, date, count(response_id) AS attempts, arg_max(http_status, response_id) AS last_status,
           CASE WHEN attempts = 0 THEN 'never_fetched' WHEN last_status = 200 THEN 'unreadable'
                ELSE 'failed' END AS reason
    FROM needed LEFT JOIN daily USING (app_id, kind, date)
    GROUP BY app_id, kind, date HAVING count(*) FILTER ({_IS_USABLE}) = 0"""


def _entry_sum(response_alias: str, condition: str) -> str:
    return round_half_even(
        f"coalesce(list_sum([{_decimal_or_zero('e.metrics[1]')} FOR e IN {response_alias}.doc.data IF {condition}]), 0)"
    )


_INSTALL_KPIS = f"""
    {_entry_sum("i", is_organic_publisher("e.dimensions[1].name"))} AS app_organic,
    {_entry_sum("i", "NOT " + is_organic_publisher("e.dimensions[1].name"))} AS app_non_organic"""
_WEB_KPIS = f"""
    {_entry_sum("w", is_organic_source("e.dimensions[1].id"))} AS ym_organic,
    {_entry_sum("w", "NOT " + is_organic_source("e.dimensions[1].id"))} AS ym_non_organic,
    {round_half_even(_decimal_or_zero("w.doc.totals[2]"))} AS new_users,
    {round_half_even("100 * " + _decimal_or_zero("w.doc.totals[3]"))} / 100 AS vod_conversion,
    {round_half_even("100 * " + _decimal_or_zero("w.doc.totals[4]"))} / 100 AS simple_conversion"""
COMPUTED_KPIS_SQL = f"""
    WITH latest AS {_LATEST}
    SELECT app_id, date_from AS date, {_INSTALL_KPIS}, {_WEB_KPIS}
    FROM latest i JOIN latest w USING (app_id, date_from) WHERE i.kind = 'installs' AND w.kind = 'web'"""


def kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily KPI deltas and fetch lag for each refetch, to help choose a publishing delay."""
    return kpis.revisions(
        stored.usable(
            read_table(spark, data_dir, "report_responses"), *kpis.DAILY_KINDS
        )
    )


_FETCH = "response_id, app_id, date_from, fetched_at"
KPI_REVISIONS_SQL = f"""
    WITH usable AS {_USABLE},
    wide AS (SELECT {_FETCH}, {_INSTALL_KPIS} FROM usable i WHERE kind = 'installs'
             UNION ALL BY NAME SELECT {_FETCH}, {_WEB_KPIS} FROM usable w WHERE kind = 'web'),
    long AS (SELECT *, figure::DECIMAL(28,2) AS value
             FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE ({_FETCH})) INTO NAME metric VALUE figure))
    SELECT response_id, metric, app_id, date_from AS date,
           date_diff('second', date_from + INTERVAL 1 DAY, fetched_at) AS wait_seconds, value,
           value - lag(value) OVER (kpi ORDER BY response_id) AS change,
           arg_max(value, response_id) OVER kpi - value AS remaining
    FROM long WINDOW kpi AS (PARTITION BY app_id, date_from, metric)"""


def nightly_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write KPIs and cost ratios for all stored dates to the dashboards and return the ratios with their inputs."""
    responses, cells = read_tables(spark, data_dir, "report_responses", "grid_cells")
    output_dir = create_scratch_folder(spark)
    daily_metrics = acquisition.refresh_dashboards(
        responses, dashboards.grid_table(spark, f"{output_dir}/grid", cells), output_dir
    )
    return daily_metrics.select(
        *kpis.KPI_KEYS, "col_no", "paid_installs", "spend", "payers", *COST_RATIO_ROWS
    )


NIGHTLY_DASHBOARD_RUN_SQL = f"""
    WITH located AS (
        SELECT app_id, date, app_non_organic AS paid_installs,
               (SELECT min(col_no) FROM grid_cells c
                WHERE c.app_id = d.app_id AND row_no = 1 AND cell_text = strftime(date, '%d.%m.%y')) AS found,
               (SELECT coalesce(max(col_no), 0) FROM grid_cells c WHERE c.app_id = d.app_id) AS width
        FROM ({COMPUTED_KPIS_SQL}) d),
    placed AS (
        SELECT *, coalesce(found, width + row_number() OVER (PARTITION BY app_id, found ORDER BY date))::INT AS col_no
        FROM located)
    SELECT app_id, date, col_no, paid_installs, spend, payers, spend / nullif(paid_installs, 0) AS cost_per_install,
           if(payers <> 0, spend / payers, spend) AS cost_per_payer
    FROM placed LEFT JOIN ({COST_INPUTS_SQL}) USING (app_id, col_no)"""


def daily_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert KPIs for all stored dates into the daily history and the dashboards, and return the history."""
    responses = read_table(spark, data_dir, "report_responses")
    history_df, cells = read_tables(spark, data_dir, "daily_history", "grid_cells")
    output_dir = create_scratch_folder(spark)
    history = acquisition.history_table(
        spark, "daily_history", f"{output_dir}/history", history_df
    )
    grid = dashboards.grid_table(spark, f"{output_dir}/grid", cells)
    return acquisition.refresh_daily_kpis(responses, history, grid, output_dir)


DAILY_KPI_REFRESH_SQL = f"""
    WITH computed AS ({COMPUTED_KPIS_SQL})
    SELECT *, 'inserted' AS action FROM computed ANTI JOIN daily_history USING (app_id, date)
    UNION ALL SELECT *, 'overwritten' FROM computed SEMI JOIN daily_history USING (app_id, date)
    UNION ALL SELECT *, 'kept' FROM daily_history ANTI JOIN computed USING (app_id, date)"""


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, night: date = date(2025, 6, 23)
) -> DataFrame:
    """Partition the daily history by month, merge ``night``, then the earlier and later dates; return the history.

    Each merge reads only the partitions that cover its dates.
    """
    responses, history_df = read_tables(
        spark, data_dir, "report_responses", "daily_history"
    )
    output_dir = create_scratch_folder(spark)
    history = acquisition.history_table(spark, "daily_history", f"{output_dir}/history")
    history.replace(history_df)
    for period in (
        Period.day(night),
        Period(end=night),
        Period(night + timedelta(days=1)),
    ):
        acquisition.refresh_daily_history(responses, history, output_dir, period)
    return history.read()


INCREMENTAL_KPI_REFRESH_SQL = f"SELECT * EXCLUDE action FROM ({DAILY_KPI_REFRESH_SQL})"


CAMPAIGN_RUN_ROWS_SQL = f"""
    WITH latest AS {_LATEST},
    named AS (
        SELECT app_id, date_from, kind, entry_no, {_ENTRY_DATE} AS date, entry.dimensions[2].name AS campaign,
               [trunc({_decimal_or_zero("entry.metrics[place]")})::BIGINT FOR place IN [1, 2, 3]] AS counts
        FROM {_unnest_entries("latest")} SEMI JOIN (SELECT * FROM latest WHERE kind = 'funnel') USING (app_id, date_from)
        WHERE date IS NOT NULL AND campaign IS NOT NULL)
    SELECT app_id, date_from, date, campaign, coalesce(received, counts[1]) AS impressions,
           coalesce(counts[2], 0) AS clicks, coalesce(counts[3], 0) AS installations
    FROM (SELECT * FROM named WHERE kind = 'funnel'
          QUALIFY entry_no = max(entry_no) OVER (PARTITION BY app_id, date_from, date, campaign))
    FULL JOIN (SELECT app_id, date_from, date, 'Demo push' AS campaign, sum(counts[1])::BIGINT AS received
               FROM named WHERE kind = 'push' AND lower(named.campaign) LIKE '%demo%'
               GROUP BY app_id, date_from, date) USING (app_id, date_from, date, campaign)"""


def campaign_week_refresh(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 2)
) -> DataFrame:
    """Merge the last full week before ``as_of`` into the campaign history, and return the history."""
    responses, history_df = read_tables(
        spark, data_dir, "report_responses", "campaign_history"
    )
    output_dir = create_scratch_folder(spark)
    history = acquisition.history_table(
        spark, "campaign_history", f"{output_dir}/history", history_df.distinct()
    )
    return acquisition.refresh_last_campaign_week(responses, history, output_dir, as_of)


CAMPAIGN_WEEK_REFRESH_SQL = f"""
    SELECT app_id, date, campaign, coalesce(n.impressions, o.impressions) AS impressions,
           coalesce(n.clicks, o.clicks) AS clicks, coalesce(n.installations, o.installations) AS installations,
           CASE WHEN n.app_id IS NULL THEN 'kept' WHEN o.app_id IS NULL THEN 'inserted'
                WHEN n.impressions = o.impressions AND n.clicks = o.clicks AND n.installations = o.installations
                THEN 'unchanged' ELSE 'updated' END AS action
    FROM (SELECT * FROM ({CAMPAIGN_RUN_ROWS_SQL}) WHERE date_from = DATE '2025-06-23') n
    FULL JOIN (SELECT DISTINCT * FROM campaign_history) o USING (app_id, date, campaign)"""
