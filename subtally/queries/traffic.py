"""Install, visitor and campaign queries over the raw event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs import acquisition
from subtally.plans import campaigns, web
from subtally.queries.sql_parts import (
    DISTINCT_PAYMENTS,
    REAL_DEVICE,
    SUCCESSFUL,
    round_half_even,
    money_or_zero,
    is_organic_publisher,
    is_organic_source,
)
from subtally.sources.tables import read_table, read_tables
from subtally.workspace import create_scratch_folder

_FUNNEL_EVENTS = "(SELECT DISTINCT * FROM ad_events WHERE kind IN ('impression', 'click', 'install'))"
_FUNNEL = """count(*) FILTER (kind = 'impression') AS impressions, count(*) FILTER (kind = 'click') AS clicks,
             count(DISTINCT device_id) FILTER (kind = 'install') AS installations"""


def installs_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installing devices per day and publisher, with the organic publishers marked."""
    return campaigns.installs_per_publisher(read_table(spark, data_dir, "ad_events"))


INSTALLS_BY_PUBLISHER_SQL = f"""
    SELECT ts::DATE AS date, publisher, count(DISTINCT device_id) AS devices,
           {is_organic_publisher("publisher")} AS is_organic
    FROM ad_events WHERE kind = 'install' GROUP BY ALL"""


def visitors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web visitors and visits per day and traffic source, with the organic sources marked."""
    return web.count_visitors_by_source(read_table(spark, data_dir, "visits"))


VISITORS_BY_SOURCE_SQL = f"""
    SELECT ts::DATE AS date, source, count(DISTINCT visitor_id) AS users, count(DISTINCT visit_id) AS visits,
           {is_organic_source("source")} AS is_organic
    FROM visits GROUP BY ALL"""


def daily_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visitors and first-time visitors per day."""
    return web.count_daily_visitors(read_table(spark, data_dir, "visits"))


DAILY_NEW_VISITORS_SQL = """
    SELECT ts::DATE AS date, count(DISTINCT visitor_id) AS users,
           count(DISTINCT visitor_id) FILTER (is_first) AS new_users
    FROM (SELECT *, ts = min(ts) OVER (PARTITION BY visitor_id) AS is_first FROM visits) GROUP BY ALL"""


def goal_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion rate for each tracked goal, as a percentage of visits."""
    return web.compute_goal_rates(read_table(spark, data_dir, "visits"))


GOAL_CONVERSION_RATES_SQL = """
    SELECT *, 100 * vod_visits / visits AS vod_conversion, 100 * simple_visits / visits AS simple_conversion FROM (
        SELECT ts::DATE AS date, count(*) AS visits, count(*) FILTER (list_contains(goals, 'vod')) AS vod_visits,
               count(*) FILTER (list_contains(goals, 'simple')) AS simple_visits
        FROM (SELECT DISTINCT * FROM visits) GROUP BY ALL)"""


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct visitor counts over trailing 1-, 7- and 28-day windows for every calendar day."""
    return web.count_rolling_visitors(read_table(spark, data_dir, "visits"))


ROLLING_ACTIVE_VISITORS_SQL = """
    SELECT date, count(DISTINCT visitor_id) FILTER (ts::DATE = date) AS users_1d,
           count(DISTINCT visitor_id) FILTER (ts::DATE > date - 7) AS users_7d, count(DISTINCT visitor_id) AS users_28d
    FROM (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS date FROM visits)
    LEFT JOIN visits ON ts::DATE BETWEEN date - 27 AND date GROUP BY date"""


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, clicks and distinct devices with an install per day and campaign."""
    return campaigns.daily_funnel(read_table(spark, data_dir, "ad_events"))


CAMPAIGN_FUNNEL_SQL = (
    f"SELECT ts::DATE AS date, campaign, {_FUNNEL} FROM {_FUNNEL_EVENTS} GROUP BY ALL"
)


def top_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10,000 (campaign, day) rows per week, ranked by distinct devices with an install."""
    return campaigns.top_days(read_table(spark, data_dir, "ad_events"))


TOP_CAMPAIGN_DAYS_SQL = f"""
    SELECT date_trunc('week', date)::DATE AS week_start,
           row_number() OVER (PARTITION BY week_start
                              ORDER BY installations DESC, date, campaign NULLS LAST)::INT AS rank, *
    FROM ({CAMPAIGN_FUNNEL_SQL}) QUALIFY rank <= 10000"""


def push_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count push receipts per sister app, day and campaign, flagging campaigns that advertise the main app."""
    return campaigns.receipts(read_table(spark, data_dir, "push_events"))


PUSH_RECEIPTS_SQL = """
    SELECT sender_app_id, ts::DATE AS date, campaign, count(DISTINCT event_id) AS received,
           coalesce(lower(campaign) LIKE '%demo%', false) AS matches_keyword
    FROM push_events WHERE sender_app_id BETWEEN 11 AND 15 GROUP BY ALL"""


def campaign_days_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily campaign table from raw logs, counting push receipts as the push campaign's impressions."""
    ad_events, push_events = read_tables(spark, data_dir, "ad_events", "push_events")
    return acquisition.refresh_campaigns_from_events(
        ad_events, push_events, create_scratch_folder(spark)
    )


CAMPAIGN_DAYS_FROM_EVENTS_SQL = f"""
    SELECT date, campaign, coalesce(received, impressions) AS impressions, coalesce(clicks, 0) AS clicks,
           coalesce(installations, 0) AS installations, received IS NOT NULL AS from_push
    FROM ({CAMPAIGN_FUNNEL_SQL}) FULL JOIN (
        SELECT date, 'Demo push' AS campaign, sum(received)::BIGINT AS received
        FROM ({PUSH_RECEIPTS_SQL}) WHERE matches_keyword GROUP BY date) USING (date, campaign)
    WHERE campaign IS NOT NULL"""


def daily_kpis_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily acquisition KPIs from the raw logs."""
    ad_events, visits = read_tables(spark, data_dir, "ad_events", "visits")
    return acquisition.refresh_kpis_from_events(
        ad_events, visits, create_scratch_folder(spark)
    )


DAILY_KPIS_FROM_EVENTS_SQL = f"""
    SELECT date, coalesce(COLUMNS(* EXCLUDE date), 0) FROM (
        SELECT * FROM (
            SELECT date, sum(devices) FILTER (is_organic)::BIGINT AS app_organic,
                   sum(devices) FILTER (NOT is_organic)::BIGINT AS app_non_organic
            FROM ({INSTALLS_BY_PUBLISHER_SQL}) GROUP BY date)
        FULL JOIN (
            SELECT date, sum(users) FILTER (is_organic)::BIGINT AS ym_organic,
                   sum(users) FILTER (NOT is_organic)::BIGINT AS ym_non_organic
            FROM ({VISITORS_BY_SOURCE_SQL}) GROUP BY date) USING (date)
        FULL JOIN (SELECT date, new_users FROM ({DAILY_NEW_VISITORS_SQL})) USING (date)
        FULL JOIN (
            SELECT date, {round_half_even("10000 * vod_visits / visits")} / 100 AS vod_conversion,
                   {round_half_even("10000 * simple_visits / visits")} / 100 AS simple_conversion
            FROM ({GOAL_CONVERSION_RATES_SQL})) USING (date))"""


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to its device's last ad click (7-day lookback) and compare with the reported campaign."""
    return campaigns.last_clicks(read_table(spark, data_dir, "ad_events"))


LAST_CLICK_ATTRIBUTION_SQL = f"""
    SELECT i.event_id, i.device_id, i.campaign AS reported_campaign,
           c.event_id AS click_id, c.campaign AS click_campaign,
           date_diff('second', c.ts, i.ts) AS delay_seconds, i.campaign IS NOT DISTINCT FROM c.campaign AS agrees
    FROM ad_events i LEFT JOIN (SELECT * FROM ad_events WHERE kind = 'click' AND {REAL_DEVICE}) c
      ON c.device_id = i.device_id AND c.ts BETWEEN i.ts - INTERVAL 7 DAY AND i.ts
    WHERE i.kind = 'install'
    QUALIFY row_number() OVER (PARTITION BY i.event_id ORDER BY c.ts DESC, c.event_id DESC) = 1"""


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel, payers and revenue per campaign, attributing payments to the device's latest prior install."""
    return campaigns.funnel_to_revenue(
        *read_tables(spark, data_dir, "ad_events", "payments")
    )


CAMPAIGN_REVENUE_SQL = f"""
    WITH credited AS (
        SELECT campaign, payment_id, email, amount FROM {DISTINCT_PAYMENTS} JOIN ad_events USING (device_id)
        WHERE {SUCCESSFUL} AND {REAL_DEVICE} AND kind = 'install' AND ts <= paid_at
        QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC, event_id DESC) = 1)
    SELECT f.*, count(payment_id) AS payments, count(DISTINCT email) AS payers, {money_or_zero("sum(amount)")} AS revenue
    FROM (SELECT campaign, {_FUNNEL} FROM {_FUNNEL_EVENTS} GROUP BY ALL) f
    LEFT JOIN credited c ON c.campaign IS NOT DISTINCT FROM f.campaign GROUP BY ALL"""
