"""Schemas and readers for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Payment fields and their data types, in the column order of the export files.
PAYMENT_FIELDS = {
    "payment_id": "string",
    "amount": "decimal(18,2)",
    "status": "string",
    "paid_at": "timestamp_ntz",
    "pack_id": "bigint",
    "pack_name": "string",
    "user_id": "bigint",
    "email": "string",
    "device_id": "string",
    "cancel_reason": "string",
    "refund": "string",
    "refund_amount": "decimal(18,2)",
    "subscription_id": "bigint",
    "platform": "string",
    "app": "string",
    "payment_type": "string",
    "is_promo": "int",
}

SCHEMAS = {
    "payments": ", ".join(
        f"{name} {data_type}" for name, data_type in PAYMENT_FIELDS.items()
    )
    + ", exported_on date",
    "installs": "install_seq bigint, tracker_name string, profile_id string",
    "install_times": "install_seq bigint, installed_at timestamp_ntz",
    "tracker_spend": "spend_id bigint, date date, tracker_name string, amount decimal(18,2)",
    "billing_records": """
        id bigint, order_id string, price decimal(18,2), status string, created_date timestamp_ntz,
        pack_id bigint, pack_identifier_id bigint, user_id bigint, email string, device string,
        device_name string, cancel_reason string, is_refund int, refund_amount decimal(18,2),
        user_pack_id bigint, platform_id bigint, app_id bigint, is_autopay int, is_promo int""",
    "exclusion_notes": "note_id bigint, body string",
    "export_lines": "file_name string, line_no bigint, kind string, app_id bigint, exported_on date, line string",
    "ad_events": """
        event_id bigint, device_id string, ts timestamp_ntz, kind string, publisher string, campaign string,
        received_at timestamp_ntz""",
    "visits": """
        visit_id bigint, visitor_id bigint, ts timestamp_ntz, source string, goals array<string>,
        received_at timestamp_ntz""",
    "push_events": """
        event_id bigint, sender_app_id bigint, ts timestamp_ntz, campaign string, received_at timestamp_ntz""",
    "report_responses": """
        response_id bigint, app_id bigint, kind string, sender_app_id bigint, date_from date, date_to date,
        fetched_at timestamp_ntz, http_status int, body string""",
    "grid_cells": "app_id bigint, row_no int, col_no int, cell_text string",
    "daily_history": """
        app_id bigint, date date, app_organic bigint, app_non_organic bigint, ym_organic bigint,
        ym_non_organic bigint, new_users bigint, vod_conversion double, simple_conversion double""",
    "campaign_history": """
        app_id bigint, date date, campaign string, impressions bigint, clicks bigint, installations bigint""",
}

# By default, a file stream ignores files that are more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
