"""Queries that load raw export files, stored as a table of lines, into typed tables and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs import dashboards, reports
from subtally.jobs.exports import PaymentArchive, check_control_totals, load_exports
from subtally.jobs.landing import LandingTables
from subtally.jobs.payment_inputs import PaymentInputs
from subtally.plans import store
from subtally.plans.exports import find_payment_revisions
from subtally.queries.dashboards import CELL_NUMBERS_SQL, DATED_COLUMNS_SQL
from subtally.queries.sql_parts import (
    MONTH,
    SPACE,
    with_tracker,
    labelled,
    money_or_zero,
    strip_whitespace,
)
from subtally.sources import exports
from subtally.sources.exports import (
    FLAT_PAYMENTS,
    INSTALL_LOG,
    SECTIONED_PAYMENTS,
    STORE_PAGE,
    Layout,
)
from subtally.sources.tables import read_table
from subtally.workspace import materialize, create_scratch_folder

_LAST_FIRST = "ORDER BY exported_on DESC, file_name DESC, line_no DESC"


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _load(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return load_exports(
        _read_export_lines(spark, data_dir), layout, create_scratch_folder(spark)
    ).drop("exported_on")


def _parse_export_lines(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> exports.ParsedLines:
    return exports.ParsedLines.of(
        exports.with_header_metadata(_read_export_lines(spark, data_dir), layouts),
        layouts,
    )


def _split_fields(line: str, separator: str) -> str:
    """Build SQL that splits a delimited line into a list of fields, converting empty fields to null."""
    return f"""[nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
                FOR x IN regexp_extract_all({line} || '{separator}',
                                            '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1)]"""


def _data_lines(kind: str, header_line: int, separator: str) -> str:
    """Build a subquery of the data lines for one export kind, with the parsed fields in ``f``."""
    return f"""(
        SELECT *, {_split_fields("line", separator)} AS f
        FROM export_lines WHERE kind = '{kind}' AND line_no > {header_line} AND line <> '')"""


def _parse_header(line: str, separator: str) -> str:
    return f"[lower({strip_whitespace('caption')}) FOR caption IN {_split_fields(line, separator)}]"


def _parse_integer(text: str, kind: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({text}, '^-?\d+$') AS {kind})"


def _parse_decimal(text: str, precision: int = 18) -> str:
    return rf"try_cast(regexp_extract({text}, '^-?\d+(\.\d+)?$') AS DECIMAL({precision},2))"


_PAYMENT_FIELDS = rf"""
    p[1] AS payment_id, {_parse_decimal("p[2]")} AS amount, p[3] AS status,
    try_strptime(replace(regexp_extract(p[4], '^\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d$'), 'T', ' '),
                 '%Y-%m-%d %H:%M:%S') AS paid_at,
    {_parse_integer("p[5]")} AS pack_id, p[6] AS pack_name, {_parse_integer("p[7]")} AS user_id, p[8] AS email, p[9] AS device_id,
    p[10] AS cancel_reason, p[11] AS refund, {_parse_decimal("p[12]")} AS refund_amount,
    {_parse_integer("p[13]")} AS subscription_id,
    p[14] AS platform, p[15] AS app, p[16] AS payment_type, {_parse_integer("p[17]", "INT")} AS is_promo"""


def _payment_lines(
    kind: str,
    header_line: int,
    expected_header: list[str],
    positional: bool = True,
    fixed_width: bool = False,
) -> str:
    """Build a subquery of data lines with ``u``: fields in ``expected_header`` order, or null on a bad field count."""
    column_names = [name.lower() for name in expected_header]
    misplaced_columns = f"[caption FOR caption, place IN header IF list_position({column_names}, caption) <> place]"
    headers_sql = f"SELECT file_name, {_parse_header('line', ';')} AS header FROM export_lines WHERE line_no = {header_line}"
    if fixed_width:
        headers_sql = f"FROM ({headers_sql}) WHERE len(header) = {len(expected_header)}"
    return f"""(
        SELECT *, CASE WHEN {positional} AND len(f) = {len(expected_header)} AND coalesce({misplaced_columns}, []) = [] THEN f
                       WHEN len(f) = len(header) THEN [f[list_position(header, caption)] FOR caption IN {column_names}]
                  END AS u
        FROM {_data_lines(kind, header_line, ";")}
        LEFT JOIN ({headers_sql})
        USING (file_name))"""


def _sectioned_payments(positional: bool, fixed_width: bool = False) -> str:
    lines_sql = _payment_lines(
        "payments_sectioned", 11, list(exports.PAYMENT_HEADER), positional, fixed_width
    )
    return f"""(
        SELECT exported_on, file_name, line_no, {_PAYMENT_FIELDS}
        FROM (SELECT *, u AS p FROM {lines_sql}) WHERE p[1] IS NOT NULL)"""


def _flat_lines(fixed_width: bool = False) -> str:
    return _payment_lines(
        "payments_flat", 1, ["№", *exports.PAYMENT_HEADER], fixed_width=fixed_width
    )


def _flat_payments(lines_sql: str) -> str:
    return f"""(
        SELECT exported_on, file_name, line_no, {_parse_integer("u[1]")} AS row_no, {_PAYMENT_FIELDS}
        FROM (SELECT *, u[2:] AS p FROM {lines_sql}) WHERE p[1] IS NOT NULL)"""


_SECTIONED = _sectioned_payments(positional=True)
_FLAT_LINES = _flat_lines()
_FLAT = _flat_payments(_FLAT_LINES)
FIXED_WIDTH_RECORDS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY payment_id {_LAST_FIRST}) = 1 AS is_current
    FROM ({_sectioned_payments(positional=True, fixed_width=True)} UNION ALL BY NAME {_flat_payments(_flat_lines(fixed_width=True))})"""


def load_sectioned_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed payments from sectioned exports, which start with a ten-line preamble."""
    return _load(spark, data_dir, SECTIONED_PAYMENTS)


LOAD_SECTIONED_EXPORTS_SQL = (
    f"SELECT * EXCLUDE exported_on FROM {_sectioned_payments(positional=False)}"
)


def load_flat_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed payments from flat exports, whose lines start with a row number."""
    return _load(spark, data_dir, FLAT_PAYMENTS)


LOAD_FLAT_EXPORTS_SQL = f"SELECT * EXCLUDE exported_on FROM {_FLAT}"


def load_install_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all install logs and assign each install a sequence number within its profile."""
    return _load(spark, data_dir, INSTALL_LOG)


LOAD_INSTALL_LOGS_SQL = f"""
    SELECT file_name, line_no, f[1] AS tracker_name, f[2] AS profile_id,
           if(f[2] IS NULL, NULL, row_number() OVER (PARTITION BY f[2]
                                                      ORDER BY exported_on, file_name, line_no)) AS install_no
    FROM {_data_lines("installs", 1, ",")} WHERE len(f) = 2"""


def load_store_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Russian-locale store-page exports, parsing dates, counts and percentages."""
    return _load(spark, data_dir, STORE_PAGE)


def _parse_count(field_index: int) -> str:
    return _parse_integer(f"regexp_replace(f[{field_index}], '[{SPACE}]', '', 'g')")


def _parse_percent(field_index: int) -> str:
    return _parse_decimal(
        f"replace(regexp_replace(f[{field_index}], '[%{SPACE}]', '', 'g'), ',', '.')", 9
    )


# Russian month names and abbreviations, January to December.
_MONTHS = """[
    'янв. января', 'фев. февр. февраля', 'мар. марта', 'апр. апреля', 'мая май.', 'июн. июня', 'июл. июля',
    'авг. августа', 'сен. сент. сентября', 'окт. октября', 'ноя. нояб. ноября', 'дек. декабря']"""
_GAP = f"[{SPACE}]*"
_STORE_DAYS = rf"""(
    SELECT exported_on, file_name, line_no, app_id, try_cast(d.y || '-' || month || '-' || d.day AS DATE) AS date,
           {_parse_count(2)} AS visitors, {_parse_count(3)} AS installs, {_parse_percent(4)} AS conversion, {_parse_percent(5)} AS peer_median,
           {_parse_percent(6)} AS peer_p25, {_parse_percent(7)} AS peer_p75, f[8] AS notes
    FROM (SELECT *, regexp_extract(lower(f[1]), '^{_GAP}(\d\d?){_GAP}([а-я.]+){_GAP}(\d{{4}}){_GAP}(?:г\.)?{_GAP}$',
                                   ['day', 'spelling', 'y']) AS d
          FROM {_data_lines("store_page", 1, ",")} WHERE len(f) = 8)
    LEFT JOIN (SELECT unnest(split({_MONTHS}[month], ' ')) AS spelling, month FROM range(1, 13) AS months(month)) m
      ON m.spelling = d.spelling)"""
LOAD_STORE_EXPORTS_SQL = f"SELECT * EXCLUDE exported_on FROM {_STORE_DAYS}"


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines rejected by the loaders across all export kinds, with the rejection reason."""
    rejected = _parse_export_lines(
        spark, data_dir, *exports.LAYOUTS.values()
    ).rejected()
    return rejected.filter(rejected["reason"] != exports.UNEXPECTED_HEADER)


REJECTED_EXPORT_LINES_SQL = f"""
    SELECT file_name, line_no, kind, line_reason AS reason, line FROM (
        SELECT *, CASE WHEN header IS NULL THEN 'no_header' WHEN u IS NULL THEN 'wrong_width'
                       WHEN u[1] IS NULL THEN 'no_payment_id' END AS line_reason
        FROM {_payment_lines("payments_sectioned", 11, list(exports.PAYMENT_HEADER), positional=False)}
        UNION ALL BY NAME
        SELECT *, CASE WHEN u IS NULL THEN 'wrong_width' WHEN u[2] IS NULL THEN 'no_payment_id' END AS line_reason
        FROM {_FLAT_LINES}
        UNION ALL BY NAME SELECT *, 'wrong_width' AS line_reason
        FROM (FROM {_data_lines("installs", 1, ",")} WHERE len(f) <> 2
              UNION ALL FROM {_data_lines("store_page", 1, ",")} WHERE len(f) <> 8))
    WHERE line_reason IS NOT NULL"""


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sectioned export against the control totals in its preamble."""
    return check_control_totals(
        _read_export_lines(spark, data_dir), create_scratch_folder(spark)
    )


def _parse_control_total(line_no: int, key: str) -> str:
    return f"max(regexp_extract(line, '^{key};(.*)', 1)) FILTER (line_no = {line_no})"


EXPORT_CONTROL_TOTALS_SQL = f"""
    SELECT *, coalesce(rejected = 0 AND payments = declared_payments AND amount_sum = declared_sum
                       AND refunds = declared_refunds AND refund_sum = declared_refund_sum, false) AS balanced
    FROM (
        SELECT file_name, {_parse_integer(_parse_control_total(3, "total"))} AS declared_payments,
               {_parse_decimal(_parse_control_total(4, "sum"), 28)} AS declared_sum,
               {_parse_integer(_parse_control_total(5, "total_refunds"))} AS declared_refunds,
               {_parse_decimal(_parse_control_total(6, "refund_sum"), 28)} AS declared_refund_sum,
               count(payment_id) AS payments, {money_or_zero("sum(amount)")} AS amount_sum, count(refund_amount) AS refunds,
               {money_or_zero("sum(refund_amount)")} AS refund_sum,
               count(*) FILTER (line_no > 11 AND line <> '' AND payment_id IS NULL) AS rejected
        FROM export_lines LEFT JOIN {_SECTIONED} USING (file_name, line_no)
        WHERE kind = 'payments_sectioned' GROUP BY file_name)"""


def merge_overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments across all exports, keeping the latest record with its status and refund."""
    archive = PaymentArchive(spark, create_scratch_folder(spark))
    archive.merge(_read_export_lines(spark, data_dir))
    return archive.payments.read().select(
        *SECTIONED_PAYMENTS.fields, "file_name", "versions"
    )


MERGE_OVERLAPPING_EXPORTS_SQL = f"""
    SELECT * EXCLUDE (exported_on, file_name, line_no, row_no), file_name,
           count(*) OVER (PARTITION BY payment_id) AS versions
    FROM ({_SECTIONED} UNION ALL BY NAME {_FLAT})
    QUALIFY row_number() OVER (PARTITION BY payment_id {_LAST_FIRST}) = 1"""


def export_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, amount and refund changes made by later exports, per payment and file."""
    return find_payment_revisions(
        _parse_export_lines(spark, data_dir, *exports.PAYMENT_LAYOUTS).payments()
    )


EXPORT_REVISIONS_SQL = f"""
    SELECT payment_id, file_name, exported_on, lag(file_name) OVER versions AS old_file_name,
           lag(status) OVER versions AS old_status, status AS new_status,
           lag(amount) OVER versions AS old_amount, amount AS new_amount,
           lag(refund) OVER versions AS old_refund, refund AS new_refund,
           lag(refund_amount) OVER versions AS old_refund_amount, refund_amount AS new_refund_amount
    FROM (FROM ({_SECTIONED} UNION ALL BY NAME {_FLAT})
          QUALIFY line_no = max(line_no) OVER (PARTITION BY payment_id, file_name))
    WINDOW versions AS (PARTITION BY payment_id ORDER BY exported_on, file_name)
    QUALIFY old_file_name IS NOT NULL
        AND (old_status IS DISTINCT FROM status OR old_amount IS DISTINCT FROM amount
             OR old_refund IS DISTINCT FROM refund OR old_refund_amount IS DISTINCT FROM refund_amount)"""


def landing_folder_sync(
    spark: SparkSession, data_dir: str, first_run: date = date(2025, 5, 1)
) -> DataFrame:
    """Sync the landing tables with files delivered up to ``first_run``, then with later files; return the sync log."""
    lines = _read_export_lines(spark, data_dir)
    tables = LandingTables(spark, create_scratch_folder(spark))
    later_files = materialize(
        lines.filter(F.col("exported_on") > first_run).select("file_name").distinct()
    )
    tables.sync(lines.join(later_files, "file_name", "anti"))
    return tables.sync(lines.join(later_files, "file_name", "semi"))


LANDING_FOLDER_SYNC_SQL = rf"""
    WITH files AS (
        SELECT file_name, regexp_replace(file_name, '_\d{{4}}-\d\d-\d\d\.csv$', '.csv') AS fixed_name,
               max(exported_on) AS delivered_on,
               string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content,
               max(line) FILTER (line_no = 1) AS line_1, max(line) FILTER (line_no = 11) AS line_11
        FROM export_lines GROUP BY file_name),
    recognised AS (
        SELECT *, CASE WHEN list_contains({_parse_header("line_1", ";")}, 'id платежа') THEN 'payments_flat'
                       WHEN list_contains({_parse_header("line_11", ";")}, 'id платежа') THEN 'payments_sectioned'
                       WHEN list_contains({_parse_header("line_1", ",")}, 'profile_id') THEN 'installs'
                       WHEN list_contains({_parse_header("line_1", ",")}, 'date') THEN 'store_page'
                       ELSE 'unknown' END AS layout
        FROM files),
    headers AS (
        SELECT file_name, layout LIKE 'payments%' AS payments,
               CASE layout WHEN 'payments_sectioned' THEN 11 WHEN 'unknown' THEN 0 ELSE 1 END AS header_line,
               CASE layout WHEN 'payments_flat' THEN {_parse_header("line_1", ";")}
                           WHEN 'payments_sectioned' THEN {_parse_header("line_11", ";")}
                           WHEN 'unknown' THEN [] ELSE {_parse_header("line_1", ",")} END AS header
        FROM recognised),
    counts AS (
        SELECT file_name, count(*) FILTER (is_data) AS data_lines,
               count(*) FILTER (is_data AND len(f) = len(header)
                                AND (NOT payments OR f[list_position(header, 'id платежа')] IS NOT NULL)) AS accepted
        FROM (SELECT *, line_no > header_line AND line <> '' AS is_data,
                     if(payments, {_split_fields("line", ";")}, {_split_fields("line", ",")}) AS f
              FROM export_lines JOIN headers USING (file_name))
        GROUP BY file_name)
    SELECT file_name, fixed_name, layout, accepted, data_lines - accepted AS rejected,
           CASE content = lag(content) OVER names WHEN true THEN 'unchanged' WHEN false THEN 'replaced'
                ELSE 'loaded' END AS action,
           if(action = 'replaced', lag(accepted) OVER names, 0) AS withdrawn,
           lead(file_name) OVER names IS NULL AS is_current
    FROM recognised JOIN counts USING (file_name)
    WINDOW names AS (PARTITION BY fixed_name ORDER BY delivered_on, file_name)"""


def export_files_to_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and renewal revenue by month and tracker from sectioned exports and install logs."""
    lines = _read_export_lines(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    inputs = PaymentInputs.from_export_lines(
        lines, output_dir, [exports.SECTIONED_BY_POSITION]
    )
    return reports.monthly_tracker_deals(inputs, output_dir)


_LATEST_SECTIONED = f"(FROM {_SECTIONED} QUALIFY row_number() OVER (PARTITION BY payment_id {_LAST_FIRST}) = 1)"
EXPORT_FILES_TO_CONVERSION_REPORT_SQL = f"""
    WITH first_installs AS (SELECT *, line_no AS install_seq FROM ({LOAD_INSTALL_LOGS_SQL}) WHERE install_no = 1)
    SELECT {MONTH}, tracker, deal_type, {money_or_zero("sum(amount)")} AS revenue,
           count(*) AS payments, count(DISTINCT email) AS payers
    FROM {with_tracker(labelled(payments=_LATEST_SECTIONED), "first_installs")}
    WHERE deal_type IN ('full', 'repeat') AND paid_at IS NOT NULL GROUP BY ALL"""


def export_files_to_tracker_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per tracker from flat exports and install logs, without deduplicating either."""
    lines = _read_export_lines(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    inputs = PaymentInputs.from_export_lines(
        lines, output_dir, [FLAT_PAYMENTS], latest_only=False
    )
    return reports.tracker_revenue(inputs, output_dir, all_installs=True)


EXPORT_FILES_TO_TRACKER_REVENUE_SQL = f"""
    SELECT tracker_name AS tracker, {money_or_zero("sum(amount)")} AS revenue, count(amount) AS payments
    FROM {_FLAT} JOIN ({LOAD_INSTALL_LOGS_SQL}) ON profile_id = device_id WHERE tracker_name IS NOT NULL GROUP BY ALL"""


def store_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly store-page conversion per app and count the days outside the peer interquartile range."""
    return store.compute_peer_benchmark(
        STORE_PAGE.records(_read_export_lines(spark, data_dir), "app_id")
    )


def _latest_store_days(condition: str = "true") -> str:
    return f"""(
        FROM {_STORE_DAYS} WHERE app_id IS NOT NULL AND date IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY app_id, date {_LAST_FIRST}) = 1)"""


STORE_PEER_BENCHMARK_SQL = f"""
    SELECT app_id, week_start, days, visitors, installs, 100 * installs / nullif(visitors, 0) AS conversion,
           days_below, days_above
    FROM (SELECT app_id, date_trunc('week', date)::DATE AS week_start, count(*) AS days,
                 coalesce(sum(visitors) FILTER (s.installs IS NOT NULL), 0)::BIGINT AS visitors,
                 coalesce(sum(installs) FILTER (s.visitors IS NOT NULL), 0)::BIGINT AS installs,
                 count(*) FILTER (conversion < peer_p25) AS days_below,
                 count(*) FILTER (conversion > peer_p75) AS days_above
          FROM {_latest_store_days()} s GROUP BY ALL)"""


def store_conversion_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync store-page conversion rates from the exports to the dashboards and return the action taken per day."""
    lines = _read_export_lines(spark, data_dir)
    cells = read_table(spark, data_dir, "grid_cells")
    output_dir = create_scratch_folder(spark)
    return dashboards.sync_store_conversion(
        lines, dashboards.grid_table(spark, f"{output_dir}/grid", cells), output_dir
    )


STORE_CONVERSION_SYNC_SQL = f"""
    SELECT app_id, date, conversion, col_no, cell_text AS old_text,
           if(action = 'updated', replace(conversion::TEXT, '.', ','), cell_text) AS new_text, action
    FROM (SELECT *, CASE WHEN col_no IS NULL THEN 'date_missing'
                         WHEN abs(try_cast(number AS DECIMAL(30,20)) - conversion) <= 0.01 THEN 'current'
                         ELSE 'updated' END AS action
          FROM {_latest_store_days("conversion IS NOT NULL")}
          LEFT JOIN ({DATED_COLUMNS_SQL}) USING (app_id, date)
          LEFT JOIN (FROM ({CELL_NUMBERS_SQL}) WHERE row_no = 10) USING (app_id, col_no))"""
