"""Deduplication, change tracking and reconciliation for overlapping payment exports and install logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtally.functions.numbers import (
    MONEY_TOTAL,
    parse_decimal,
    parse_integer,
    sum_money,
)
from subtally.operators.merge import last_per_key, union_by_name
from subtally.operators.ordered import (
    LastBefore,
    with_running_aggregates,
    with_row_number,
)
from subtally.sources.exports import (
    ARRIVAL_ORDER,
    SECTIONED_BY_POSITION,
    is_valid_record,
    with_header_metadata,
)
from subtally.workspace import materialize

# Control totals in a sectioned export's preamble: output column -> (line_no, key, is_money).
_CONTROL_TOTALS = {
    "declared_payments": (3, "total", False),
    "declared_sum": (4, "sum", True),
    "declared_refunds": (5, "total_refunds", False),
    "declared_refund_sum": (6, "refund_sum", True),
}
_REVISABLE_COLUMNS = ("status", "amount", "refund", "refund_amount")


def get_latest_payments(records: DataFrame) -> DataFrame:
    """Return the latest exported record for each payment, including its null values, with a count of ``versions``."""
    return last_per_key(records, ["payment_id"], ARRIVAL_ORDER, versions=F.count("*"))


def find_payment_revisions(records: DataFrame) -> DataFrame:
    """Return old and new values wherever a payment's status, amount or refund changed since its previous export.

    If a payment appears more than once in a file, its last line is used.
    """
    lines = records.select(
        "payment_id", *ARRIVAL_ORDER, F.struct(*_REVISABLE_COLUMNS).alias("values")
    )
    versions = last_per_key(lines, ["payment_id", "file_name"], ["line_no"])
    lag_spec = {"old": LastBefore(F.struct("file_name", "values"))}
    with_previous = with_running_aggregates(
        materialize(versions), ["payment_id"], ["exported_on", "file_name"], lag_spec
    )
    struct_paths = {"old": "old.values", "new": "values"}
    value_exprs = (
        f"{path}.{name} AS {prefix}_{name}"
        for name in _REVISABLE_COLUMNS
        for prefix, path in struct_paths.items()
    )
    revisions = with_previous.filter("old.values != values")
    return revisions.selectExpr(
        "payment_id",
        "file_name",
        "exported_on",
        "old.file_name AS old_file_name",
        *value_exprs,
    )


def canonical_file_name() -> Column:
    """Strip the date suffix before the file extension to get the canonical name that a delivery overwrites."""
    return F.regexp_replace("file_name", r"_[0-9]{4}-[0-9]{2}-[0-9]{2}(?=\.csv\z)", "")


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's load action, withdrawn record count, and whether it is the latest for its canonical name.

    A delivery is compared with the identically named file that it ``overwrote``, if any, or else the previous delivery.
    """
    sort_key = F.struct("exported_on", "file_name")
    lag_spec = {"earlier": LastBefore(F.struct("digest", "accepted"))}
    with_previous = with_running_aggregates(
        deliveries, ["fixed_name"], ["exported_on", "file_name"], lag_spec
    )
    latest_files = deliveries.groupBy("fixed_name").agg(
        F.max(sort_key)["file_name"].alias("file_name")
    )
    previous = F.coalesce("overwrote", "earlier")
    digest_changed = previous["digest"] != F.col("digest")
    return with_previous.join(
        latest_files.selectExpr("file_name", "true AS newest"), "file_name", "left"
    ).select(
        *deliveries.columns,
        F.when(previous.isNull(), "loaded")
        .when(digest_changed, "replaced")
        .otherwise("unchanged")
        .alias("action"),
        F.when(digest_changed, previous["accepted"]).otherwise(0).alias("withdrawn"),
        F.isnotnull("newest").alias("is_current"),
    )


def get_latest_digests(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``digest`` for each canonical name and when that content was first seen (``since``)."""
    by_digest = deliveries.groupBy("fixed_name", "digest")
    return (
        by_digest.agg(F.min("since").alias("since"), F.max("is_current").alias("last"))
        .filter("last")
        .drop("last")
    )


def number_installs(records: DataFrame) -> DataFrame:
    """Add ``install_no``, the row number within each profile in arrival order, or null if there is no profile."""
    numbered = with_row_number(
        records.filter("profile_id IS NOT NULL"),
        ["profile_id"],
        ARRIVAL_ORDER,
        "install_no",
    )
    return union_by_name([numbered, records.filter("profile_id IS NULL")])


def reconcile_control_totals(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Compare the control totals in each sectioned export's preamble with the totals computed from its records."""
    amount, refund = (
        F.when(is_valid_record(), parse_decimal(field))
        for field in ("amount", "refund_amount")
    )
    actual_totals = {
        "payments": F.count_if(is_valid_record()),
        "amount_sum": sum_money(amount),
        "refunds": F.count(refund),
        "refund_sum": sum_money(refund),
    }
    file_totals = (
        SECTIONED_BY_POSITION.split(
            with_header_metadata(lines, [SECTIONED_BY_POSITION], strict)
        )
        .groupBy("file_name")
        .agg(
            *(
                F.max(_parse_control_total(*spec)).alias(name)
                for name, spec in _CONTROL_TOTALS.items()
            ),
            *(total.alias(name) for name, total in actual_totals.items()),
            F.count_if(F.col("is_data") & ~is_valid_record()).alias("rejected"),
        )
    )
    match_conditions = [
        f"{declared} <=> {actual}"
        for declared, actual in zip(_CONTROL_TOTALS, actual_totals)
    ]
    return file_totals.withColumn(
        "balanced", F.expr(" AND ".join(["rejected = 0", *match_conditions]))
    )


def _parse_control_total(line_no: int, key: str, is_money: bool) -> Column:
    text = F.regexp_extract("line", rf'\A"?{key}"?;("?)(.*?)\1\z', 2)
    number = parse_decimal(text, MONEY_TOTAL) if is_money else parse_integer(text)
    return F.when(F.col("line_no") == line_no, number)
