"""Streaming ingestion of payment exports into a :class:`PaymentArchive`.

Alongside the archive, a ledger in ``<output>/files`` tracks each file's accepted and rejected line counts, and the
count and total amount of the payments whose latest version comes from that file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.numbers import MONEY_TOTAL
from subtally.jobs.exports import PaymentArchive
from subtally.operators.totals import combine_measures
from subtally.sinks.tables import Table
from subtally.sources.exports import PAYMENT_LAYOUTS, Layout
from subtally.sources.files import read_export_folder, stream_file_paths
from subtally.streaming.runner import (
    CATCH_UP,
    LiveTable,
    Schedule,
    add_to_totals,
    for_each_batch,
)


def ingest_export_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    schedule: Schedule = CATCH_UP,
    files_per_batch: int = 1000,
    strict: bool = False,
    layouts: Sequence[Layout] = PAYMENT_LAYOUTS,
) -> LiveTable:
    """Ingest files that arrive under ``folder`` with previously unseen names, and update the ledger.

    The stream contains only file paths, at most ``files_per_batch`` per batch. Each batch reads its files in parallel
    splits, so they may be of any size. With ``strict``, an invalid header fails the stream. Pass
    ``FIXED_WIDTH_PAYMENTS`` as ``layouts`` to reject lines with an unexpected column count even if it matches the header.
    """

    def read_lines(batch: DataFrame) -> DataFrame:
        return read_export_folder(
            spark, folder, only=[file.path for file in batch.collect()]
        )

    return _ingest(
        stream_file_paths(spark, folder, files_per_batch),
        read_lines,
        output,
        schedule,
        strict,
        layouts,
    )


def ingest_export_lines(
    lines: DataFrame,
    output: str,
    schedule: Schedule = CATCH_UP,
    strict: bool = False,
    layouts: Sequence[Layout] = PAYMENT_LAYOUTS,
) -> LiveTable:
    """Like :func:`ingest_export_folder`, but for a stream of numbered lines. A file must not span multiple batches."""
    return _ingest(lines, lambda batch: batch, output, schedule, strict, layouts)


def _ingest(
    stream: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    output: str,
    schedule: Schedule,
    strict: bool,
    layouts: Sequence[Layout],
) -> LiveTable:
    archive = PaymentArchive(stream.sparkSession, output, layouts)
    ledger = Table(stream.sparkSession, f"{output}/files", ["file_name"])

    def process_batch(batch: DataFrame) -> None:
        previous_snapshot = archive.payments.as_of_now()
        incoming, upserted = archive.merge(read_lines(batch), strict)
        deltas = [
            incoming.parsed.counts(),
            incoming.files.select("file_name"),
            _compute_ledger_deltas(upserted, 1),
        ]
        if previous_snapshot.exists():
            superseded = previous_snapshot.read(near=upserted).join(
                upserted, "payment_id", "semi"
            )
            if incoming.replaced is not None:
                superseded = superseded.join(incoming.replaced, "file_name", "anti")
            deltas.append(_compute_ledger_deltas(superseded, -1))
        add_to_totals(
            ledger, combine_measures(deltas, ["file_name"]), reset=incoming.replaced
        )

    tables = [
        archive.loaded.table,
        archive.records,
        archive.rejected,
        archive.payments,
        ledger,
    ]
    return LiveTable(
        [for_each_batch(stream, process_batch, tables, output, schedule)], ledger.read
    )


def _compute_ledger_deltas(payments: DataFrame, sign: int) -> DataFrame:
    """Return each payment's count and amount delta for its file's ledger row. A negative ``sign`` retracts it."""
    return payments.selectExpr(
        "file_name",
        f"{sign}L AS current_payments",
        f"CAST({sign} * amount AS {MONEY_TOTAL}) AS current_amount",
    )
