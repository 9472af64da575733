"""Sync typed tables with a landing folder that contains exports of mixed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs.exports import (
    IngestBatch,
    LoadedFiles,
    installs_table,
    store_records,
)
from subtally.jobs.manifest import INCREMENTAL_SCAN, Manifest, Scan
from subtally.jobs.parallel import run_in_parallel
from subtally.operators.merge import first_per_key, upsert
from subtally.plans.exports import (
    get_latest_digests,
    classify_deliveries,
    canonical_file_name,
)
from subtally.sinks.tables import Table
from subtally.sources import exports
from subtally.sources.exports import INSTALL_LOG, STORE_PAGE, ParsedLines
from subtally.workspace import materialize


class LandingTables:
    """The ``payments``, ``installs`` and ``store_page`` tables for the latest exports, stored under ``output``.

    Each file is a delivery of its canonical name: the file name without a date like ``_2025-06-30`` before ``.csv``.
    The tables hold the latest delivery of each canonical name, under that name, and ``rejected`` holds its invalid
    lines. Rows are dated by the first delivery of their file's content, regardless of how deliveries were split across
    runs. ``deliveries`` logs every file and its outcome. Removing a file from the folder does not delete its rows.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.deliveries = Table(spark, f"{output}/deliveries", ["file_name"])
        self.payments = Table(spark, f"{output}/payments")
        self.installs = installs_table(spark, f"{output}/installs")
        self.store_page = Table(spark, f"{output}/store_page")
        self.rejected = Table(spark, f"{output}/rejected")
        self.manifest = Manifest(spark, output)
        self._loaded = LoadedFiles(spark, output)

    def sync_folder(
        self, folder: str, strict: bool = False, scan: Scan = INCREMENTAL_SCAN
    ) -> DataFrame:
        """Like :meth:`sync`, for the new and changed files under ``folder``. Rerun it to pick up later changes."""
        self.manifest.load(folder, lambda lines: self._sync(lines, strict), scan)
        return self._log()

    def sync(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Ingest the deliveries in ``lines``, detecting layouts from headers, and return the full delivery log."""
        self._sync(exports.detect_file_kinds(lines), strict)
        return self._log()

    def _log(self) -> DataFrame:
        return self.deliveries.read().drop(
            "exported_on", "digest", "overwrote", "since"
        )

    def _sync(self, lines: DataFrame, strict: bool) -> None:
        layouts = list(exports.LAYOUTS.values())
        files = materialize(
            self._unlogged(
                exports.enforce_header_width(exports.describe_files(lines, layouts))
            )
        )
        if strict:
            exports.validate_headers(files)
        parsed = ParsedLines.of(
            exports.join_file_metadata(lines, files), layouts
        ).stored()
        files_with_counts = files.join(parsed.counts(), "file_name", "left").fillna(
            0, ["accepted", "rejected"]
        )
        delivery_log = materialize(
            classify_deliveries(
                materialize(self._with_earlier_deliveries(files_with_counts))
            )
        )
        self._load(files, get_latest_digests(delivery_log), parsed)
        # Write the log last, so the next run reprocesses the deliveries of an interrupted run.
        self.deliveries.upsert(delivery_log)

    def _unlogged(self, files: DataFrame) -> DataFrame:
        if not self.deliveries.exists():
            return files
        return files.join(
            self.deliveries.read(), ["file_name", "exported_on", "digest"], "anti"
        ).select(*files.columns)

    def _with_earlier_deliveries(self, files: DataFrame) -> DataFrame:
        """Merge the incoming deliveries with all logged deliveries that share their canonical names."""
        incoming = files.withColumns(
            {"fixed_name": canonical_file_name(), "layout": F.col("kind")}
        )
        incoming = incoming.select(
            "file_name",
            "fixed_name",
            "layout",
            "accepted",
            "rejected",
            "exported_on",
            "digest",
        )
        incoming = incoming.withColumn("since", F.col("exported_on"))
        existing = (
            self.deliveries.read() if self.deliveries.exists() else incoming.limit(0)
        )
        previous_state = existing.selectExpr(
            "file_name", "struct(digest, accepted) AS overwrote", "since AS known_since"
        )
        since = F.expr(
            "if(overwrote.digest = digest, least(known_since, since), since)"
        )
        incoming = (
            incoming.join(previous_state, "file_name", "left")
            .withColumn("since", since)
            .drop("known_since")
        )
        if not self.deliveries.exists():
            return incoming
        return upsert(
            existing.join(incoming, "fixed_name", "semi").select(*incoming.columns),
            incoming,
            ["file_name"],
        )

    def _load(
        self, files: DataFrame, latest_digests: DataFrame, parsed: ParsedLines
    ) -> None:
        """Load the ``files`` that match ``latest_digests``, if their content or date differs from what is stored."""
        latest_files = files.withColumn("fixed_name", canonical_file_name()).join(
            latest_digests, ["fixed_name", "digest"]
        )
        canonical_columns = {
            "delivery": F.col("file_name"),
            "file_name": F.col("fixed_name"),
            "digest": F.concat_ws("@", "digest", "since"),
        }
        canonical_files = (
            first_per_key(latest_files, ["fixed_name"], ["file_name"])
            .withColumns(canonical_columns)
            .drop("fixed_name")
        )
        with self._loaded.recording(canonical_files) as (changed, replaced):
            rows = parsed.rows.join(
                changed.selectExpr("delivery AS file_name", "since"), "file_name"
            )
            rows = rows.withColumns(
                {"file_name": canonical_file_name(), "exported_on": F.col("since")}
            )
            batch = IngestBatch(changed, ParsedLines(rows), replaced)
            run_in_parallel(
                self.spark,
                lambda: self.payments.append(batch.parsed.payments(), replaced),
                lambda: store_records(self.installs, batch, INSTALL_LOG),
                lambda: store_records(self.store_page, batch, STORE_PAGE),
                lambda: self.rejected.append(batch.parsed.rejected(), replaced),
            )
