"""Ingest export files into typed tables.

The jobs take a DataFrame of lines, such as the output of :func:`subtally.sources.files.read_export_folder`. Invalid
lines and headers, and all lines of files that match no layout, are written to ``<output>/rejected`` with their file
name, line number and reason. Files are identified by name and content digest, so loads are idempotent: reloading a
file adds nothing, a new export with an existing name replaces that file's rows, and an interrupted job is safe to
rerun. With ``strict``, a file that matches no layout or has a missing, duplicate or unknown column header fails the
job before any row of its batch is written.

Folder jobs first compare the folder listing with ``<output>/manifest`` and read only new and changed files. In mirror
mode they also delete the rows of files removed from the folder, as if those files had never been loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs.file_cache import FileCache
from subtally.jobs.manifest import INCREMENTAL_SCAN, Manifest, Scan
from subtally.jobs.parallel import run_in_parallel
from subtally.operators.skew import salted_join
from subtally.plans.exports import (
    reconcile_control_totals,
    get_latest_payments,
    number_installs,
)
from subtally.sinks.tables import Table, publish_table
from subtally.sinks.text import Section, publish_text
from subtally.sources import exports
from subtally.sources.exports import LINEAGE_COLUMNS, Layout, ParsedLines
from subtally.workspace import materialize, scratch_scope

_CONTENT = ["file_name", "digest"]


@dataclass(frozen=True)
class IngestBatch:
    """A run's new and changed ``files``, their ``parsed`` lines, and the names of any ``replaced`` files."""

    files: DataFrame
    parsed: ParsedLines
    replaced: DataFrame | None

    def stored(self) -> IngestBatch:
        """Return a copy with the parsed lines materialized, for jobs that read the records more than once."""
        return replace(self, parsed=self.parsed.stored())

    def with_related(self, table: Table, records: DataFrame, key: str) -> DataFrame:
        """Union ``records`` with the existing rows that share ``key`` with an incoming or replaced row.

        Existing rows from replaced files are excluded.
        """
        if not table.exists():
            return records
        keys = records.select(key)
        if self.replaced is not None:
            keys = keys.union(
                table.read().join(self.replaced, "file_name", "semi").select(key)
            )
        related = salted_join(
            table.read(near=keys), keys.distinct(), [key], "semi"
        ).select(*records.columns)
        if self.replaced is not None:
            related = related.join(self.replaced, "file_name", "anti")
        return records.unionByName(related)


class LoadedFiles:
    """Tracks each file's kind, digest, header errors and load ``run`` in ``<output>/loaded_files``."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = Table(spark, f"{output}/loaded_files", ["file_name"])
        self._last_run = Table(spark, f"{output}/last_run")

    @contextmanager
    def loading(
        self, lines: DataFrame, layouts: Sequence[Layout], strict: bool = False
    ) -> Iterator[IngestBatch]:
        """Yield a parsed batch of the new and changed files, and mark them as loaded if the block succeeds."""
        files = exports.describe_files(lines, layouts)
        if strict:
            exports.validate_headers(files)
        if variants := sorted({layout.variant for layout in layouts if layout.variant}):
            files = files.withColumn(
                "digest", F.concat_ws("+", "digest", F.lit(variants))
            )
        if self._last_run.exists():
            # A tracked file that was deleted or now has another layout also counts as changed, and has no rows left.
            other_files = lines.filter(
                ~lines["kind"].isin(
                    exports.UNKNOWN, *(layout.kind for layout in layouts)
                )
            )
            other_files = other_files.selectExpr(
                "file_name", "kind", "kind AS digest"
            ).distinct()
            files = files.unionByName(
                other_files.join(self._names(), "file_name", "semi"),
                allowMissingColumns=True,
            )
        with self.recording(files) as (changed, replaced):
            yield IngestBatch(
                changed,
                ParsedLines.of(exports.join_file_metadata(lines, changed), layouts),
                replaced,
            )

    @contextmanager
    def recording(
        self, files: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """Yield the files to load and the names of those that may have existing rows (``None`` if there are none).

        The files are marked as loaded if the block succeeds.
        """
        tracked_names = self._names() if self._last_run.exists() else None
        if tracked_names is not None:
            # Files from an interrupted run may be partially written, so reload them regardless of their digest.
            incomplete = self._unfinished()
            if self.table.exists():
                committed = self.table.read().join(incomplete, "file_name", "anti")
                files = files.join(committed, _CONTENT, "anti").select(*files.columns)
            # Incomplete files missing from this batch are carried forward with a null digest until they reappear.
            pending = incomplete.join(files, "file_name", "anti")
            files = files.unionByName(pending, allowMissingColumns=True)
        run_id = (
            max(
                (version.number for version in self._last_run.versions.current()),
                default=0,
            )
            + 1
        )
        changed = self._last_run.replace(files.withColumn("run", F.lit(run_id))).filter(
            "digest IS NOT NULL"
        )
        replaced = (
            None
            if tracked_names is None
            else changed.join(tracked_names, "file_name", "semi").select("file_name")
        )
        yield changed, None if replaced is None or replaced.isEmpty() else replaced
        self.table.upsert(changed)

    def holding_rows(self) -> DataFrame:
        """Return the ``file_name`` of each file that may have stored rows, including from an interrupted run."""
        if not self.table.exists():
            return self._unfinished()
        return (
            self.table.read()
            .filter(F.col("kind") != exports.DELETED_KIND)
            .select("file_name")
            .union(self._unfinished())
        )

    def _unfinished(self) -> DataFrame:
        started = self._last_run.read()
        if self.table.exists():
            # Join on run, not digest: a run restoring a file's recorded content may also have been interrupted.
            started = started.join(self.table.read(), ["file_name", "run"], "anti")
        return started.select("file_name")

    def _names(self) -> DataFrame:
        file_names = self._last_run.read().select("file_name")
        return (
            file_names.union(self.table.read().select("file_name"))
            if self.table.exists()
            else file_names
        )


def load_export_folder(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    output: str,
    strict: bool = False,
    scan: Scan = INCREMENTAL_SCAN,
    **leniencies: bool,
) -> DataFrame:
    """Run :func:`load_exports` on a folder's new and changed files of ``layout``, forwarding ``leniencies``."""
    trackers = Manifest(spark, output), LoadedFiles(spark, output)
    _ingest_folder_changes(
        folder,
        *trackers,
        lambda lines: load_exports(lines, layout, output, strict, **leniencies),
        scan,
    )
    return _records_table(spark, layout, output).read()


def _ingest_folder_changes(
    folder: str,
    manifest: Manifest,
    loaded_files: LoadedFiles,
    store: Callable[[DataFrame], object],
    scan: Scan,
) -> None:
    """Call ``store`` with the lines of new and changed files and, in mirror mode, tombstones for deleted files."""

    def store_batch(lines: DataFrame, file_names: DataFrame) -> None:
        # A file containing only a byte order mark is listed but has no lines, so a tombstone must clear its old rows.
        empty_files = file_names.join(lines.filter("line_no = 1"), "file_name", "anti")
        store(lines.unionByName(exports.build_tombstone_lines(empty_files)))

    manifest.load_named(folder, store_batch, scan)
    if not scan.mirror:
        return
    with scratch_scope():
        deleted_files = materialize(
            manifest.departed(folder, loaded_files.holding_rows())
        )
        if not deleted_files.isEmpty():
            # Remove the manifest entries first, so a file that reappears after an interrupted delete is read again.
            manifest.forget(deleted_files)
            store(exports.build_tombstone_lines(deleted_files))


def load_exports(
    lines: DataFrame,
    layout: Layout,
    output: str,
    strict: bool = False,
    **leniencies: bool,
) -> DataFrame:
    """Load the files of one layout into the typed table ``<output>/records``, and return the table.

    ``leniencies`` are passed to :func:`subtally.sources.exports.apply_lenient_parsing`. A file in ``lines`` that was
    loaded with different leniencies is reparsed; folder loads need ``Scan.recheck`` for this.

    Files of other layouts are skipped; use :class:`subtally.jobs.landing.LandingTables` to load all layouts at once.
    """
    spark = lines.sparkSession
    table = _records_table(lines.sparkSession, layout, output)
    with LoadedFiles(spark, output).loading(
        *exports.apply_lenient_parsing(lines, [layout], **leniencies), strict
    ) as lazy_batch:
        batch = lazy_batch.stored() if layout is exports.INSTALL_LOG else lazy_batch
        run_in_parallel(
            spark,
            lambda: store_records(table, batch, layout),
            lambda: Table(spark, f"{output}/rejected").append(
                batch.parsed.rejected(), batch.replaced
            ),
        )
    return table.read()


def _records_table(spark: SparkSession, layout: Layout, output: str) -> Table:
    return (installs_table if layout is exports.INSTALL_LOG else Table)(
        spark, f"{output}/records"
    )


def installs_table(spark: SparkSession, path: str) -> Table:
    """Return the table of numbered installs at ``path``."""
    return Table(spark, path, LINEAGE_COLUMNS, bucket_by=["profile_id"])


def store_records(table: Table, arrivals: IngestBatch, layout: Layout) -> None:
    """Write the batch's records for ``layout``. Install logs can arrive late, so affected profiles are renumbered."""
    records = arrivals.parsed.records(
        layout, *(["app_id"] if layout is exports.STORE_PAGE else [])
    )
    if layout is exports.INSTALL_LOG:
        table.upsert(
            number_installs(arrivals.with_related(table, records, "profile_id")),
            arrivals.replaced,
        )
    else:
        table.append(records, arrivals.replaced)


def check_control_totals(
    lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Publish each sectioned export's control ``totals``, and list files that fail to reconcile in ``unbalanced``."""
    return _publish_totals(reconcile_control_totals(lines, strict), output)


def check_export_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    scan: Scan = INCREMENTAL_SCAN,
) -> DataFrame:
    """Like :func:`check_control_totals`, for all files currently in a folder. Only new and changed files are read."""
    cache = FileCache(spark, folder, output, rows="control totals", strict=strict)
    return _publish_totals(
        cache.read(lambda lines: reconcile_control_totals(lines, strict), scan), output
    )


def _publish_totals(totals: DataFrame, output: str) -> DataFrame:
    totals = publish_table(totals, f"{output}/totals")
    publish_text(
        [Section(totals.filter("NOT balanced"), totals["file_name"])],
        f"{output}/unbalanced",
    )
    return totals


class PaymentArchive:
    """Merges overlapping payment exports of both layouts into tables under ``output``.

    ``records`` holds every accepted line and ``payments`` holds the latest row per payment. That row is always
    recomputed from the payment's records, so the result does not depend on file arrival order. A merge reads only the
    buckets of the incoming payments, unless it has to find the rows of a replaced file.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layouts: Sequence[Layout] = exports.PAYMENT_LAYOUTS,
    ):
        self.layouts = layouts
        self.manifest = Manifest(spark, output)
        self.loaded = LoadedFiles(spark, output)
        self.records = Table(spark, f"{output}/records", bucket_by=["payment_id"])
        self.rejected = Table(spark, f"{output}/rejected")
        self.payments = Table(
            spark, f"{output}/payments", ["payment_id"], bucket_by=["payment_id"]
        )

    def merge_folder(
        self,
        folder: str,
        strict: bool = False,
        scan: Scan = INCREMENTAL_SCAN,
        **leniencies,
    ) -> DataFrame:
        """Run :meth:`merge` on the new and changed files under ``folder``, and return all current payments.

        In mirror mode, each payment from a deleted file reverts to its latest record in the remaining files.
        """
        _ingest_folder_changes(
            folder,
            self.manifest,
            self.loaded,
            lambda lines: self.merge(lines, strict, **leniencies),
            scan,
        )
        return self.payments.read()

    def merge(
        self, lines: DataFrame, strict: bool = False, **leniencies: bool
    ) -> tuple[IngestBatch, DataFrame]:
        """Merge the payment exports in ``lines``, and return the ingested batch and the upserted payments."""
        lines, layouts = exports.apply_lenient_parsing(
            lines, self.layouts, **leniencies
        )
        with self.loaded.loading(lines, layouts, strict) as lazy_batch:
            batch = lazy_batch.stored()
            incoming = batch.parsed.payments()
            # Upsert payments first: until then, the old records are needed to identify a replaced file's payments.
            latest_payments = get_latest_payments(
                batch.with_related(self.records, incoming, "payment_id")
            )
            upserted = self.payments.upsert(latest_payments, batch.replaced)
            run_in_parallel(
                self.records.spark,
                lambda: self.records.append(incoming, batch.replaced),
                lambda: self.rejected.append(batch.parsed.rejected(), batch.replaced),
            )
        return batch, upserted
