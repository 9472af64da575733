"""Load payment report inputs from tables or export files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subtally.jobs.file_cache import FileCache
from subtally.jobs.manifest import INCREMENTAL_SCAN, Scan
from subtally.jobs.parallel import run_in_parallel
from subtally.operators.skew import HotKeys, find_hot_keys_per_grouping
from subtally.plans.attribution import DEVICE_KEYS, Attribution
from subtally.plans.exclusions import excluded_pairs
from subtally.plans.exports import get_latest_payments
from subtally.plans.lifecycle import SUBSCRIPTION_KEYS, Policy, deals, label_payments
from subtally.sinks.tables import publish_table
from subtally.sources import exports
from subtally.sources.tables import read_table
from subtally.vocabulary import EXCLUSION_DOMAIN
from subtally.workspace import materialize

# Payment columns used by at least one report.
REPORTED_FIELDS = (
    "payment_id",
    "amount",
    "status",
    "paid_at",
    "pack_id",
    "pack_name",
    "email",
    "device_id",
    "app",
    "payment_type",
    "is_promo",
)


def _parse_export_lines(
    lines: DataFrame, layouts: Sequence[exports.Layout], strict: bool, **leniencies
) -> exports.ParsedLines:
    lines, layouts = exports.apply_lenient_parsing(lines, layouts, **leniencies)
    layouts = [*layouts, exports.INSTALL_LOG]
    return exports.ParsedLines.of(
        exports.with_header_metadata(lines, layouts, strict), layouts
    )


@dataclass(frozen=True)
class PaymentInputs:
    """Report inputs: payments, plus optional installs and exclusion notes.

    Reports can also share precomputed data: ``labelled`` maps policies to already labelled payments, and
    ``first_installs`` holds the :mod:`subtally.jobs.first_installs` table built from the same installs.
    """

    payments: DataFrame
    installs: DataFrame | None = None
    exclusion_notes: DataFrame | None = None
    exclusion_domain: str = EXCLUSION_DOMAIN
    labelled: Mapping[Policy, DataFrame] = field(default_factory=dict)
    first_installs: DataFrame | None = None

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, *extra_tables: str
    ) -> PaymentInputs:
        """Read ``payments`` and any ``extra_tables`` (``installs``, ``exclusion_notes``) from a folder of tables."""
        return cls(
            **{
                name: read_table(spark, data_dir, name)
                for name in ("payments", *extra_tables)
            }
        )

    @classmethod
    def from_export_lines(
        cls,
        lines: DataFrame,
        output: str,
        layouts: Sequence[exports.Layout] = exports.PAYMENT_LAYOUTS,
        latest_only: bool = True,
        strict: bool = False,
        **leniencies: bool,
    ) -> PaymentInputs:
        """Parse install logs and payment exports matching ``layouts``, writing invalid lines to ``<output>/rejected``.

        With ``latest_only``, payments are deduplicated across exports, keeping the most recently exported record. With
        ``strict``, a file that matches no layout or has an invalid header raises an error. ``leniencies`` are passed to
        :func:`subtally.sources.exports.apply_lenient_parsing` and apply to the payment exports.
        """
        return cls._from_parsed(
            _parse_export_lines(lines, layouts, strict, **leniencies).stored(),
            output,
            latest_only,
        )

    @classmethod
    def from_export_folders(
        cls,
        spark: SparkSession,
        payments_dir: str,
        installs_dir: str | None,
        output: str,
        layouts: Sequence[exports.Layout] = exports.PAYMENT_LAYOUTS,
        latest_only: bool = True,
        strict: bool = False,
        scan: Scan = INCREMENTAL_SCAN,
        **leniencies: bool,
    ) -> PaymentInputs:
        """Like :meth:`from_export_lines`, for the files currently in the two folders, which may be the same.

        Files parsed by an earlier run with the same ``output`` are cached, and reread only if they have changed.
        """
        settings = {
            "layouts": [(layout.kind, layout.positional) for layout in layouts],
            "strict": strict,
            **leniencies,
        }

        def read_parsed_rows(folder: str, kinds: set[str]) -> DataFrame:
            def parse(lines: DataFrame) -> DataFrame:
                return _parse_export_lines(
                    lines.filter(lines["kind"].isin(*kinds)),
                    layouts,
                    strict,
                    **leniencies,
                ).rows

            return FileCache(
                spark, folder, output, rows=sorted(kinds), **settings
            ).read(parse, scan)

        all_kinds = {*exports.LAYOUTS, exports.UNKNOWN}
        install_kinds = {exports.INSTALL_LOG.kind}
        if installs_dir in (None, payments_dir):
            rows = read_parsed_rows(payments_dir, all_kinds)
        else:
            rows = read_parsed_rows(
                payments_dir, all_kinds - install_kinds
            ).unionByName(
                read_parsed_rows(installs_dir, install_kinds | {exports.UNKNOWN})
            )
        return cls._from_parsed(exports.ParsedLines(rows), output, latest_only)

    @classmethod
    def _from_parsed(
        cls, parsed: exports.ParsedLines, output: str, latest_only: bool
    ) -> PaymentInputs:
        records = parsed.payments().select(*REPORTED_FIELDS, *exports.ARRIVAL_ORDER)
        payments, _ = run_in_parallel(
            parsed.rows.sparkSession,
            lambda: (
                materialize(get_latest_payments(records).select(*REPORTED_FIELDS))
                if latest_only
                else records
            ),
            lambda: publish_table(parsed.rejected(), f"{output}/rejected"),
        )
        return cls(payments.select(*REPORTED_FIELDS), parsed.installs())

    @cached_property
    def _hot_keys(self) -> list[HotKeys]:
        """The hot subscription keys and hot device keys, detected from a single sample on first access."""
        return find_hot_keys_per_grouping(self.payments, SUBSCRIPTION_KEYS, DEVICE_KEYS)

    @cached_property
    def attribution(self) -> Attribution:
        """The install attribution, built once and shared by all reports."""
        if self.installs is None:
            raise ValueError("This report needs the installs.")
        return Attribution(
            self.installs, self.payments, self._hot_keys[1], self.first_installs
        )

    def excluded_pairs(self) -> DataFrame:
        """Return the e-mail and device pairs listed in the exclusion notes."""
        if self.exclusion_notes is None:
            raise ValueError("This report needs the exclusion notes.")
        return excluded_pairs(self.exclusion_notes, self.exclusion_domain)

    def deals(self, policy: Policy, *deal_types: str) -> DataFrame:
        """Return the payments labelled with one of ``deal_types`` under ``policy``."""
        labelled = self.labelled.get(policy)
        if labelled is None:
            labelled = label_payments(self.payments, policy, hot=self._hot_keys[0])
        return deals(labelled, *deal_types).select(
            "payment_id",
            "email",
            "pack_id",
            "paid_at",
            "pack_name",
            "device_id",
            "amount",
            "deal_type",
        )
