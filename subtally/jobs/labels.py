"""Maintain a table of labelled payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs.parallel import run_in_parallel
from subtally.operators.skew import salted_join
from subtally.plans.lifecycle import (
    REPORT_COLUMNS,
    SUBSCRIPTION_KEYS,
    Policy,
    select_history_payments,
    filter_label_changes,
    label_payments,
    milestones,
    history_sort_key,
    relabel,
)
from subtally.sinks.tables import Table, publish_table
from subtally.workspace import materialize


def publish_labels(
    payments: DataFrame, output: str, policy: Policy = Policy.AFTER_PROMO
) -> DataFrame:
    """Recompute the labels of all payment histories, without deduplicating, and overwrite the table at ``output``."""
    labelled = label_payments(payments, policy, keep=(), numbered=True)
    return publish_table(
        labelled.select(
            "email", "pack_id", "position", "payment_id", "paid_at", "deal_type"
        ),
        output,
    )


def label_table(spark: SparkSession, path: str) -> Table:
    """Return the table that :func:`merge_payments` maintains, with one row per payment."""
    return Table(spark, path, ["payment_id"], bucket_by=SUBSCRIPTION_KEYS)


def merge_payments(
    table: Table,
    payments: DataFrame,
    policy: Policy = Policy.AFTER_PROMO,
    keep: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Label and upsert payments. The table matches a full recompute, even with out-of-order or replayed payments.

    Only payments whose label is new or changed are written. These rows are also returned, with the previous
    label in ``old_type``.
    """
    incoming = select_history_payments(payments, keep)
    existing = table.read(near=incoming) if table.exists() else None
    return table.upsert(filter_label_changes(relabel(existing, incoming, policy)))


class IncrementalLabels:
    """Maintains ``<output>/labels`` in small batches, using each payment history's ``milestones`` as state.

    A history's stored payments are read only when a late-arriving payment sorts before its anchor. A long history,
    such as that of the placeholder e-mail, therefore costs no more per batch than a short one.
    """

    def __init__(
        self, spark: SparkSession, output: str, policy: Policy, keep: Sequence[str] = ()
    ):
        self.labels = label_table(spark, f"{output}/labels")
        self.milestones = Table(
            spark, f"{output}/milestones", SUBSCRIPTION_KEYS, bucket_by=["email"]
        )
        self._policy, self._keep = policy, keep

    def add(self, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Label and upsert payments, and return all previous milestones of their payers and the upserted milestones."""
        incoming = select_history_payments(payments, self._keep)
        previous_milestones = None
        existing = None
        if self.milestones.exists():
            earliest = materialize(
                incoming.groupBy(*SUBSCRIPTION_KEYS).agg(
                    F.min(history_sort_key()).alias("earliest")
                )
            )
            previous_milestones = materialize(
                self.milestones.read(near=earliest).join(earliest, "email", "semi")
            )
            existing = materialize(
                self._deciding_payments(
                    previous_milestones.join(earliest, list(SUBSCRIPTION_KEYS))
                )
            )
        relabelled = materialize(relabel(existing, incoming, self._policy))
        _, upserted_milestones = run_in_parallel(
            self.labels.spark,
            lambda: self.labels.upsert(filter_label_changes(relabelled)),
            lambda: self.milestones.upsert(milestones(relabelled.drop("old_type"))),
        )
        return (
            upserted_milestones.limit(0)
            if previous_milestones is None
            else previous_milestones
        ), upserted_milestones

    def _deciding_payments(self, affected_milestones: DataFrame) -> DataFrame:
        is_late = F.col("earliest") < F.col("anchor_place")
        late_keys = affected_milestones.filter(is_late).select(*SUBSCRIPTION_KEYS)
        full_histories = salted_join(
            self.labels.read(near=late_keys), late_keys, SUBSCRIPTION_KEYS, "semi"
        ).drop("old_type")
        milestone_payments = affected_milestones.filter(~is_late).selectExpr(
            "inline(array_compact(array(first_promo, anchor)))"
        )
        return full_histories.unionByName(milestone_payments)
