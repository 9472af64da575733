"""Monthly and weekly report batches, each run against a single snapshot of its inputs.

Each run writes to its own folder. It first snapshots the required columns, so that its reports stay consistent even
if the source tables change. It then labels the payments and computes first installs once, and publishes each report
to a subfolder. Rerunning with the same folder resumes from the snapshot and skips completed steps. Use a new folder
for each new run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs import reports
from subtally.jobs.billing import publish_row_count
from subtally.jobs.first_installs import first_installs_table, index_installs
from subtally.jobs.parallel import run_in_parallel
from subtally.jobs.payment_inputs import REPORTED_FIELDS, PaymentInputs
from subtally.operators.merge import union_by_name
from subtally.plans.lifecycle import (
    CONVERSION,
    RENEWAL,
    Policy,
    select_history_payments,
    label_histories,
)
from subtally.sinks.tables import Table
from subtally.sinks.versions import VersionStore
from subtally.sources.jdbc import of_apps
from subtally.vocabulary import BILLING_APP_IDS
from subtally.workspace import literal_path


@dataclass(frozen=True)
class ReportStep:
    """A single report in a run.

    ``figures`` holds SQL expressions that select period, item, count and revenue from its summary, if it has one.
    """

    publish: Callable[[PaymentInputs, str], object]
    figures: tuple[str, str, str, str] | None = None


_PACK_COUNTS = ("period_start", "pack_name", "conversions", "NULL")
_TRACKER_PAYERS = ("period_start", "tracker", "payers", "revenue")
_TRACKER_PAYMENTS = ("period_start", "tracker", "payments", "revenue")
_TRACKER_DEALS = (
    "period_start",
    "deal_type || ': ' || tracker",
    "if(deal_type = 'full', payers, payments)",
    "revenue",
)
_ALL_TIME_PAYMENTS = ("NULL", "tracker", "payments", "revenue")
_LEDGER_WEEKS = ("substring_index(week_range, '/', 1)", "NULL", "week_rows", "NULL")

MONTHLY_STEPS = {
    "weekly_conversions": ReportStep(reports.weekly_conversions, _PACK_COUNTS),
    "monthly_conversions": ReportStep(reports.monthly_conversions, _PACK_COUNTS),
    "monthly_attributed_conversions": ReportStep(
        reports.monthly_attributed_conversions, _PACK_COUNTS
    ),
    "monthly_tracker_conversions": ReportStep(
        reports.monthly_tracker_conversions, _TRACKER_PAYERS
    ),
    "monthly_tracker_conversions_all_installs": ReportStep(
        reports.monthly_tracker_conversions_all_installs, _TRACKER_PAYERS
    ),
    "monthly_tracker_renewals": ReportStep(
        reports.monthly_tracker_renewals, _TRACKER_PAYMENTS
    ),
    "monthly_tracker_first_autopay": ReportStep(
        reports.monthly_tracker_first_autopay, _TRACKER_DEALS
    ),
    "tracker_revenue_all_installs": ReportStep(
        partial(reports.tracker_revenue, all_installs=True, list_matches=False),
        _ALL_TIME_PAYMENTS,
    ),
    "remaining_payments_report": ReportStep(
        reports.remaining_payments_report, _TRACKER_PAYERS
    ),
    "remaining_payments_ledger": ReportStep(reports.remaining_payments_ledger),
}
WEEKLY_STEPS = {
    "weekly_attributed_conversions": ReportStep(
        reports.weekly_attributed_conversions, _PACK_COUNTS
    ),
    "weekly_tracker_conversions": ReportStep(
        reports.weekly_tracker_conversions, _TRACKER_PAYMENTS
    ),
    "weekly_tracker_renewals": ReportStep(
        reports.weekly_tracker_renewals, _TRACKER_PAYMENTS
    ),
    "weekly_renewal_ledger": ReportStep(reports.weekly_renewal_ledger, _LEDGER_WEEKS),
    "tracker_revenue_first_install": ReportStep(
        reports.tracker_revenue, _ALL_TIME_PAYMENTS
    ),
}

_METRIC_COLUMN_TYPES = {
    "period_start": "date",
    "item": "string",
    "quantity": "bigint",
    "revenue": "decimal(28,2)",
}


def run_monthly_reports(inputs: PaymentInputs, folder: str) -> DataFrame:
    """Publish ``MONTHLY_STEPS`` and return their summary metrics in a single DataFrame."""
    if inputs.exclusion_notes is None:
        raise ValueError("The monthly run needs the exclusion notes.")
    snapshot = _snapshot_inputs(inputs, folder, exclusion_notes=inputs.exclusion_notes)
    run_inputs = PaymentInputs(**snapshot, exclusion_domain=inputs.exclusion_domain)
    return _run_steps(
        _prepare_inputs(run_inputs, [Policy.AFTER_PROMO, Policy.FIRST_AUTOPAY], folder),
        MONTHLY_STEPS,
        folder,
    )


def run_weekly_reports(
    inputs: PaymentInputs,
    billing: DataFrame,
    folder: str,
    app_ids: Sequence[int] = BILLING_APP_IDS,
) -> DataFrame:
    """Publish the billing row count and ``WEEKLY_STEPS``, and return their summary metrics."""
    snapshot = _snapshot_inputs(
        inputs, folder, billing=of_apps(billing, app_ids).select("id")
    )
    billing_snapshot = snapshot.pop("billing")
    run_inputs = _prepare_inputs(
        PaymentInputs(**snapshot), [Policy.AFTER_PROMO, Policy.PROMO_OR_PRIMARY], folder
    )
    row_count_step = ReportStep(
        lambda _, output: publish_row_count(billing_snapshot, output),
        ("NULL", "NULL", "rows", "NULL"),
    )
    steps = {"billing_row_count": row_count_step, **WEEKLY_STEPS}
    return _run_steps(run_inputs, steps, folder)


def _snapshot_inputs(
    inputs: PaymentInputs, folder: str, **extra_sources: DataFrame
) -> dict[str, DataFrame]:
    """Create or reuse the run's input snapshot. An incomplete snapshot is fully rewritten to keep it consistent."""
    if inputs.installs is None:
        raise ValueError("A report run needs the installs.")
    spark = inputs.payments.sparkSession
    sources = {
        "payments": inputs.payments.select(*REPORTED_FIELDS),
        "installs": inputs.installs,
        **extra_sources,
    }
    versions = VersionStore(spark, f"{folder}/snapshot")
    if not versions.current():
        with versions.publishing() as snapshot_path:
            run_in_parallel(
                spark,
                *(
                    partial(df.write.parquet, f"{snapshot_path}/{name}")
                    for name, df in sources.items()
                ),
            )
    snapshot_path = literal_path(versions.latest())
    return {
        name: spark.read.schema(df.schema).parquet(f"{snapshot_path}/{name}")
        for name, df in sources.items()
    }


def _prepare_inputs(
    inputs: PaymentInputs, policies: Sequence[Policy], folder: str
) -> PaymentInputs:
    """Return the inputs with the materialized labels and first installs shared by the run's reports."""
    spark = inputs.payments.sparkSession
    path = f"{folder}/first_installs"
    table = first_installs_table(spark, path)
    labelled, first_installs = run_in_parallel(
        spark,
        lambda: _label_by_policy(inputs.payments, policies, folder),
        lambda: (
            table.read() if table.exists() else index_installs(inputs.installs, path)
        ),
    )
    return replace(inputs, labelled=labelled, first_installs=first_installs)


def _label_by_policy(
    payments: DataFrame, policies: Sequence[Policy], folder: str
) -> dict[Policy, DataFrame]:
    """Label conversions and renewals for each policy in a single pass over the payment histories."""
    table = Table(payments.sparkSession, f"{folder}/labelled")
    if not table.exists():
        policy_by_column = {policy.value: policy for policy in policies}
        is_conversion_or_renewal = F.arrays_overlap(
            F.array(*policy_by_column), F.lit([CONVERSION, RENEWAL])
        )
        table.replace(
            label_histories(select_history_payments(payments), policy_by_column).filter(
                is_conversion_or_renewal
            )
        )
    labelled = table.read()
    return {
        policy: labelled.withColumnRenamed(policy.value, "deal_type")
        for policy in policies
    }


def _run_steps(
    inputs: PaymentInputs, steps: Mapping[str, ReportStep], folder: str
) -> DataFrame:
    spark = inputs.payments.sparkSession
    metric_dfs = run_in_parallel(
        spark,
        *(partial(_run_step, spark, inputs, *step, folder) for step in steps.items()),
    )
    return union_by_name(df for df in metric_dfs if df is not None)


def _run_step(
    spark: SparkSession, inputs: PaymentInputs, name: str, step: ReportStep, folder: str
) -> DataFrame | None:
    output = f"{folder}/{name}"
    # The text output is written last, so it serves as the report's completion marker.
    if not VersionStore(spark, f"{output}/{reports.TEXT}").current():
        step.publish(inputs, output)
    if step.figures is None:
        return None
    summary = Table(spark, f"{output}/{reports.SUMMARY}").read()
    return summary.select(
        F.lit(name).alias("report"),
        *(
            F.expr(expr).cast(dtype).alias(alias)
            for expr, (alias, dtype) in zip(step.figures, _METRIC_COLUMN_TYPES.items())
        ),
    )
