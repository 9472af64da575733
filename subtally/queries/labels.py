"""Queries that classify payments as promos, conversions or renewals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.jobs.labels import label_table, merge_payments, publish_labels
from subtally.plans.lifecycle import Policy, compare_policies
from subtally.queries.sql_parts import DISTINCT_PAYMENTS, labelled, money_or_zero
from subtally.sources.tables import read_table
from subtally.workspace import create_scratch_folder

_LABEL_COLUMNS = "email, pack_id, position, payment_id, paid_at, deal_type"


def classify_after_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every successful payment; the first autopay after a promo is the conversion."""
    return publish_labels(
        read_table(spark, data_dir, "payments"),
        create_scratch_folder(spark),
        Policy.AFTER_PROMO,
    )


CLASSIFY_AFTER_PROMO_SQL = f"SELECT {_LABEL_COLUMNS} FROM {labelled('after_promo')}"


def classify_first_autopay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every successful payment; the first autopay is the conversion, with or without a prior promo."""
    return publish_labels(
        read_table(spark, data_dir, "payments"),
        create_scratch_folder(spark),
        Policy.FIRST_AUTOPAY,
    )


CLASSIFY_FIRST_AUTOPAY_SQL = f"SELECT {_LABEL_COLUMNS} FROM {labelled('first_autopay')}"


def classify_promo_or_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every successful payment; a full-price purchase before any promo also counts as a conversion."""
    return publish_labels(
        read_table(spark, data_dir, "payments"),
        create_scratch_folder(spark),
        Policy.PROMO_OR_PRIMARY,
    )


CLASSIFY_PROMO_OR_PRIMARY_SQL = (
    f"SELECT {_LABEL_COLUMNS} FROM {labelled('promo_or_primary')}"
)


def classifier_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion policies by payment count and revenue for each combination of labels."""
    return compare_policies(read_table(spark, data_dir, "payments"))


CLASSIFIER_POLICY_COMPARISON_SQL = f"""
    SELECT a.deal_type AS after_promo, b.deal_type AS first_autopay, c.deal_type AS promo_or_primary,
           count(*) AS payments, {money_or_zero("sum(a.amount)")} AS revenue
    FROM {labelled("after_promo")} a
    JOIN {labelled("first_autopay")} b USING (email, pack_id, position)
    JOIN {labelled("promo_or_primary")} c USING (email, pack_id, position)
    GROUP BY ALL"""


def incremental_relabel(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 2)
) -> DataFrame:
    """Label payments exported up to ``cutoff``, merge later exports, and return the inserted or updated labels."""
    payments = read_table(spark, data_dir, "payments")
    table = label_table(spark, create_scratch_folder(spark))
    merge_payments(table, payments.filter(F.col("exported_on") <= cutoff), keep=())
    changes = merge_payments(
        table, payments.filter(F.col("exported_on") > cutoff), keep=()
    )
    action_expr = "if(old_type IS NULL, 'inserted', 'relabelled') AS action"
    return changes.selectExpr(
        "payment_id",
        "email",
        "pack_id",
        "old_type",
        "deal_type AS new_type",
        action_expr,
    )


_UP_TO_CUTOFF = (
    "(SELECT DISTINCT * FROM payments WHERE exported_on <= DATE '2025-06-02')"
)
INCREMENTAL_RELABEL_SQL = f"""
    SELECT payment_id, n.email, n.pack_id, o.deal_type AS old_type, n.deal_type AS new_type,
           if(o.deal_type IS NULL, 'inserted', 'relabelled') AS action
    FROM {labelled(payments=DISTINCT_PAYMENTS)} n LEFT JOIN {labelled(payments=_UP_TO_CUTOFF)} o USING (payment_id)
    WHERE o.deal_type IS DISTINCT FROM n.deal_type"""
