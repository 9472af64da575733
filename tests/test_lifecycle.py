"""Tests for payment lifecycle labelling."""

import itertools
import random

import pytest

from subtally.jobs.labels import label_table, merge_payments
from subtally.plans.lifecycle import Policy, label_payments
from tests.compare import assert_rows
from tests.rows import SAMPLE_PAYMENTS, make_payment, table

EXPECTED_LABELS = {
    Policy.AFTER_PROMO: "promo full repeat repeat promo full other other other promo other full repeat",
    Policy.FIRST_AUTOPAY: "promo full repeat repeat promo full other full repeat promo other full repeat",
    Policy.PROMO_OR_PRIMARY: "promo full repeat repeat promo full full repeat repeat promo other full repeat",
}


def compute_labels_reference(kinds, policy):
    def is_conversion_candidate(index):
        if "promo" in kinds[:index] or policy is Policy.FIRST_AUTOPAY:
            return kinds[index] == "autopay"
        return policy is Policy.PROMO_OR_PRIMARY and kinds[index] == "primary"

    conversion_index = next(
        filter(is_conversion_candidate, range(len(kinds))), len(kinds)
    )
    labels_before = {"promo": "promo"}
    labels_after = {"promo": "promo", "autopay": "repeat"}
    return [
        (
            "full"
            if i == conversion_index
            else (labels_before if i < conversion_index else labels_after).get(
                kind, "other"
            )
        )
        for i, kind in enumerate(kinds)
    ]


@pytest.mark.parametrize("policy", Policy)
def test_each_policy_produces_documented_labels(spark, either_path, policy):
    labelled = label_payments(
        table(spark, "payments", SAMPLE_PAYMENTS), policy
    ).orderBy("payment_id")
    assert (
        " ".join(row.deal_type for row in labelled.collect()) == EXPECTED_LABELS[policy]
    )


@pytest.mark.parametrize("policy", Policy)
def test_labels_match_reference_for_all_histories_up_to_six_payments(spark, policy):
    histories = [
        kinds
        for n in range(1, 7)
        for kinds in itertools.product(["promo", "autopay", "primary"], repeat=n)
    ]
    rows = [
        make_payment(f"{payer}-{day}", f"2025-01-0{day}", kind, email=str(payer))
        for payer, kinds in enumerate(histories)
        for day, kind in enumerate(kinds, 1)
    ]
    random.Random(0).shuffle(rows)
    expected = [
        (str(payer), position, label)
        for payer, kinds in enumerate(histories)
        for position, label in enumerate(compute_labels_reference(kinds, policy), 1)
    ]
    labelled = label_payments(table(spark, "payments", rows), policy, numbered=True)
    assert_rows(labelled.select("email", "position", "deal_type"), expected)


@pytest.mark.parametrize("numbered", [False, True])
def test_duplicate_payments_produce_one_conversion(spark, either_path, numbered):
    payments = table(
        spark,
        "payments",
        [make_payment("1", "2025-01-01", "promo")] * 2
        + [make_payment("2", "2025-01-08")] * 30,
    )
    counts = label_payments(payments, numbered=numbered).groupBy("deal_type").count()
    assert_rows(counts, [("promo", 2), ("full", 1), ("repeat", 29)])
    assert_rows(
        label_payments(payments, distinct=True, numbered=numbered).select("deal_type"),
        [("promo",), ("full",)],
    )


def test_breaks_ties_by_payment_id_and_sorts_null_timestamps_last(spark, either_path):
    rows = [
        make_payment("0", None),
        make_payment("a", "2025-01-01"),
        make_payment("b", "2025-01-01", "promo"),
        make_payment("1", None),
    ]
    labelled = label_payments(table(spark, "payments", rows)).select(
        "payment_id", "deal_type"
    )
    assert_rows(
        labelled, [("a", "other"), ("b", "promo"), ("0", "full"), ("1", "repeat")]
    )


def test_late_arriving_promo_relabels_subsequent_payments_idempotently(
    spark, either_path, tmp_path
):
    existing_rows = [
        make_payment("2", "2025-02-01"),
        make_payment("3", "2025-03-01"),
        make_payment("9", "2025-03-01", email="b"),
    ]
    late_batch = table(
        spark,
        "payments",
        [make_payment("1", "2025-01-01", "promo")] * 2 + existing_rows[:1],
    )
    labels = label_table(spark, str(tmp_path))
    merge_payments(labels, table(spark, "payments", existing_rows))

    changes = merge_payments(labels, late_batch).select(
        "payment_id", "old_type", "deal_type"
    )
    assert_rows(
        changes,
        [("1", None, "promo"), ("2", "other", "full"), ("3", "other", "repeat")],
    )
    assert merge_payments(labels, late_batch).isEmpty()
    stored = labels.read().select("payment_id", "deal_type")
    assert_rows(
        stored, [("1", "promo"), ("2", "full"), ("3", "repeat"), ("9", "other")]
    )
