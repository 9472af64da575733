"""Tests that salted joins and sliced histories stay correct when lost shuffle output is recomputed."""

from subtally.queries import conversions, labels, trackers
from subtally.queries.catalog import get_query_sql
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffles


def test_reports_are_correct_after_shuffle_data_loss(
    spark, awkward_dir, every_big_key_hot
):
    queries = (
        labels.classify_after_promo,
        trackers.matched_payment_installs,
        conversions.weekly_renewal_ledger,
    )
    with losing_shuffles(spark):
        for query in queries:
            assert_matches_sql(
                query(spark, awkward_dir), get_query_sql(query), awkward_dir
            )
