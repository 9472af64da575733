"""Physical plan tests for the core transformations: column pruning, filter pushdown and shuffle counts."""

import re
from datetime import date

import pytest
from subtally.plans import attribution, cohorts, lifecycle, store
from subtally.sources.exports import (
    LAYOUTS,
    SECTIONED_PAYMENTS,
    STORE_PAGE,
    ParsedLines,
    with_header_metadata,
)
from subtally.sources.tables import read_table
from tests.rows import get_physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def read(spark, samples):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield lambda table_name: read_table(spark, str(samples / "sf0.001"), table_name)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_shuffles(df):
    return get_physical_plan(df).count("Exchange hashpartitioning")


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_pushed_filters(df):
    return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(df))


def test_all_policies_are_labelled_with_one_shuffle_and_one_sort(read):
    policies = {policy.value: policy for policy in lifecycle.Policy}
    labelled_df = lifecycle.label_histories(
        lifecycle.select_history_payments(read("payments"), keep=()), policies
    )
    assert (
        count_shuffles(labelled_df),
        get_physical_plan(labelled_df).count("Sort ["),
    ) == (1, 1)
    required_columns = {
        "payment_id",
        "status",
        "paid_at",
        "pack_id",
        "email",
        "payment_type",
        "is_promo",
    }
    assert get_scanned_columns(labelled_df) == [required_columns]


def test_subscription_deduplication_labelling_and_aggregation_share_one_shuffle(read):
    assert count_shuffles(cohorts.get_trials(read("payments"))) == 1


def test_tracker_revenue_reads_two_payment_columns(read):
    payments_df = read("payments")
    revenue_df = attribution.tracker_revenue(
        payments_df, attribution.Attribution(read("installs"), payments_df), True
    )
    assert get_scanned_columns(revenue_df) == [
        {"device_id", "amount"},
        {"profile_id", "tracker_name"},
    ]


def test_filtering_invalid_dates_does_not_parse_twice(read):
    records_df = STORE_PAGE.records(read("export_lines"), "app_id")
    assert (
        get_physical_plan(store.compute_peer_benchmark(records_df)).count("января") == 1
    )


def test_export_lines_are_split_once_without_shuffle(read):
    records_df = SECTIONED_PAYMENTS.records(read("export_lines"))
    assert (
        get_physical_plan(records_df).count("split("),
        count_shuffles(records_df),
    ) == (1, 0)
    assert "EqualTo(kind,payments_sectioned)" in get_pushed_filters(records_df)[0]


@pytest.mark.parametrize("kind", LAYOUTS)
def test_line_parser_codegen_stays_within_jit_limit(read, capsys, kind):
    layouts = [LAYOUTS[kind]]
    parsed_df = ParsedLines.of(
        with_header_metadata(read("export_lines"), layouts), layouts
    ).rows
    parsed_df.collect()
    parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES
