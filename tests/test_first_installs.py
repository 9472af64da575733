"""Tests that the bucketed first-installs table produces the same attribution without being shuffled."""

import pytest
from pyspark.sql import functions as F

from subtally.jobs.first_installs import first_installs_table, index_installs
from subtally.plans.attribution import Attribution, first_installs
from subtally.sources.tables import read_tables
from tests.compare import assert_rows
from tests.rows import SAMPLE_INSTALLS, get_physical_plan, table


@pytest.fixture
def too_large_to_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_bucketed_join_shuffles_only_payments(
    spark, awkward_dir, either_path, too_large_to_broadcast, tmp_path, how
):
    payments, installs = read_tables(spark, awkward_dir, "payments", "installs")
    bucketed_installs = index_installs(installs, str(tmp_path))
    attributed = Attribution(
        installs, payments, first_installs=bucketed_installs
    ).first_install(payments, how)
    plan = get_physical_plan(attributed)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Bucketed: true" in plan
        and "Aggregate" not in plan
    )
    expected = Attribution(installs, payments).first_install(payments, how)
    assert attributed.columns == expected.columns
    assert_rows(attributed, expected)


def test_skewed_device_is_spread_across_partitions(
    spark, every_big_key_hot, too_large_to_broadcast, tmp_path
):
    payments = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'aa01', string(id)) AS device_id"
    )
    installs = table(spark, "installs", SAMPLE_INSTALLS)
    attribution = Attribution(
        installs, payments, first_installs=index_installs(installs, str(tmp_path))
    )
    partition_stats = (
        attribution.first_install(payments)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("install_seq"))
    )
    _, row_counts, attributed_counts = zip(*partition_stats.collect())
    assert max(row_counts) < 2 * 9000 / 8 and sum(attributed_counts) == 3000


def test_index_handles_late_and_duplicate_installs(spark, tmp_path):
    path = str(tmp_path / "it's 100% [new]")
    for batch in ([], SAMPLE_INSTALLS[3:], SAMPLE_INSTALLS[:4]):
        bucketed_installs = index_installs(
            table(spark, "installs", batch), path, add=True, buckets=3
        )
    assert_rows(
        bucketed_installs, first_installs(table(spark, "installs", SAMPLE_INSTALLS))
    )


def test_table_appears_in_catalog_only_when_registered(spark, tmp_path):
    initial_tables = spark.catalog.listTables()
    index_installs(table(spark, "installs", SAMPLE_INSTALLS), str(tmp_path))
    assert spark.catalog.listTables() == initial_tables
    first_installs_table(spark, str(tmp_path)).register("first_installs")
    device_counts = spark.sql(
        "SELECT device_id, count(*) FROM first_installs GROUP BY device_id"
    )
    assert (
        "Exchange" not in get_physical_plan(device_counts)
        and device_counts.count() == 3
    )
    spark.sql("DROP TABLE first_installs")
