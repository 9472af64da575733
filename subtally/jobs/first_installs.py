"""Precompute each device's first install for reuse across attribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subtally.plans.attribution import first_installs
from subtally.sinks.buckets import BucketedTable


def first_installs_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the table at ``path``. Pass its rows to ``PaymentInputs`` or ``Attribution`` as ``first_installs``."""
    return BucketedTable(spark, path, "device_id")


def index_installs(
    installs: DataFrame, path: str, add: bool = False, buckets: int | None = None
) -> DataFrame:
    """Write the first install of each device to ``path``, and return the table.

    With ``add``, ``installs`` is merged with the existing table and only needs to contain new records. Late-arriving
    and duplicate records are safe, since the row with the lowest ``install_seq`` is kept regardless of arrival order.
    """
    table = first_installs_table(installs.sparkSession, path)
    if add and table.exists():
        existing = table.read().withColumnRenamed("device_id", "profile_id")
        installs = existing.unionByName(installs.select(*existing.columns))
    return table.replace(first_installs(installs), buckets)
