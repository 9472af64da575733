"""Bucketed lookup tables that avoid a shuffle on the lookup side of a join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from subtally.operators.skew import get_shuffle_parallelism
from subtally.sinks.versions import VersionStore
from subtally.workspace import Folder, literal_path

_BUCKET_PREFIX = "buckets-"
# Unless this table option is disabled, Spark treats characters such as brackets in the location as glob patterns.
_GLOB_PATHS_OPTION = "__globPaths__"


class BucketedTable:
    """A table at ``path``, hash-bucketed and sorted by ``key``, with one file per bucket.

    Spark reads bucketing metadata only from its catalog. The data is stored as an external table with the bucket
    count encoded in the directory name, so any session can register it again.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.key = spark, key
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.current())

    def replace(self, rows: DataFrame, num_buckets: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data.

        ``num_buckets`` defaults to the shuffle parallelism. With fewer buckets, Spark may choose to shuffle the table.
        """
        num_buckets = num_buckets or get_shuffle_parallelism(self.spark)
        table_name = _generate_table_name()
        writer = (
            rows.repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self.versions.publishing() as version_dir:
            location = Folder(
                self.spark, f"{version_dir}/{_BUCKET_PREFIX}{num_buckets}"
            ).address()
            writer.option(_GLOB_PATHS_OPTION, False).saveAsTable(
                table_name, "parquet", path=location
            )
            self._forget(table_name)
            # Empty buckets produce no files, so store the schema separately in case the table is empty.
            rows.limit(0).write.parquet(f"{version_dir}/columns")
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest version. The DataFrame retains its bucketing metadata, so the catalog entry is dropped."""
        table_name = _generate_table_name()
        df = self.register(table_name)
        self._forget(table_name)
        return df

    def register(self, table_name: str) -> DataFrame:
        """Register the latest version in the catalog under a new ``table_name`` for SQL access, and return it."""
        version_dir = self.versions.latest()
        [data_dir] = Folder(self.spark, version_dir).glob(f"{_BUCKET_PREFIX}*")
        schema_ddl = self.spark.read.parquet(
            literal_path(f"{version_dir}/columns")
        ).schema.toDDL()
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {data_dir.rpartition(_BUCKET_PREFIX)[2]} BUCKETS"
        location = data_dir.replace("\\", "\\\\").replace("'", "\\'")
        using_clause = f"USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' = 'false')"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) {using_clause} {bucket_clause} LOCATION '{location}'"
        )
        return self.spark.table(table_name)

    def _forget(self, table_name: str) -> None:
        """Drop the catalog entry. The table is external, so its files are preserved."""
        self.spark.sql(f"DROP TABLE {table_name}")


def _generate_table_name() -> str:
    return f"subtally_{uuid.uuid4().hex}"
