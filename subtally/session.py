"""SparkSession factory with the library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and report jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # The JVM does not JIT-compile larger methods, so stages above this limit run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "subtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; the master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
