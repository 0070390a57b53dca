"""SparkSession factory and default configuration for Spokeflow jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no usable statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These two settings reduce the cost of rebuilding the same plans for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Hourly partitioning creates many small directories; avoid one listing task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "spokeflow", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
