"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.sql.session.timeZone": "UTC",
    # One refresh compiles more generated classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables have one or two folders per month; listing them on the driver is faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tallystar")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
