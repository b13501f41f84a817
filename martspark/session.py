"""Build a SparkSession tuned for the warehouse jobs.

These settings only affect performance; the jobs produce the same results under any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column makes plan construction five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache size of 100, so a stream would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Listing a few hundred date partitions on local disk is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Keep all cores busy when a small load writes many small date partition files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("martspark").config(map=SETTINGS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_MODE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
