"""Recommended SparkSession configuration. The jobs also run with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of employees, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A feature build generates more classes than the default codegen cache holds, which causes recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every column costs several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "talentloom") -> SparkSession.Builder:
    """Return a session builder with the ``RECOMMENDED_SETTINGS``. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
