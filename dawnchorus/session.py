"""Recommended Spark session settings for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state is never evicted, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STREAM_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    # The JVM does not JIT-compile methods above this bytecode size, which Spark exceeds for rows
    # as wide as a survey. Those stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch uses the same few hundred generated classes; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's Python call site makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the caller."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
