"""Spark session setup and the configuration that the jobs depend on."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no min/max statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Streams accept arbitrarily late data, so their state must be stored off-heap.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default codegen cache of 100 classes is too small for the number of stages in a job.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that are already set."""
    settings = dict(RECOMMENDED_SETTINGS)
    if spark.conf.get(_STATE_STORE_SETTING, None) is None:
        settings |= ROCKSDB_SETTINGS
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a UTC session. The master comes from `settings` or from spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    return apply_recommended_settings(
        builder.config(map=_STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently so that small jobs can use idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
