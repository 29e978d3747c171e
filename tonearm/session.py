"""SparkSession configuration and utilities shared by all jobs."""

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Required for correct results.
REQUIRED_SETTINGS = {
    # All day, week and year boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values set by the cluster take precedence.
TUNING_SETTINGS = {
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE split skewed join partitions at lower thresholds, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use every core even for small shuffles, which may write hundreds of output partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Apply top-N window limits before the shuffle for any practical N.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Cap the byte size of Arrow batches sent to Python, regardless of row width.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Keep streaming state on disk instead of the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset tuning defaults to an existing session."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Other options come from `settings` and the cluster defaults."""
    builder = SparkSession.builder.appName("tonearm").config(map=dict(settings or {}))
    return configure((builder.master(master) if master else builder).getOrCreate())


def task_count(spark: SparkSession) -> int:
    """Return the task count for fan-out stages, whose parallelism should not be based on input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context instead of waiting for garbage collection.

    This is not enabled session-wide because a DataFrame that is collected twice reuses its shuffle files.
    """
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            # With concurrent contexts, the last one to exit restores the original value.
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so independent Spark jobs share the cluster."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each call gets its own copy of the caller's job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
