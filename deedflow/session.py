"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
_OVERRIDE_LOCK = RLock()

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all build-side partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the input files, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every Column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("deedflow").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Keep the block short, as it holds a shared lock."""
    with _OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, waiting for all before raising the first error, if any."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
