"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A full run generates several hundred classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile longer methods, which the wide table's stages would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}

# In local mode, large memory pages and listing files through a Spark job only add latency.
LOCAL_MODE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "4m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
}

# Once a task has this many files open, it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfscore").config(
        map=RECOMMENDED_SPARK_CONF
    )
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_MODE_CONF)
    return builder.config(map=dict(overrides or {})).getOrCreate()


def tuned_session(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune a session for wide tables with many partitions, keeping explicit settings.

    By default, Spark generates methods for wide rows that are too long to JIT-compile, and starts
    a task for every directory it lists. Neither setting affects query results.
    """
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    num_cores = spark.sparkContext.defaultParallelism
    conf_defaults = {
        method_limit_key: RECOMMENDED_SPARK_CONF[method_limit_key],
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }
    return _temporary_conf_defaults(spark, conf_defaults)


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let a task write to multiple partitions without sorting by partition columns."""
    return _temporary_conf_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, wanted: Mapping[str, str]
) -> Iterator[None]:
    missing_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in order.

    Each job inherits the caller's job group and scheduler pool. If one fails, the others finish
    before the error is raised, so a restart can skip their completed work.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def memoize(func: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls `func` once, so concurrent jobs share its result."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper
