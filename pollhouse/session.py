"""Helpers for building and configuring a SparkSession and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance and display; results are the same without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A fact row takes about four bytes in Parquet, so even a small split holds millions of rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Recording Python call sites triples the time it takes to build large expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling generated code for every stage and stream restart.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("pollhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_concurrent_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Temporarily let each task of a partitioned write keep up to `max_writers` files open.

    By default, a task first sorts all rows by partition, spilling to disk as needed. With this
    setting, it sorts only the rows that remain once it reaches the limit.
    """
    return default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily read files with the recommended input split size.

    Before a shuffle into many partitions, a task buffers its whole split. At Spark's default size,
    that is tens of millions of fact rows.
    """
    config_key = "spark.sql.files.maxPartitionBytes"
    return default_settings(spark, {config_key: RECOMMENDED_SETTINGS[config_key]})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
