"""Helpers for Spark session setup, caching and concurrent job execution."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_BYTES = 8_000


def create_local_session(
    cores: int | str = "*", memory: str = "4g", shuffle_partitions: int = 8
) -> SparkSession:
    """Create a local Spark session. On a cluster, use the ``spark-submit`` session instead."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("candlemill")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 2000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent actions concurrently to keep the cluster busy; return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost partitions are recomputed as usual."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config value. Streams started in the block keep a copy."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen to methods small enough to JIT-compile.

    Wide rows often produce larger methods, which run several times slower than unfused operators.
    """
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", JIT_METHOD_BYTES)
