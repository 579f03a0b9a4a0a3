"""Spark session creation, configuration and concurrency helpers. The jobs accept any session."""

import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows grow many times wider after their last shuffle, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
    # A job generates more classes than the default cache of 100, and batches and passes reuse them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "dockflow", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and shuffle partitions are left to the launcher."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the initial shuffle partition count and the default parallelism."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``, the per-task file read size, in bytes."""
    size = (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)


def map_concurrently(
    spark: SparkSession, action: Callable, *iterables: Sequence
) -> list:
    """Like ``map``, but run a few independent Spark actions concurrently in a thread pool."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), *args
            )
            for args in zip(*iterables)
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
