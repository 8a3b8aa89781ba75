"""Utilities for Spark session setup, partition tuning and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

RECOMMENDED_CONF = {
    # Join keys can be heavily skewed toward one offering or student. Split skewed partitions even
    # if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Boosting checkpoints every few trees; the files are not needed once training finishes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The snapshot alone exceeds the default codegen cache size of 100 classes. A larger cache and
    # stage-independent class names let later steps reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target compressed input size per task. IDs, dates and counts compress to a few bytes per row but
# take over 100 bytes in a sort or hash table, so this expands to a few hundred MB of task memory.
TASK_BYTES = 16 * 1024 * 1024


def create_session_builder(app_name: str = "termwatch") -> SparkSession.Builder:
    """Create a builder with the recommended config. Set master and sizing via ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def tune_partitioning_for(stored: DataFrame) -> DataFrame:
    """Tune the session's partitioning so that a large input gets more tasks, not larger ones.

    Caps scan splits at ``TASK_BYTES`` and targets shuffle partitions of about half that size.
    Session config is the only way to control the shuffle inside an aggregation, and the changes
    are not reverted because DataFrames are evaluated lazily. Settings that already produce
    smaller tasks are kept. This is a no-op if the input fits in one task or its size is unknown.
    """
    size_bytes = estimated_bytes(stored)
    sql_conf = get_sql_conf(stored)
    if not TASK_BYTES < size_bytes < sql_conf.defaultSizeInBytes():
        return stored
    spark = stored.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    # A shuffle-read task may buffer its rows twice, e.g. in an aggregation followed by a sort.
    shuffle_bytes = TASK_BYTES // 2
    for conf_key, max_bytes in (
        ("spark.sql.files.maxPartitionBytes", TASK_BYTES),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", shuffle_bytes),
    ):
        if parse_bytes(spark.conf.get(conf_key)) > max_bytes:
            spark.conf.set(conf_key, max_bytes)
    num_partitions = math.ceil(size_bytes / shuffle_bytes)
    if num_partitions > sql_conf.numShufflePartitions():
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
        )
    return stored


def get_sql_conf(rows: DataFrame) -> JavaObject:
    """Return the JVM ``SQLConf`` of the DataFrame's session."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the DataFrame's size in bytes: its stored size, or else the optimizer's estimate."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def exceeds_task_size(*stored: DataFrame) -> bool:
    """Return whether the combined estimated size of the DataFrames exceeds ``TASK_BYTES``."""
    return sum(map(estimated_bytes, stored)) > TASK_BYTES


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Overlapping one job's final tasks with the start of the next keeps executors busy.
    Each action inherits the caller's job group and tags, so cancelling those cancels it too.
    """

    def wrap_thread_target(action: Callable[[], Result]) -> Callable[[], Result]:
        return inheritable_thread_target(spark)(action)

    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [pool.submit(wrap_thread_target(action)) for action in actions]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
