"""Spark session creation, configuration tuning and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when a dimension's partitions are this small, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    # Allow the row groups of a single small file to be read in parallel.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing partitions on a local disk is faster than launching a parallel discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Compilation dominates runtime on small data, so cache generated code and reuse it across plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m",
    "spark.ui.showConsoleProgress": "false",
}

# Spark sizes tasks by compressed bytes. Attendance records take about 20x their Parquet size in memory, so with the
# default settings a task that sorts or aggregates them exceeds its share of executor memory.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 * 2**20,
}

# AQE splits a skewed join partition only if it also exceeds this multiple of the median size. Rows that share a key
# compress about twice as well, so at Spark's default of 5 a single task sorts millions of records for a hot cadet key.
SKEW_FACTOR = 2.0
_SKEW_FACTOR_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"

# On-disk bytes of the largest input table per shuffle partition: about half a million attendance records.
STORED_BYTES_PER_PARTITION = 4 * 2**20

# At this size and above, even a key-only projection fills entire tasks, and keys expand more in memory than full rows.
LARGE_TABLE_BYTES = 32 * 2**20
LARGE_TABLE_TASK_BYTES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20}


def cap_task_sizes(spark: SparkSession, sizes: Mapping[str, int] = TASK_BYTES) -> None:
    """Cap the session's task sizes at ``sizes`` and its skew factor at ``SKEW_FACTOR``. Lower values are unchanged."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for setting, max_bytes in sizes.items():
        if parse_bytes(spark.conf.get(setting)) > max_bytes:
            spark.conf.set(setting, max_bytes)
    if float(spark.conf.get(_SKEW_FACTOR_SETTING)) > SKEW_FACTOR:
        spark.conf.set(_SKEW_FACTOR_SETTING, str(SKEW_FACTOR))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def tune_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Tune the session's shuffle settings to the size of a file-backed DataFrame, and return it unchanged.

    AQE coalesces small partitions, but never splits those of an aggregation or a non-skewed join. With a fixed
    partition count, per-task memory would grow with the table. The partition count is never decreased.
    """
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    if (num_partitions := size_bytes // STORED_BYTES_PER_PARTITION) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    if size_bytes >= LARGE_TABLE_BYTES:
        cap_task_sizes(spark, LARGE_TABLE_TASK_BYTES)
    return df


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master, resources and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("musterbook")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**parallelism_settings, **LOCAL_SETTINGS, **(settings or {})}
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small tables are not blocked by large ones.

    All tasks finish before the first exception is raised. Tasks inherit the caller's job group and scratch scope.
    """
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
    return [future.result() for future in futures]
