"""Spark session setup for the CLI and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from morrowatt.sources.files import FilePath

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# 4 MiB of feed files holds one to two million readings, which a task can aggregate without spilling.
FILE_BYTES_PER_PARTITION = 4 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Feeds are read concurrently, and a small feed must not overwrite the partition count just set for a larger one.
_SHUFFLE_PARTITIONS_LOCK = threading.Lock()

# Settings that only take effect when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and catch-up runs repeat the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
RUNTIME_SETTINGS = {
    # Split join partitions skewed by a hot location key, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds compress to a few bytes per row, so Spark's default minimum partition sizes would hold millions of rows.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The default maximum sizes would hold tens of millions of rows, making aggregations and sorts spill to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
# On local disk, listing years of daily partitions is faster than launching a parallel partition discovery job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}


def session_builder(app_name: str = "morrowatt") -> SparkSession.Builder:
    """Return a builder with the recommended startup settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings unless already set. They do not affect query results."""
    for name, value in (
        RUNTIME_SETTINGS | (LOCAL_SETTINGS if _is_local(spark) else {})
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_width(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive query execution coalesces small partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Scale up shuffle partitions to fit the table at ``path``, since AQE never splits large aggregation partitions."""
    target_partitions = FilePath(spark, path).size() // FILE_BYTES_PER_PARTITION
    with _SHUFFLE_PARTITIONS_LOCK:
        if target_partitions > shuffle_width(spark):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed from their lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="morrowatt-", ignore_cleanup_errors=True)
