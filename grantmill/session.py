"""SparkSession defaults and helpers for cluster parallelism."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression slows the iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    # Use a shuffled hash join to avoid sorting when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state holds a count per cited patent, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override ``SQL_DEFAULTS``.

    The library also works with any other session that has adaptive query execution (AQE) enabled.
    """
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("grantmill").config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily let tasks write up to ``partitions`` table partitions without sorting."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_limit = spark.conf.get(key)
    # A task falls back to sorting as soon as it has this many files open.
    spark.conf.set(key, max(int(original_limit), partitions + 1))
    try:
        yield
    finally:
        spark.conf.set(key, original_limit)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a step that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run ``job`` on ``items`` concurrently, so straggler tasks do not leave the cluster idle.

    Results preserve the order of ``items``. On failure, pending jobs are cancelled and running
    jobs finish before the error is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
