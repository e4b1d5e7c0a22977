"""Spark session defaults and helpers for running jobs in a session."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single store, item or user can skew a join; splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a join on (order_id, item_id) reuse an existing partitioning by order_id.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A load runs more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites makes every column expression several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 16

NARROW_ROWS_PER_TASK = 500_000

# Sorting order rows takes about 30 times their stored or shuffled size in task memory.
SMALL_TASK_BYTES = 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning doesn't affect their results."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        _tune_for_local_mode(spark)
    return spark


def _tune_for_local_mode(spark: SparkSession) -> None:
    """Override Spark defaults that assume a cluster and remote storage."""
    cores = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "256k",
    }
    for name, value in filter_unset_settings(spark, settings).items():
        spark.conf.set(name, value)


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that aren't explicitly set in the session."""
    session_conf = spark.conf.getAll
    return {name: value for name, value in settings.items() if name not in session_conf}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_task_sizing_settings(spark: SparkSession, row_count: int = 0) -> dict[str, str]:
    """Return settings that cap task size, so that task count scales with the data. Lower session limits are kept.

    `row_count` is the maximum number of rows expected in a single shuffle.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
        "spark.sql.files.openCostInBytes": SMALL_TASK_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
    }
    sizes = {
        name: str(min(limit, _parse_byte_size(spark.conf.get(name))))
        for name, limit in limits.items()
    }
    return sizes | {
        "spark.sql.shuffle.partitions": str(
            _estimate_shuffle_partitions(spark, row_count)
        )
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // NARROW_ROWS_PER_TASK,
    )


@contextmanager
def narrow_row_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily limit task size to process about `row_count` rows that compress to a few bytes each.

    Spark sizes tasks by compressed bytes, so one task would otherwise sort tens of millions of such rows.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.files.maxRecordsPerFile": str(NARROW_ROWS_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
        "spark.sql.shuffle.partitions": str(
            _estimate_shuffle_partitions(spark, row_count)
        ),
    }
    with session_settings(spark, settings):
        yield


def run_parallel_jobs(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so small ones don't leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Apply `job` to each input concurrently and return the results in input order."""
    return run_parallel_jobs(spark, *(partial(job, value) for value in inputs))
