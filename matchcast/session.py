"""SparkSession setup, partition sizing and concurrent job submission."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12

_MIN_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 2_000_000

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Cluster size, shuffle partitions and storage are left to the deployment."""
    builder = SparkSession.builder.appName("matchcast").config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            # Capturing the Python call site of every column makes large plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for steps that are costly for their size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_iteration_partitions(
    spark: SparkSession, row_count: int, cluster_share: float = 1.0
) -> int:
    """Return a partition count for iterative workloads, which pay task overhead on every pass.

    Uses up to `cluster_share` of the cores if there are enough rows to keep them busy, and adds
    more partitions if needed for each to fit in memory.
    """
    cores = spark.sparkContext.defaultParallelism * cluster_share
    return math.ceil(
        max(
            1,
            min(row_count / _MIN_ROWS_PER_TASK, cores),
            row_count / _MAX_ROWS_PER_TASK,
        )
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions in a thread pool so short stages can saturate the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> dict[T, R]:
    """Apply `action` to each item via `run_concurrently` and return the results keyed by item."""
    actions = {item: partial(action, item) for item in items}
    return dict(zip(actions, run_concurrently(spark, *actions.values()), strict=True))
