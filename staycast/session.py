"""Helpers for creating a SparkSession and running concurrent jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 5


def build_session(
    app_name: str = "staycast",
    local_cores: int | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on spark-submit's master if unset."""
    default_conf = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of each expression triples the time to build a wide plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores:
        default_conf["spark.master"] = f"local[{local_cores}]"
        default_conf["spark.sql.shuffle.partitions"] = str(local_cores)
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**default_conf, **(conf or {})})
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before all executors are allocated."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a job to a thread pool, and wait for all jobs on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda job: pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to use idle cores, and return their results in order."""
    with background(spark) as submit:
        return [future.result() for future in list(map(submit, jobs))]
