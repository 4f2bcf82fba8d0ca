"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_THREADS = 8

# Recording the Python call site of every column expression takes longer than building it.
_DEFAULT_SPARK_CONF = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def create_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session, with `conf` overriding the submitted configuration."""
    builder = SparkSession.builder.appName("viewcrest")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `jobs` in a thread pool and return their results in order.

    A failure is raised only after all jobs have finished. Each job inherits the caller's job group
    and scheduler pool, so cancelling the caller also cancels the jobs.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
