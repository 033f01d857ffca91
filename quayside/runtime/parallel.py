"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Minimum and maximum thread pool size. Within these bounds, one job runs per core.
_CONCURRENT_JOBS = (8, 64)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the steps on threads that inherit the caller's job group, and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    min_workers, max_workers = _CONCURRENT_JOBS
    with ThreadPoolExecutor(
        min(max(spark.sparkContext.defaultParallelism, min_workers), max_workers)
    ) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, wrap_target(step))
            for step in steps
        ]
        return [future.result() for future in futures]
