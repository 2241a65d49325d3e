"""Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_WORKERS = 16


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in order. Wait for all to finish before raising an error.

    The actions inherit the caller's job group and tags, so cancelling the caller also cancels them.
    """
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
