"""Concurrent execution of a job's independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> tuple[Result, ...]:
    """Run the steps concurrently so that one step's straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error in step order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)
