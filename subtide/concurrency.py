"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 6


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order.

    Executors left idle by one job's stragglers can start on the next job. Each action inherits the
    caller's job group and scheduler pool. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
