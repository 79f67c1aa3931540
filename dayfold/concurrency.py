"""Submit independent Spark jobs concurrently so that small feeds do not wait for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def try_map_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Future[Result]]:
    """Apply ``func`` to every item concurrently and return the futures once all have succeeded or failed."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]


def map_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to every item concurrently. An error is raised only after all calls have finished."""
    return [future.result() for future in try_map_parallel(spark, func, items)]


def run_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results."""
    return map_parallel(spark, lambda step: step(), steps)
