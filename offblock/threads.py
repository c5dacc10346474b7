"""Submit independent Spark jobs concurrently so that short jobs can use otherwise idle executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item, Result = TypeVar("Item"), TypeVar("Result")

_MAX_THREADS = 8

# Jobs that cache data on the executors run concurrently only if their combined memory use is within this limit.
_MAX_CONCURRENT_BYTES = 2 << 30


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the functions concurrently under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in order."""
    return run_concurrently(spark, *[partial(func, item) for item in items])


def map_with_memory_limit(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    total_bytes: int,
) -> list[Result]:
    """Like :func:`map_concurrently`, but run sequentially if ``total_bytes`` exceeds the memory limit."""
    if total_bytes <= _MAX_CONCURRENT_BYTES:
        return map_concurrently(spark, func, items)
    results = []
    for item in items:
        results.append(func(item))
        # Spark cleans up a finished job's shuffle files only after garbage collection on the driver.
        spark._jvm.System.gc()
    return results
