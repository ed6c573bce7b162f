"""Helpers for submitting concurrent Spark jobs and shipping code to executors."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark workloads in a thread pool and return the results in the order of ``items``.

    This improves utilisation: a single model fit is a long sequence of short jobs that leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap per item to copy the caller's local properties. Threads sharing a copy would clear each other's query IDs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
