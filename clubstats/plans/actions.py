"""Helpers for running Spark actions."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, so that small tables don't wait for large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def pickle_by_value(func: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package installed.

    The function may use only its own module and installed libraries.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
