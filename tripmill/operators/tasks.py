"""Helpers for running Python inside Spark tasks and submitting Spark jobs concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def runs_in_tasks(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors do not need this package installed.

    The function may use other functions from its own module, NumPy and pandas.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def run_concurrently(
    spark: SparkSession, process_item: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs for independent items concurrently to keep the cluster utilized.

    Results are returned in input order. An exception is raised only after all other items have finished.
    """
    items = list(items)
    if len(items) == 1:
        return [process_item(*items)]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_item), item)
            for item in items
        ]
    return [future.result() for future in futures]
