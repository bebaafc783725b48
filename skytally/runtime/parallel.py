"""Concurrent submission of independent Spark actions, so small jobs do not leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> list[Result]:
    """Run ``action`` on all items concurrently, in the caller's job group and scratch scope.

    If an action fails, wait for the others to finish before raising its exception.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
