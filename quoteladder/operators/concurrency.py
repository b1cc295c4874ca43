"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run actions concurrently, so one can use the cores left idle by another's straggler tasks.

    Actions inherit the caller's job group and scratch scope. If one fails, the others still finish.
    """
    thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, thread_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
