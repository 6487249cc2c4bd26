"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions in a thread pool and return their results in order.

    Each action inherits the caller's context variables, job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each action separately: threads sharing a wrapper would share Spark local properties.
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply the action to every item with :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
