"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently and return their results in order.

    Jobs on lookup tables are too small to saturate a cluster when run sequentially. Each step
    inherits the caller's job group, scheduler pool and scratch scope. The first error in step
    order is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
