"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_with_dependencies(
    spark: SparkSession,
    job: Callable[[Item, Callable[[Item], Result]], Result],
    items: Iterable[Item],
) -> dict[Item, Result]:
    """Run ``job`` concurrently for each item and return the results, keyed by item.

    The job's second argument is a callback that blocks until a dependency's result is available.
    Dependencies must precede their dependents in ``items``. Once all jobs have finished, the first
    failure in item order, if any, is raised.
    """
    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor() as pool:
        for item in items:
            thread_target = inheritable_thread_target(spark)(job)
            futures[item] = pool.submit(
                thread_target, item, lambda dep: futures[dep].result()
            )
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for independent items. See ``run_with_dependencies``."""
    return run_with_dependencies(spark, lambda item, _: job(item), items)
