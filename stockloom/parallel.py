"""Submits independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Subject = TypeVar("Subject")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def parallel_map(
    spark: SparkSession, func: Callable[[Subject], Result], items: Iterable[Subject]
) -> list[Result]:
    """Map `func` concurrently, preserving order. All calls finish before the first error is raised."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Each call gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with `parallel_map` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
