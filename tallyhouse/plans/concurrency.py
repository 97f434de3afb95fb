"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

import functools
import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyhouse.errors import StepsFailedError

MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run ``steps`` in a thread pool and return their results by name.

    A failing step doesn't stop the others; ``StepsFailedError`` reports all failures at the end.
    Steps inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    failures = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise StepsFailedError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock = threading.Lock()
    cached_func = functools.cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
