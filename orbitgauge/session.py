"""Spark session helpers."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs also accept any other session and never modify its configuration."""
    builder = SparkSession.builder.appName("orbitgauge").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=settings or {}).getOrCreate()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run Spark actions concurrently so that their short stages share the executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
