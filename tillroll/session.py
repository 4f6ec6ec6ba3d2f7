"""Spark session configuration and helpers for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# In many plans, an aggregation reuses the partitioning of an upstream join. AQE can split that join's
# skewed partitions only if it may add an extra shuffle, which it does only when the data is skewed.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have many stages in common. A shared class loader and a larger codegen cache let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_configs(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run a Spark action concurrently for a few items, such as tables, and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, [partial(action, item) for item in items]))
    )


def map_with_dependencies(
    spark: SparkSession,
    items: Collection[Item],
    action: Callable[[Item, Callable[[Item], Result]], Result],
) -> dict[Item, Result]:
    """Like ``map_concurrently``, but also pass ``action`` a callback that waits for an earlier item's result."""
    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        for item in items:
            task = partial(
                action, item, lambda dependency: futures[dependency].result()
            )
            futures[item] = pool.submit(inheritable_thread_target(spark)(task))
        return {item: future.result() for item, future in futures.items()}
