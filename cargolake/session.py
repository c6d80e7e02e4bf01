"""Spark session setup for the CLI, and helpers for running concurrent jobs in one session."""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Static config that must be set before Spark starts. Building one layer generates several times
# more classes than the default codegen cache size of 100.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that avoid sorts: shuffled hash joins when AQE finds small partitions, and one concurrent
# writer per year partition when writing a fact table.
_DEFAULT_CONFIG = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on its config, so any session can be used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = builder.getOrCreate()
    for key, default in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def with_defaults(spark: SparkSession) -> SparkSession:
    """Return ``spark``, or a clone with any unset :func:`build_session` defaults applied.

    The original session is not modified, since the caller may be running other jobs in it.
    """
    missing_keys = [key for key in _DEFAULT_CONFIG if spark.conf.get(key, None) is None]
    if not missing_keys:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key in missing_keys:
        cloned_session.conf.set(key, _DEFAULT_CONFIG[key])
    return cloned_session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently and return the results in input order.

    Tables in a layer vary widely in size. Submitting them together lets small tables use the cores
    that large ones leave idle. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


class ResultCache:
    """Thread-safe cache that computes each result once, blocking other callers for the same key.

    The oldest entry is evicted when the cache exceeds ``capacity``.
    """

    def __init__(self, capacity: float = math.inf):
        self._capacity = capacity
        self._guard = Lock()
        self._slots: dict[Hashable, tuple[Lock, list[Any]]] = {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        """Return the cached result for ``key``, calling ``compute`` on a cache miss."""
        with self._guard:
            key_lock, result = self._slots.setdefault(key, (Lock(), []))
            if len(self._slots) > self._capacity:
                del self._slots[next(iter(self._slots))]
        with key_lock:
            if not result:
                result.append(compute())
        return result[0]
