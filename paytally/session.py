"""Recommended Spark session settings and execution helpers.

The library works in any session; these settings only improve performance or reliability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from types import ModuleType
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# The JVM does not JIT-compile larger methods, which halves the speed of casting a wide roster.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a year of partitions on the driver is faster than starting a Spark job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming queries keep state for every movement, which outgrows the heap-based state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for each column triples the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_CODEGEN_SETTINGS,
    # A single load compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Keyed by session and settings: the number of open `overriding` blocks and the values to restore.
_override_ref_counts: Counter[tuple] = Counter()
_original_settings: dict[tuple, dict[str, str]] = {}
_override_lock = Lock()


def build_session(
    app_name: str = "paytally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings within a block.

    Blocks with the same `settings` may overlap, including across threads; the last one to exit
    restores the original values.
    """

    def apply_settings(values: Mapping[str, str]) -> None:
        for name, value in values.items():
            spark.conf.set(name, value)

    key = spark, frozenset(settings.items())
    with _override_lock:
        if not _override_ref_counts[key]:
            _original_settings[key] = {name: spark.conf.get(name) for name in settings}
            apply_settings(settings)
        _override_ref_counts[key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _override_ref_counts[key] -= 1
            if not _override_ref_counts[key]:
                del _override_ref_counts[key]
                apply_settings(_original_settings.pop(key))


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit generated method size within a block, so the JVM can JIT-compile code for wide rows."""
    return overriding(spark, _CODEGEN_SETTINGS)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module: ModuleType) -> None:
    """Serialize a self-contained module with its tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(module)
