"""Spark session setup and concurrent execution of independent actions."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings take effect only at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Most jobs begin with the same cleaning steps, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression can take longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect query planning only, not results.
_PLANNING_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all build-side partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Grouping keys are nearly unique, so the small first-level hash map would only add overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Invoice lines compress well, so even a file of a few megabytes should be split across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A task writes up to this many month partitions concurrently before falling back to a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("tillroll")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_planning_defaults(spark)
    return spark


def apply_planning_defaults(spark: SparkSession) -> None:
    """Apply the default query planning settings without overriding explicitly set values."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so use at least Spark's default of 200 shuffle partitions.
    num_partitions = cores if is_local_mode(spark) else max(200, 4 * cores)
    set_conf_defaults(
        spark,
        {**_PLANNING_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    )


def set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share one JVM and its local files."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run Spark actions concurrently so that straggler tasks do not leave executors idle.

    All actions run to completion. If any fail, the first exception in input order is raised.
    """
    with ThreadPoolExecutor() as pool:
        # Each wrapper gets its own copy of Spark's local properties, which running queries mutate.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
