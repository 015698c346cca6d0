"""Spark session configuration and job submission helpers."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 16


def session_builder(app_name: str = "planlabel") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Query results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    at_once: int = _MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    keys: Iterable,
    at_once: int = _MAX_CONCURRENT_ACTIONS,
) -> dict:
    """Run ``action`` on all ``keys`` concurrently and return the results by key."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_concurrently(
                spark, *(partial(action, key) for key in keys), at_once=at_once
            ),
            strict=True,
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(
    spark: SparkSession, size: int, least_per_task: int, most_per_task: int
) -> int:
    """Return the number of tasks for ``size`` units of work: one per core, subject to the per-task size limits."""
    target_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(size / least_per_task)
    )
    return max(1, target_tasks, math.ceil(size / most_per_task))
