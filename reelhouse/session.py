"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Building the marts takes more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds its own JARs, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than many of the small jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect only performance."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and spark.conf.get(_PARTITIONS, None) is None:
        spark.conf.set(_PARTITIONS, sc.defaultParallelism)
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage."""
    return max(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on all items concurrently, so small tables do not queue behind large ones.

    Waits for every action to finish before raising the first error, if any.
    """
    items = list(items)
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(copy_context().run, inherit_job_group(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
