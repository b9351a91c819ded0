"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which makes stages with hundreds of features five times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
STARTUP_SETTINGS = {
    # Recording the Python call site of every expression dominates planning time for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These jobs reuse the same few hundred generated classes, so share the codegen cache across queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_SETTINGS` to a running session without overriding values that are already set."""
    for name, value in RUNTIME_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("parcelcast").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_runtime_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], object], at_once: int = 9
) -> list:
    """Run tasks in a thread pool so their Spark jobs execute concurrently, and return the results in order.

    On failure, pending tasks are cancelled and the first exception is raised once running tasks have finished.
    """
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda task: task(), tasks))


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int = 9
) -> list:
    """Apply `func` to each item using `run_concurrently`."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
