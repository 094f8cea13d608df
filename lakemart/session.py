"""Spark session configuration, error formatting and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

T = TypeVar("T")

# Recommended, not required: the jobs give the same results in any session.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting the skewed guest customer partition is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Whole-stage codegen on a full sales row produces methods that are JIT-compiled late or never.
    # Wider operators are faster with per-expression codegen.
    "spark.sql.codegen.maxFields": "16",
    # Each load compiles a few hundred classes, which the next load can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites triples the time it takes to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, listing directories on the driver is faster than launching a job, and all sessions
# can share their compiled classes.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    local_settings = LOCAL_SETTINGS if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("lakemart")
    builder = builder.config(map={**SETTINGS, **local_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_error_message(error: BaseException) -> str:
    """Return the first line of an error's message, without the class name or stack trace."""
    java_exception = getattr(error, "java_exception", None)
    message = (
        str(error) if java_exception is None else java_exception.getMessage() or ""
    )
    return message.strip().partition("\n")[0]


def describe_error(error: BaseException) -> str:
    """Format an error's type and message for logging."""
    return f"{type(error).__name__}: {get_error_message(error)}"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in input order. If an action fails, the others still finish before
    the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
