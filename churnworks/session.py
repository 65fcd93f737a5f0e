"""SparkSession configuration and a helper for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance and load balancing on a large cluster, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Speed up plan construction and reuse generated code across batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings; master and sizing come from the cluster."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("churnworks").config(map=merged).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], max_workers: int = 8
) -> list[R]:
    """Run `job` on each item in a thread pool, so that independent jobs share the cluster.

    Results preserve the order of `items`. All calls finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
