"""SparkSession setup for the CLI, concurrent execution and temporary config overrides."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName("brickyield")
    return builder.config(map={**_SPARK_CONFIG, **(overrides or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use idle cores, and return their results in order.

    If a step fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def at_most(spark: SparkSession, config_key: str, limit: int) -> Iterator[None]:
    """Temporarily cap a numeric Spark config value at `limit`, restoring it on exit."""
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, min(int(original_value), limit))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
