"""Helpers for configuring a SparkSession and running Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "loanrisk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extend or override the recommended settings."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended codegen method size limit if none is set.

    Keeps generated code eligible for JIT compilation in sessions without the recommended settings.
    """
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, previous_value or RECOMMENDED_SETTINGS[conf_key])
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
