"""SparkSession defaults and helpers. The library also works with any other session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every Column costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated classes across micro-batches and streams to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Cap listing parallelism to avoid launching a task for each small streaming output folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
