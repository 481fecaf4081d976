"""Fault injection helpers that simulate job failure or executor loss at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from tickloom.sources.tables import Table


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


@contextmanager
def interrupt_commit(name: str) -> Iterator[None]:
    """Fail after the named table's new files are written but before they are committed."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, *args, **kwargs) -> None:
        if table.location.endswith(f"/{name}"):
            raise InjectedFailure(name)
        original_commit(table, *args, **kwargs)

    with patch.object(Table, "commit", commit_or_fail):
        yield


@contextmanager
def lose_executors_at_each_write(spark: SparkSession) -> Iterator[None]:
    """Drop all cached blocks and shuffle outputs before each table write."""
    original_write = Table.write
    spark_env = spark._jsc.sc().env()

    def write_after_executor_loss(*args, **kwargs) -> list[str]:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_write(*args, **kwargs)

    with patch.object(Table, "write", write_after_executor_loss):
        yield
