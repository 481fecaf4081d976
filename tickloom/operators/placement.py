"""Helpers for controlling partitioning, expression evaluation, caching and job concurrency."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    The shuffle is skipped if the partition count exceeds half the core count, as it does for
    any large scan.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() * 2 > num_cores:
        return rows
    return rows.repartition(num_cores)


def with_column_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into every filter that references it, but it doesn't
    push filters through a generator, so the value is exploded from a one-element array.
    """
    return rows.select("*", F.explode(F.array(column)).alias(name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def run_in_background(spark: SparkSession, work: Callable[[], None]) -> Iterator[None]:
    """Run `work` in a background thread. On exit, wait for it and re-raise any exception."""
    errors = []

    def run() -> None:
        try:
            work()
        except Exception as exc:
            errors.append(exc)

    thread = InheritableThread(run, session=spark)
    thread.start()
    try:
        yield
    finally:
        thread.join()
    if errors:
        raise errors[0]
