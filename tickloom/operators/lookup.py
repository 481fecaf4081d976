"""Joins between a large DataFrame and a lookup table, such as ticks to one row per product.

A lookup is broadcast only when it is known to be small. Larger ones fall back to a shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROWS_SETTING = "spark.tickloom.broadcast.maxRows"
DEFAULT_MAX_ROWS = 100_000
MAX_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup (inner, left, semi or anti), tolerating key skew in `df`.

    Spark can't tell that an aggregate of a large table is small until it has started shuffling
    the other side, so the lookup's size is checked first. If it is too large to broadcast, this
    falls back to `join_large_lookup`.
    """
    if (small_df := _collect_if_small(lookup)) is not None:
        return df.join(F.broadcast(small_df), list(join_keys), how)
    return join_large_lookup(df, lookup, join_keys, how)


def join_large_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup that grows with the data, computing and shuffling the lookup once.

    Adaptive query execution splits skewed partitions only if no adjacent operator shares the
    join's partitioning. Adding a hash column to the join keys ensures that none does.
    """
    left, right = (
        side.withColumn("_hash", F.xxhash64(*join_keys)) for side in (df, lookup)
    )
    return left.join(right, [*join_keys, "_hash"], how).drop("_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise and broadcast `df` if it is small; otherwise leave it for a shuffle join."""
    small_df = _collect_if_small(df)
    return df if small_df is None else F.broadcast(small_df)


def materialise_if_small(df: DataFrame) -> DataFrame:
    """Materialise `df` if it is small, so that a plan that reuses it computes it only once."""
    small_df = _collect_if_small(df)
    return df if small_df is None else small_df


def broadcast_if_bounded(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast a narrow `df` of at most `row_bound` rows if that bound is within the limit."""
    return F.broadcast(df) if fits_broadcast(df.sparkSession, row_bound) else df


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast limit."""
    return row_count <= _max_broadcast_rows(spark)


def _collect_if_small(df: DataFrame) -> DataFrame | None:
    max_rows = _max_broadcast_rows(df.sparkSession)
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BYTES:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def _max_broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
