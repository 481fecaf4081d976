"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order.

    Spark also applies the row_number filter before the shuffle, so each input partition
    shuffles one row per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def count_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key (ascending, nulls last) with its duplicate counts.

    copy_count is the number of rows with the key; version_count is the number of distinct rows.
    """
    sort_key = F.struct(
        *(field for name in order for field in (F.isnull(name), F.col(name)))
    )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*df.columns), sort_key).alias("_first"),
            F.sum("_copies").alias("copy_count"),
            F.count("*").alias("version_count"),
        )
        .select("_first.*", "copy_count", "version_count")
    )
