"""Readers for a recorded dataset: a folder with one Parquet table per record type."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.placement import repartition_if_needed


class StoredTicks(NamedTuple):
    """Ticks from a warehouse or database, passed to an analysis instead of a dataset folder.

    `folder` is required only by analyses that also read the listed products.
    """

    ticks: DataFrame
    folder: str | None = None


TickSource = str | StoredTicks


def read_ticks(spark: SparkSession, source: TickSource) -> DataFrame:
    """Read the stored ticks, one row per (product_id, trade_id)."""
    if isinstance(source, StoredTicks):
        return source.ticks
    return _read_parquet(spark, source, "ticks", schemas.TICKS_SCHEMA)


def read_staged_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed batches flushed by an ingester that have not yet been validated or loaded."""
    return _read_parquet(spark, folder, "staged_ticks", schemas.STAGED_TICKS_SCHEMA)


def scan_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw text frames as they were received."""
    return _read_parquet(spark, folder, "feed_frames", schemas.FRAMES_SCHEMA)


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read frames and repartition if needed to use all cores, since decoding is expensive."""
    return repartition_if_needed(scan_frames(spark, folder))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the subscription request for each connection."""
    return spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(requests_location(folder))


def requests_location(folder: str) -> str:
    """Return the requests table path, so a stream can reload it as new connections open."""
    return f"{folder}/feed_requests.parquet"


def read_listed_products(spark: SparkSession, source: TickSource) -> DataFrame:
    """Read the exchange's trading pairs with their base and quote currencies."""
    folder = source.folder if isinstance(source, StoredTicks) else source
    if folder is None:
        raise ValueError(
            "this analysis also needs a folder with listed_products.parquet"
        )
    return _read_parquet(
        spark, folder, "listed_products", schemas.LISTED_PRODUCTS_SCHEMA
    )


def _read_parquet(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")
