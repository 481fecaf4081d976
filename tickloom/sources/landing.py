"""Readers and writers for frame and tick files in landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickloom.functions.times import from_epoch_micros
from tickloom.schemas import FRAMES_SCHEMA

DEFAULT_BATCH_BYTES = 2**30


def stream_parquet_files(
    spark: SparkSession,
    folder: str,
    schema: StructType = FRAMES_SCHEMA,
    max_files: int | None = None,
    max_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, oldest first.

    Each micro-batch is limited to `max_files` files if set, or to `max_bytes` otherwise, so a
    backlog of any size is processed incrementally.
    """
    return (
        _rate_limited_reader(spark, max_files, max_bytes).schema(schema).parquet(folder)
    )


def write_archive(frames: DataFrame, folder: str) -> None:
    """Write frames to a new text archive, one per line."""
    frames.select("value").write.text(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read a text archive as frames with only a `value` column. Supports compressed files."""
    return spark.read.text(folder)


def stream_archive(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    max_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream text files as they arrive in a folder, one frame per line.

    Text files have no connection or arrival metadata, so all lines in a file use its modification
    time for both received_at and frame_id.
    """
    lines = _rate_limited_reader(spark, max_files, max_bytes).text(folder)
    mtime_us = F.unix_micros("_metadata.file_modification_time")
    return lines.select(
        mtime_us.alias("frame_id"),
        F.lit(None).cast("long").alias("connection_id"),
        from_epoch_micros(mtime_us).alias("received_at"),
        "value",
    )


def _rate_limited_reader(
    spark: SparkSession, max_files: int | None, max_bytes: int
) -> DataStreamReader:
    rate_limit = (
        ("maxFilesPerTrigger", max_files)
        if max_files
        else ("maxBytesPerTrigger", max_bytes)
    )
    return spark.readStream.option(*rate_limit)
