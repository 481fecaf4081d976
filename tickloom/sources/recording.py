"""A producer that replays recorded frames in place of the live feed."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources.arrow_files import FilesystemResolver, resolve_filesystem
from tickloom.sources.producer import FrameProducer
from tickloom.sources.scratch import save

_FRAMES_PER_SEGMENT = 100_000


@dataclass(frozen=True)
class Recording(FrameProducer):
    """Replays each shard from a sequence of Parquet segments listed in the table at `index`."""

    index: str
    sizes: Mapping[str, int]
    locator: FilesystemResolver

    def available(self) -> Mapping[str, int]:
        return self.sizes

    def read(self, shard: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        overlap_filters = [
            ("shard", "=", shard),
            ("begins", "<", stop),
            ("ends", ">", start),
        ]
        for segment in (
            self._table(self.index, filters=overlap_filters)
            .sort_by("begins")
            .to_pylist()
        ):
            slice_start = max(start - segment["begins"], 0)
            slice_stop = stop - segment["begins"]
            frames = self._table(segment["location"], columns=FRAMES_SCHEMA.names)
            yield from frames[slice_start:slice_stop].to_batches(10_000)

    def _table(self, location: str, **options: list) -> pa.Table:
        filesystem, path = self.locator(location)
        return pq.read_table(path, filesystem=filesystem, **options)


def write_recording(
    frames: DataFrame,
    folder: str,
    shards: int,
    locator: FilesystemResolver = resolve_filesystem,
) -> Recording:
    """Write frames to a new recording, sharded by connection_id and ordered by frame_id.

    The write is range-partitioned on (shard, frame_id), so a shard skewed by a high-volume
    connection is still written by many tasks.
    """
    (
        frames.withColumn("shard", F.pmod(F.xxhash64("connection_id"), F.lit(shards)))
        .orderBy("shard", "frame_id")
        .write.option("maxRecordsPerFile", _FRAMES_PER_SEGMENT)
        .partitionBy("shard")
        .parquet(f"{folder}/frames")
    )
    segments = (
        frames.sparkSession.read.schema("frame_id bigint, shard string")
        .parquet(f"{folder}/frames")
        .groupBy("shard", F.col("_metadata.file_path").alias("location"))
        .agg(F.count("*").alias("size"), F.min("frame_id").alias("first_id"))
        .withColumn(
            "ends", F.sum("size").over(Window.partitionBy("shard").orderBy("first_id"))
        )
        .selectExpr("shard", "location", "ends - size AS begins", "ends")
    )
    shard_sizes = save(segments, f"{folder}/index").groupBy("shard").agg(F.max("ends"))
    return Recording(f"{folder}/index", dict(shard_sizes.collect()), locator)
