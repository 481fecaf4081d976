"""Structured Streaming data source backed by an external frame producer."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources.arrow_files import FilesystemResolver, resolve_filesystem

Positions = dict[str, int]


class FrameProducer(ABC):
    """A feed split into named shards, each a log of frames replayable from any position.

    Producers are pickled and sent to executors, so they should connect lazily on first use.
    """

    @abstractmethod
    def available(self) -> Mapping[str, int]:
        """Return the number of frames produced so far per shard. Shards may appear over time."""

    @abstractmethod
    def read(self, shard: str, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        """Read a shard's frames in [start, stop) as frame_id, connection_id, received_at, value."""

    def close(self) -> None:
        """Release resources. Called after each task and when the stream stops."""


@dataclass
class ShardRange(InputPartition):
    """The range of a shard's frames read by a single task."""

    shard: str
    start: int
    stop: int


class ProducerReader(DataSourceStreamReader):
    """Plans bounded micro-batches over a producer. An offset maps each shard to a position."""

    def __init__(
        self,
        producer: FrameProducer,
        checkpoint: str,
        max_frames: int,
        frames_per_task: int,
        locator: FilesystemResolver = resolve_filesystem,
    ) -> None:
        self.producer = producer
        self.checkpoint = checkpoint
        self.locator = locator
        self.max_frames = max_frames
        self.frames_per_task = frames_per_task
        self.planned: Positions | None = None

    def initialOffset(self) -> Positions:
        return {}

    def latestOffset(self) -> Positions:
        """Return the next batch's end offset, at most `max_frames` past the previous one."""
        if self.planned is None:
            self.planned = _load_positions(*self.locator(self.checkpoint))
        return _advance_positions(
            self.planned, self.producer.available(), self.max_frames
        )

    def partitions(self, start: Positions, end: Positions) -> list[ShardRange]:
        if any(end.get(shard, 0) < position for shard, position in start.items()):
            raise ValueError(
                f"the positions noted in {self.checkpoint} lie behind the stream's"
            )
        # Spark doesn't give a Python source the current offset on restart, so persist it here.
        _save_positions(*self.locator(self.checkpoint), end)
        self.planned = end
        return [
            ShardRange(
                shard, range_start, min(range_start + self.frames_per_task, stop)
            )
            for shard, stop in end.items()
            for range_start in range(start.get(shard, 0), stop, self.frames_per_task)
        ]

    def read(self, partition: ShardRange) -> Iterator[pa.RecordBatch]:
        try:
            yield from self.producer.read(
                partition.shard, partition.start, partition.stop
            )
        finally:
            self.producer.close()

    def stop(self) -> None:
        self.producer.close()


def stream_producer(
    spark: SparkSession,
    producer: FrameProducer,
    checkpoint: str,
    max_frames: int = 1_000_000,
    frames_per_task: int = 250_000,
    locator: FilesystemResolver = resolve_filesystem,
) -> DataFrame:
    """Return a stream of the producer's frames, with at most `max_frames` per micro-batch.

    `checkpoint` is the checkpoint location of the single query that reads the stream. The source
    saves its positions there and, if they are lost, fails rather than emit duplicate frames. Pass
    a `locator` for storage that `resolve_filesystem` doesn't support. High-volume shards are
    split across multiple tasks.
    """
    source_name = f"tickloom_frames_{uuid.uuid4().hex}"

    class ProducerSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return FRAMES_SCHEMA

        def streamReader(self, schema: StructType) -> ProducerReader:
            return ProducerReader(
                producer, checkpoint, max_frames, frames_per_task, locator
            )

    spark.dataSource.register(ProducerSource)
    return spark.readStream.format(source_name).load()


def _advance_positions(
    positions: Positions, available: Mapping[str, int], budget: int
) -> Positions:
    """Split the frame budget evenly across shards, giving unused quota to larger backlogs."""
    backlog = {
        shard: count - positions.get(shard, 0) for shard, count in available.items()
    }
    pending_shards = sorted(
        (shard for shard in backlog if backlog[shard] > 0), key=backlog.get
    )
    end_positions = dict(positions)
    for index, shard in enumerate(pending_shards):
        allocated = min(backlog[shard], budget // (len(pending_shards) - index))
        end_positions[shard] = positions.get(shard, 0) + allocated
        budget -= allocated
    return dict(sorted(end_positions.items()))


def _load_positions(filesystem: fs.FileSystem, checkpoint: str) -> Positions:
    positions_path = f"{checkpoint}/producer/positions.json"
    if filesystem.get_file_info(positions_path).is_file:
        with filesystem.open_input_stream(positions_path) as stream:
            return json.loads(stream.read())
    if filesystem.get_file_info(
        fs.FileSelector(f"{checkpoint}/commits", allow_not_found=True)
    ):
        raise FileNotFoundError(
            f"the stream has committed batches, but {positions_path} is lost"
        )
    return {}


def _save_positions(
    filesystem: fs.FileSystem, checkpoint: str, positions: Positions
) -> None:
    folder = f"{checkpoint}/producer"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/positions.next") as stream:
        stream.write(json.dumps(positions).encode())
    filesystem.move(f"{folder}/positions.next", f"{folder}/positions.json")
