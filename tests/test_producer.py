"""Tests for streaming from a sharded producer."""

import pytest
from pyarrow import fs

from tests.builders import make_frame_rows, to_frame
from tests.compare import collect_sorted
from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources import recording
from tickloom.sources.arrow_files import to_arrow_uri
from tickloom.sources.producer import FrameProducer, ProducerReader, stream_producer
from tickloom.streaming.batches import (
    AVAILABLE_NOW,
    AS_FAST_AS_POSSIBLE,
    drain_and_stop,
    start_foreach_batch,
)


class CountingProducer(FrameProducer):
    def __init__(self, **shards):
        self.shards = shards
        self.closed = 0

    def available(self):
        return self.shards

    def read(self, shard, start, stop):
        return iter(())

    def close(self):
        self.closed += 1


def test_batch_limit_is_shared_fairly_and_large_shard_is_split(tmp_path):
    producer = CountingProducer(busy=100, quiet=2, idle=0)
    reader = ProducerReader(producer, str(tmp_path), max_frames=10, frames_per_task=5)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [
        (partition.shard, partition.start, partition.stop) for partition in partitions
    ] == [
        ("busy", 0, 5),
        ("busy", 5, 8),
        ("quiet", 0, 2),
    ]
    restarted_reader = ProducerReader(
        producer, str(tmp_path), max_frames=10, frames_per_task=5
    )
    assert restarted_reader.latestOffset() == {"busy": 18, "quiet": 2}


def test_producer_is_closed_after_read_and_on_stop(tmp_path):
    producer = CountingProducer(only=1)
    reader = ProducerReader(producer, str(tmp_path), max_frames=1, frames_per_task=1)
    (partition,) = reader.partitions({}, reader.latestOffset())
    list(reader.read(partition))
    reader.stop()
    assert producer.closed == 2


def test_missing_offsets_raise_instead_of_replaying(tmp_path):
    # Fake checkpoint with one committed batch, at a URI that only the custom resolver supports.
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "0").write_text("v1")
    fs_and_path = fs.LocalFileSystem(), str(tmp_path)
    reader = ProducerReader(
        CountingProducer(only=50), "own://store", 10, 10, lambda _: fs_and_path
    )
    with pytest.raises(FileNotFoundError, match="is lost"):
        reader.latestOffset()
    with pytest.raises(ValueError, match="lie behind"):
        reader.partitions({"only": 30}, {"only": 10})


@pytest.mark.parametrize(
    "hadoop, arrow",
    [
        ("s3a://bucket/a/b", "s3://bucket/a/b"),
        ("dbfs:/mnt/a", "/dbfs/mnt/a"),
        (
            "wasbs://box@me.blob.core.windows.net/a",
            "abfss://box@me.dfs.core.windows.net/a",
        ),
        ("hdfs://host:8020/a", "hdfs://host:8020/a"),
        ("file:/a", "file:/a"),
    ],
)
def test_converts_hadoop_uris_to_arrow_uris(hadoop, arrow):
    assert to_arrow_uri(hadoop) == arrow


def test_frames_are_delivered_exactly_once_and_in_order_across_restart(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recording, "_FRAMES_PER_SEGMENT", 2)
    # Synthetic malformed frames, which the source must still pass through.
    payloads = ["", "{", "é😀", "x" * 100_000, "same", "same"]
    frames_df = to_frame(
        spark,
        make_frame_rows(payloads * 3) + make_frame_rows(payloads, 50, connection_id=2),
        FRAMES_SCHEMA,
    )
    producer = recording.write_recording(
        frames_df, str(tmp_path / "recording"), shards=3
    )
    stream_df = stream_producer(
        spark, producer, str(tmp_path / "checkpoint"), max_frames=10
    )
    batches = []

    def collect_batch(batch_df, _batch):
        batches.append(collect_sorted(batch_df))

    drain_and_stop(
        start_foreach_batch(
            stream_df, collect_batch, str(tmp_path / "checkpoint"), AVAILABLE_NOW
        )
    )
    assert len(batches) == 1
    drain_and_stop(
        start_foreach_batch(
            stream_df, collect_batch, str(tmp_path / "checkpoint"), AS_FAST_AS_POSSIBLE
        )
    )

    assert list(map(len, batches)) == [10, 10, 4]
    delivered = [row for batch in batches for row in batch]
    assert sorted(delivered) == collect_sorted(frames_df)
    assert [row[0] for row in delivered if row[1] == 1] == list(range(1, 19))
