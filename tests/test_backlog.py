"""Tests that a backlog is processed in full batches on all cores with low per-batch overhead."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.streaming import DataStreamWriter

from tickloom.streaming.batches import start_file_sink
from tickloom.streaming.replay import stream_backlog


def read_landed_ids(landing_dir: Path) -> list[list[int]]:
    """Return the ids in each file of the landing directory, oldest file first."""
    paths = sorted(landing_dir.glob("part-*"), key=lambda path: path.stat().st_mtime_ns)
    return [pq.read_table(path)["id"].to_pylist() for path in paths]


def test_backlog_is_written_in_order_to_full_files(spark, tmp_path):
    stream_backlog(spark.range(2_000), "id", str(tmp_path), max_rows=100)
    ids_per_file = read_landed_ids(tmp_path)
    assert [row_id for ids in ids_per_file for row_id in ids] == list(range(2_000))
    assert max(map(len, ids_per_file)) == 25
    assert sum(len(ids) < 25 for ids in ids_per_file) <= 8


def test_batch_has_one_file_per_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    stream_backlog(spark.range(60_000), "id", str(tmp_path), max_rows=24_000)
    assert max(map(len, read_landed_ids(tmp_path))) == 3_000


@pytest.mark.parametrize("chosen", [None, "OwnManager"])
def test_local_checkpoints_use_filesystem_manager_unless_overridden(
    spark, tmp_path, configure, chosen
):
    config_key = "spark.sql.streaming.checkpointFileManagerClass"
    if chosen:
        configure(config_key, chosen)
    stream_df = spark.readStream.format("rate").load()
    with patch.object(
        DataStreamWriter, "start", lambda *_: spark.conf.get(config_key, "")
    ):
        manager_class = start_file_sink(
            stream_df, str(tmp_path / "rows"), str(tmp_path / "checkpoint")
        )
    assert manager_class.endswith(chosen or ".FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(config_key, None) == chosen
