"""Replay a recorded table through a streaming job, to backtest it or to rebuild its state.

The table is split into waves, disjoint chunks that together cover every row, which are written to
a landing directory one at a time. Drain the stream after each wave. This guarantees wave order on
any file system and forces the query to resume from its checkpoint for every wave but the first.
"""

import math
import time
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources import files
from tickloom.sources.landing import stream_parquet_files
from tickloom.streaming.batches import AVAILABLE_NOW, drain_and_stop
from tickloom.streaming.views import LiveView

WAVES_SETTING = "spark.tickloom.replay.waves"
DEFAULT_WAVES = 2
MAX_ROWS_SETTING = "spark.tickloom.replay.maxRows"
DEFAULT_MAX_ROWS = 4_000_000

# A wave may be written by only a few tasks. Small row groups keep its files splittable on read.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2 * 2**20}
_FILES_PER_WAVE = 4
# Minimum row counts that justify the overhead of a read task and a sort task, respectively.
_MIN_FILE_ROWS = 2_000
_MIN_RANGE_ROWS = 250_000


def write_ordered_waves(
    df: DataFrame,
    order_col: str,
    landing_dir: str,
    max_rows: int | None = None,
    ties: bool = False,
    wave_files: int = _FILES_PER_WAVE,
) -> Iterator[int]:
    """Write rows sorted by `order_col` in waves of at most `max_rows`, yielding each wave's index.

    A single job sorts the rows into hidden staging files. These are moved to `landing_dir` with
    ascending modification times, so even a stream reading one file per trigger sees rows in order.
    With `ties`, rows with equal `order_col` values stay in one file and `max_rows` is approximate.
    """
    spark = df.sparkSession
    max_rows = max_rows or int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    max_files = min(max_rows, wave_files)
    min_waves = _get_wave_count(df)
    rows_per_file = max_rows // max_files
    # Small files are split from a larger range partition, so all but its last file are full.
    rows_per_partition = rows_per_file if ties else max(rows_per_file, _MIN_RANGE_ROWS)
    # Range boundaries are sampled. Add headroom so few partitions overflow into an extra file.
    num_partitions = max(
        math.ceil(1.1 * df.count() / rows_per_partition), min_waves * wave_files
    )
    staging_dir = files.allocate_path(landing_dir, "_waiting")
    (
        df.repartitionByRange(num_partitions, order_col)
        .sortWithinPartitions(order_col)
        .write.options(
            maxRecordsPerFile=0 if ties else rows_per_file, **_SMALL_ROW_GROUPS
        )
        .parquet(staging_dir)
    )
    # File names start with the partition index and end with the file index within that partition.
    file_names = files.list_folder(spark, staging_dir)
    file_names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    files_per_wave = max(1, min(max_files, math.ceil(len(file_names) / min_waves)))
    base_mtime_ms = time.time_ns() // 10**6 - len(file_names)
    for wave_index, start in enumerate(range(0, len(file_names), files_per_wave)):
        files.move_staged_files(
            spark,
            staging_dir,
            file_names[start : start + files_per_wave],
            landing_dir,
            base_mtime_ms + start,
        )
        yield wave_index
    files.delete_owned_path(spark, staging_dir)


def stream_backlog(
    df: DataFrame, order_col: str, landing_dir: str, max_rows: int
) -> DataFrame:
    """Write all rows up front and stream them in order, at most `max_rows` per micro-batch.

    A small file is read by a single task, so sufficiently large batches get one file per core.
    """
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, max_rows // _MIN_FILE_ROWS
    )
    files_per_batch = max(num_tasks, _FILES_PER_WAVE)
    list(
        write_ordered_waves(
            df, order_col, landing_dir, max_rows, wave_files=files_per_batch
        )
    )
    return stream_parquet_files(
        df.sparkSession, landing_dir, df.schema, min(max_rows, files_per_batch)
    )


def split_into_hash_waves(
    df: DataFrame, key_cols: Sequence[str], num_waves: int | None = None
) -> list[DataFrame]:
    """Split rows into waves by key hash. Most then arrive late, the worst case for a live view."""
    num_waves = num_waves or _get_wave_count(df)
    return [
        df.filter(F.pmod(F.xxhash64(*key_cols), F.lit(num_waves)) == i)
        for i in range(num_waves)
    ]


def write_waves(waves: Sequence[DataFrame], landing_dir: str) -> Iterator[int]:
    """Append each wave to `landing_dir` without sorting its rows, yielding its index."""
    for wave_index, wave_df in enumerate(waves):
        wave_df.write.options(**_SMALL_ROW_GROUPS).mode("append").parquet(landing_dir)
        yield wave_index


def replay_into(view: LiveView, waves: Sequence[DataFrame], work_dir: str) -> DataFrame:
    """Stream the waves through a view, using a fresh `work_dir`, and return its final result."""
    return _replay(view, waves[0], write_waves(waves, f"{work_dir}/landing"), work_dir)


def replay_in_order(
    view: LiveView, df: DataFrame, order_col: str, work_dir: str
) -> DataFrame:
    """Like `replay_into`, but sorted by ascending `order_col`; tied rows arrive in one batch."""
    return _replay(
        view,
        df,
        write_ordered_waves(df, order_col, f"{work_dir}/landing", ties=True),
        work_dir,
    )


def _replay(
    view: LiveView, template_df: DataFrame, wave_writer: Iterable[int], work_dir: str
) -> DataFrame:
    for _ in wave_writer:
        stream_df = stream_parquet_files(
            template_df.sparkSession, f"{work_dir}/landing", template_df.schema
        )
        drain_and_stop(view.start(stream_df, f"{work_dir}/checkpoint", AVAILABLE_NOW))
    return view.read()


def _get_wave_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(WAVES_SETTING, str(DEFAULT_WAVES)))
