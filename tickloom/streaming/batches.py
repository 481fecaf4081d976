"""Triggers and helpers for running micro-batch streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs.compaction import compact
from tickloom.session import override_setting
from tickloom.sources import files
from tickloom.sources.tables import Batch, Table

# Keyword arguments of DataStreamWriter.trigger.
Trigger = Mapping[str, str | bool]
EVERY_SECOND: Trigger = {"processingTime": "1 second"}
AS_FAST_AS_POSSIBLE: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

MAINTENANCE_INTERVAL_SETTING = "spark.tickloom.streaming.upkeepBatches"
DEFAULT_MAINTENANCE_INTERVAL_BATCHES = 25
GRACE_SETTING = "spark.tickloom.streaming.graceSeconds"
DEFAULT_GRACE_S = 7_200

CHECKPOINT_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

BatchHandler = Callable[[DataFrame, Batch], None]


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    tables: Sequence[Table] = (),
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a query that calls `handler` at least once for every micro-batch.

    `Batch.writer` is the query id, which is stable for the lifetime of the checkpoint. The
    handler's output `tables` are periodically compacted and vacuumed between batches.
    Streaming aggregations must set `state_partitions`; their batches contain the updated groups.
    """
    spark = stream.sparkSession
    maintenance_interval = int(
        spark.conf.get(
            MAINTENANCE_INTERVAL_SETTING, str(DEFAULT_MAINTENANCE_INTERVAL_BATCHES)
        )
    )
    grace_s = float(spark.conf.get(GRACE_SETTING, str(DEFAULT_GRACE_S)))
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch(query_id.result(), batch_id))
        if (batch_id + 1) % maintenance_interval == 0:
            for table in tables:
                compact(table, recent_versions=maintenance_interval)
                table.vacuum(grace_s)

    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    if state_partitions is None:
        with _use_fast_checkpoint_manager(spark, checkpoint):
            query = writer.start(checkpointLocation=checkpoint)
    else:
        # A query has one state store per shuffle partition configured at startup, and commits
        # all of them in every batch, however little state they hold.
        with override_setting(spark, "spark.sql.shuffle.partitions", state_partitions):
            query = writer.start(checkpointLocation=checkpoint, outputMode="update")
    query_id.set_result(query.id)
    return query


def start_file_sink(
    stream: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start or resume a query that writes each row to `output_path` exactly once."""
    validate_output_matches_checkpoint(stream.sparkSession, output_path, checkpoint)
    writer = stream.writeStream.format(file_format).option(
        "checkpointLocation", checkpoint
    )
    with _use_fast_checkpoint_manager(stream.sparkSession, checkpoint, output_path):
        return writer.trigger(**trigger).start(output_path)


def validate_output_matches_checkpoint(
    spark: SparkSession, output_path: str, checkpoint: str
) -> None:
    """Raise if the file sink's metadata log is ahead of the checkpoint's offset log.

    Spark would treat new batches with those ids as already committed and silently skip them.
    """

    def get_last_batch_id(log_path: str) -> int:
        return max(
            (
                int(name.partition(".")[0])
                for name in files.list_folder(spark, log_path)
            ),
            default=-1,
        )

    if get_last_batch_id(f"{output_path}/_spark_metadata") > get_last_batch_id(
        f"{checkpoint}/offsets"
    ):
        raise ValueError(
            f"{output_path} was written with another checkpoint; name a new folder"
        )


def drain_and_stop(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available data, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _use_fast_checkpoint_manager(
    spark: SparkSession, *folders: str
) -> AbstractContextManager[None]:
    """Make queries started in this context commit logs by plain rename if all folders are local.

    On local paths, Spark's default manager spawns several `readlink` processes per log entry
    without improving atomicity. Other filesystems keep the default, and a manager already
    configured on the session is not overridden.
    """
    all_local = all(files.is_local_path(spark, folder) for folder in folders)
    if not all_local or spark.conf.get(CHECKPOINT_MANAGER_SETTING, None):
        return nullcontext()
    return override_setting(
        spark, CHECKPOINT_MANAGER_SETTING, _FILESYSTEM_CHECKPOINT_MANAGER
    )
