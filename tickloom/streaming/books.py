"""Order books maintained incrementally from the level2 channel."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.feed.book_replay import (
    QUOTES_SCHEMA,
    RESTORED,
    to_restore_entries,
    best_quotes,
)
from tickloom.feed.books import BOOK_KEY, book_entries
from tickloom.operators.lookup import join_large_lookup
from tickloom.operators.placement import cached
from tickloom.sources.landing import stream_parquet_files
from tickloom.sources.tables import Batch
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import EVERY_SECOND, Trigger
from tickloom.streaming.views import LiveView


class LiveOrderBooks(LiveView):
    """A log of each book's best quotes after every frame. Frames must arrive in frame_id order.

    Price levels are stored in a table rather than in streaming state, so a high-volume book can
    be replayed in parallel. A row with a null side marks a book as initialized, even if empty.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.quotes = warehouse.table("book_quotes", QUOTES_SCHEMA, ["frame_id"])
        self.levels = warehouse.table(
            "book_levels",
            "connection_id long, product_id string, side string, price double, size double",
            key=[*BOOK_KEY, "side", "price"],
            layout={"connections": "shiftright(connection_id, 12) & 4095"},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return book_entries(stream)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Apply a micro-batch. Levels are committed last, so a retry starts from the same state."""
        base = self.levels.version()
        if base.has(batch):
            return
        with cached(batch_df):
            affected_segments = base.segments_of(self.levels.partitions_of(batch_df))
            existing_levels = self.levels.scan(affected_segments)
            with cached(existing_levels) if affected_segments else nullcontext():
                entries = batch_df.unionByName(to_restore_entries(existing_levels))
                self.quotes.append(best_quotes(entries), batch)
                self.levels.replace(
                    base, affected_segments, _compute_final_levels(entries), batch
                )

    def read(self) -> DataFrame:
        return self.quotes.read()

    def latest(self) -> DataFrame:
        """Return the latest quotes for each order book."""
        quotes = self.read()
        latest_quote = F.max_by(F.struct(*quotes.columns), "frame_id").alias("last")
        return quotes.groupBy(*BOOK_KEY).agg(latest_quote).select("last.*")


def start_order_book_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_SECOND,
) -> StreamingQuery:
    """Stream frames from `source_path` into `LiveOrderBooks` in the warehouse at `output_path`."""
    books = LiveOrderBooks(Warehouse(spark, output_path))
    return books.start(stream_parquet_files(spark, source_path), checkpoint, trigger)


def _compute_final_levels(entries: DataFrame) -> DataFrame:
    latest_snapshots = (
        entries.filter(F.col("type").isin("snapshot", RESTORED))
        .groupBy(*BOOK_KEY)
        .agg(F.max("frame_id").alias("start_id"))
    )
    latest_update = F.max(F.struct("frame_id", "place", "size")).alias("last")
    levels = (
        entries.filter("side IS NOT NULL")
        .groupBy(*BOOK_KEY, "side", "price")
        .agg(latest_update)
    )
    active_levels = join_large_lookup(levels, latest_snapshots, BOOK_KEY).filter(
        "last.frame_id >= start_id AND last.size > 0"
    )
    return active_levels.select("*", "last.size").unionByName(
        latest_snapshots, allowMissingColumns=True
    )
