"""Queries that replay a recorded table through a live view and return its final state.

Each stream is stopped and resumed between waves of input. Ticks arrive out of event-time order
and late data is never dropped, so results are independent of micro-batch boundaries.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import LEAD_PRODUCT, TICK_KEY
from tickloom.sources.datasets import read_staged_ticks, read_ticks, scan_frames
from tickloom.sources.landing import stream_parquet_files
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import monitors, views
from tickloom.streaming.batches import AVAILABLE_NOW, drain_and_stop
from tickloom.streaming.books import LiveOrderBooks, start_order_book_stream
from tickloom.streaming.ingest import Ingest, reject_log
from tickloom.streaming.matching import NearestTimeJoin, union_tick_streams
from tickloom.streaming.replay import (
    write_waves,
    write_ordered_waves,
    replay_in_order,
    replay_into,
    split_into_hash_waves,
)
from tickloom.streaming.staged import LateTickMonitor


def stream_second_mean_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintain rebased per-second prices as ticks arrive.

    When a trade arrives with a lower id than the current baseline, the product's entire series is
    rebased to it, so the final result matches `second_mean_normalized`.
    """
    return _replay_ticks(spark, folder, views.RebasedChart, "price")


def stream_latest_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Track each product's latest trade, quote and 24-hour change.

    The latest tick is the one with the highest trade_id, so a late tick never overwrites a newer
    trade. All values come from that tick, and growth_24h is its price divided by its open_24h.
    """
    columns = ("price", "best_bid", "best_ask", "open_24h")
    return _replay_ticks(spark, folder, monitors.TickerBoard, *columns)


def stream_price_alerts(
    spark: SparkSession, folder: str, ratio: float = 1.02
) -> DataFrame:
    """Alert on five-minute windows in which a product's high-to-low ratio exceeds `ratio`.

    Windows slide by one minute, so a single price jump triggers several alerts. Each alert is
    written as soon as it triggers and is updated as more ticks arrive for its window.
    """
    return _replay_ticks(
        spark, folder, partial(views.PriceAlerts, ratio=ratio), "price"
    )


def stream_trade_bursts(
    spark: SparkSession, folder: str, pause_s: float = 2
) -> DataFrame:
    """Sessionize each product's trades into bursts, merging bursts when late ticks bridge a gap.

    A gap longer than `pause_s` ends a burst. Each burst includes its time range, tick count and
    traded volume.
    """
    return _replay_ticks(
        spark, folder, partial(views.TradeBursts, pause_s=pause_s), "last_size"
    )


def stream_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published correlations between products' per-minute mean prices.

    Each pair is compared over the minutes in which both traded, and requires at least three.
    A late tick updates the mean for its minute.
    """
    return _replay_ticks(spark, folder, views.MinuteCorrelations, "price")


def stream_asof_nearest(
    spark: SparkSession, folder: str, lead: str = LEAD_PRODUCT, tolerance_s: float = 10
) -> DataFrame:
    """As-of join a tick stream to the lead stream's nearest price within `tolerance_s`.

    Unmatched ticks are retained with nulls. A match is updated if a lead price that is nearer in
    time arrives later.
    """
    warehouse = Warehouse.scratch(spark, "nearest-matches")
    view = NearestTimeJoin(warehouse, tolerance_s)
    landing_path = warehouse.path("landing")
    ticks = read_ticks(spark, folder).select(*TICK_KEY, "time", "price")
    is_lead = F.col("product_id") == lead
    for _ in write_waves(split_into_hash_waves(ticks, TICK_KEY), landing_path):
        tick_stream = stream_parquet_files(spark, landing_path, ticks.schema)
        combined_stream = union_tick_streams(
            left=tick_stream.filter(~is_lead), right=tick_stream.filter(is_lead)
        )
        drain_and_stop(
            view.start(combined_stream, warehouse.path("checkpoint"), AVAILABLE_NOW)
        )
    return view.read()


def stream_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Build live one-minute candles from the raw feed, counting each trade once.

    The ingest job deduplicates trades upstream, so redelivered trades don't inflate the volume.
    """
    warehouse = Warehouse.scratch(spark, "live-candles")
    candles = views.MinuteCandles(warehouse)
    landing_path = warehouse.path("landing")
    job = Ingest(warehouse.ticks(), reject_log(warehouse), views=[candles])
    for _ in write_ordered_waves(scan_frames(spark, folder), "frame_id", landing_path):
        drain_and_stop(
            job.start(
                stream_parquet_files(spark, landing_path),
                warehouse.path("checkpoint"),
                AVAILABLE_NOW,
            )
        )
    return candles.read()


def stream_order_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return each connection's best bid and ask after every snapshot and update.

    A book is tracked from its first snapshot. An empty side has nulls, and crossed books are
    preserved as reported by the feed.
    """
    warehouse = Warehouse.scratch(spark, "live-books")
    landing_path = warehouse.path("landing")
    checkpoint_path = warehouse.path("checkpoint")
    for _ in write_ordered_waves(scan_frames(spark, folder), "frame_id", landing_path):
        drain_and_stop(
            start_order_book_stream(
                spark, landing_path, warehouse.location, checkpoint_path, AVAILABLE_NOW
            )
        )
    return LiveOrderBooks(warehouse).read()


def stream_late_ticks(
    spark: SparkSession, folder: str, allowed_lateness_s: float = 600
) -> DataFrame:
    """Return staged rows that arrived more than `allowed_lateness_s` behind the high-water mark.

    The high-water mark (high_mark) is the maximum event time of all earlier flushes. A watermark
    with this delay would have dropped these rows, so the result helps with tuning one.
    """
    warehouse = Warehouse.scratch(spark, "late-ticks")
    view = LateTickMonitor(warehouse, allowed_lateness_s)
    staged_ticks = read_staged_ticks(spark, folder)
    return replay_in_order(view, staged_ticks, "batch_id", warehouse.path("replay"))


def _replay_ticks(
    spark: SparkSession,
    folder: str,
    view_factory: Callable[[Warehouse], views.LiveView],
    *columns: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "live-view")
    ticks = read_ticks(spark, folder).select(*TICK_KEY, "time", *columns)
    return replay_into(
        view_factory(warehouse),
        split_into_hash_waves(ticks, TICK_KEY),
        warehouse.path("replay"),
    )
