"""Feed health metrics: latency, completeness and reconciliation against stored ticks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.feed.decode import (
    TICKER,
    validate_frames,
    decode_frames_of_type,
    select_valid_ticks,
)
from tickloom.functions.times import micros_between, to_micros
from tickloom.operators import running
from tickloom.operators.dedupe import first_per_key
from tickloom.operators.lookup import join_large_lookup
from tickloom.operators.slices import Slices
from tickloom.schemas import MATCH_KEY, TICK_KEY
from tickloom.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14
_STREAM_KEY = ("connection_id", "product_id")
_COMPARED_COLUMNS = ("price", "last_size", "side", "time")


def connection_latency(frames: DataFrame, late_after_s: float = 60) -> DataFrame:
    """Compute tick latency per connection, including the exact median and 99th percentile.

    Frames are counted per latency value and the counts ranked slice by slice, because an exact
    percentile aggregate would hold all of a connection's values in one buffer.
    """
    latency_counts = (
        decode_frames_of_type(frames, [TICKER], {"time": "datetime"})
        .filter("time IS NOT NULL")
        .groupBy(
            "connection_id", micros_between("time", "received_at").alias("latency")
        )
        .agg(F.count("*").alias("frames"))
    )
    latency_counts = materialize(latency_counts, "latencies")
    ranked = Slices.fit(latency_counts, ["connection_id"], ["latency"]).scan(
        latency_counts, place=running.total("frames"), n=running.series_total("frames")
    )
    latency = F.col("latency")

    def count_frames_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frames")).otherwise(0))

    def percentile(pct: int) -> Column:
        return F.expr(f"min(latency) FILTER (WHERE place * 100 >= n * {pct})")

    return ranked.groupBy("connection_id").agg(
        F.sum("frames").alias("frame_count"),
        count_frames_where(latency > to_micros(late_after_s)).alias("late_count"),
        count_frames_where(latency < 0).alias("negative_count"),
        percentile(50).alias("median_us"),
        percentile(99).alias("p99_us"),
        F.max(latency).alias("max_us"),
    )


def heartbeat_coverage(frames: DataFrame) -> DataFrame:
    """Compute the longest heartbeat gap and missed trade count per connection and product."""
    events = materialize(_heartbeats_and_trades(frames), "heartbeats")
    heartbeats = events.filter("time IS NOT NULL")
    trades = events.filter("time IS NULL")
    expected_id_ranges = heartbeats.groupBy(*_STREAM_KEY).agg(
        F.min("trade_id").alias("lowest"), F.max("trade_id").alias("highest")
    )
    received_trades = (
        join_large_lookup(trades, expected_id_ranges, _STREAM_KEY)
        .filter("trade_id > lowest AND trade_id <= highest")
        .select(*_STREAM_KEY, F.lit(True).alias("received"))
    )
    heartbeat_gaps = (
        Slices.fit(heartbeats, _STREAM_KEY, ["time", "trade_id"])
        .scan(heartbeats, before=running.previous(["time"]))
        .withColumn("silence_us", micros_between("before.time", "time"))
    )
    return (
        heartbeat_gaps.unionByName(received_trades, allowMissingColumns=True)
        .groupBy(*_STREAM_KEY)
        .agg(
            F.expr("1 + count_if(silence_us > 0) AS beat_count"),
            F.expr(
                "max(silence_us) FILTER (WHERE silence_us > 0) AS longest_silence_us"
            ),
            F.expr("try_subtract(max(trade_id), min(trade_id)) AS expected_trades"),
            F.count("received").alias("received_trades"),
        )
        .withColumn("missed_trades", F.expr("expected_trades - received_trades"))
    )


def _heartbeats_and_trades(frames: DataFrame) -> DataFrame:
    """Return each stream's distinct heartbeats and trades; a null `time` marks a trade."""
    id_fields = {"last_trade_id": "long", "trade_id": "long"}
    fields = {"product_id": "string", "time": "datetime", **id_fields}
    return (
        decode_frames_of_type(frames, ["heartbeat", TICKER], fields)
        .filter("type <> 'heartbeat' OR time IS NOT NULL")
        .selectExpr(
            *_STREAM_KEY,
            "IF(type = 'heartbeat', time, NULL) AS time",
            "IF(type = 'heartbeat', last_trade_id, trade_id) AS trade_id",
        )
        .dropna(subset=list(TICK_KEY))
        .distinct()
    )


def daily_trade_sketches(frames: DataFrame) -> DataFrame:
    """Compute the ticker frame count and a HyperLogLog sketch of trade keys per received date."""
    ticker_frames = decode_frames_of_type(
        frames, [TICKER], {"product_id": "string", "trade_id": "long"}
    )
    return (
        ticker_frames.dropna(subset=list(TICK_KEY))
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("frame_count"),
            F.hll_sketch_agg(F.xxhash64(*TICK_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct trade counts using only the daily sketches."""
    cumulative_window = Window.orderBy("received_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "received_date",
        "frame_count",
        F.hll_sketch_estimate("sketch").alias("day_trades"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_trades"
        ),
    )


def compare_with_store(frames: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each trade's reconciliation status: feed_only, store_only, equal or differs."""
    deduplicated = first_per_key(
        select_valid_ticks(validate_frames(frames)), MATCH_KEY, ["frame_id"]
    )
    feed = deduplicated.select(*TICK_KEY, F.struct(*_COMPARED_COLUMNS).alias("feed"))
    store = ticks.select(*TICK_KEY, F.struct(*_COMPARED_COLUMNS).alias("store"))
    status = (
        F.when(F.isnull("store"), "feed_only")
        .when(F.isnull("feed"), "store_only")
        .when(F.col("feed") == F.col("store"), "equal")
        .otherwise("differs")
    )
    return feed.join(store, list(MATCH_KEY), "full").select(
        *TICK_KEY, status.alias("status")
    )
