"""Queries on raw frames and subscription requests.

Only a frame's top-level keys are considered. Names must match exactly, including case and spaces.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickloom.feed import book_replay, books, decode, fields, health, subscriptions
from tickloom.functions.columns import quote_identifier
from tickloom.jobs import reports
from tickloom.schemas import TICK_FIELDS
from tickloom.sources.datasets import read_frames, read_requests, read_ticks
from tickloom.sources.scratch import save, create_scratch_folder

EXACT_TICK_FIELDS = {**TICK_FIELDS, "time": "datetime(6)"}


def frame_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return frames of any type that consist of exactly one valid JSON object.

    Excludes empty or truncated payloads, arrays, scalars and objects with trailing content.
    """
    decoded = decode.decode_frames(read_frames(spark, folder), fields={})
    return decoded.filter("is_object").select("frame_id", "value")


def ticker_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw frames whose top-level type is exactly 'ticker'.

    Ticker frames report trades. Heartbeats, book updates and notices share the same connection.
    """
    return decode.filter_ticker_frames(
        read_frames(spark, folder).select("frame_id", "value")
    )


def ticker_decode(
    spark: SparkSession, folder: str, field_types: Mapping[str, str] = EXACT_TICK_FIELDS
) -> DataFrame:
    """Decode ticker frames into typed columns, with a count of the fields that failed to parse.

    `field_types` maps field names to types. An invalid field becomes null without affecting the
    others, so the frame can still be inspected. By default, timestamps with sub-microsecond
    precision are invalid.
    """
    decoded = decode.decode_frames_of_type(
        read_frames(spark, folder), [decode.TICKER], field_types
    )
    return decoded.select(
        "frame_id", *map(quote_identifier, field_types), "bad_field_count"
    )


def time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC timestamp of every frame, of any type, with a valid ISO-8601 time.

    Offsets are applied and microseconds preserved, so timestamps are comparable across senders.
    """
    decoded = decode.decode_frames(read_frames(spark, folder), {"time": "datetime"})
    return decoded.select("frame_id", "time").dropna()


def frame_rejects(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return the frames that fail validation, each with its first matching reject reason.

    The reasons are 'malformed', 'missing_type' and, for ticker frames, 'bad_value',
    'missing_key' and 'too_long'. The raw payload is retained for repair. With `strict`, any
    rejected frame fails the query.
    """
    output_path = f"{create_scratch_folder(spark, 'frame-rejects')}/rejects"
    rejects = reports.write_rejects(read_frames(spark, folder), output_path, strict)
    return rejects.select("frame_id", "reason", "value")


def frame_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each JSON object into its top-level keys, with values as strings.

    Requires no schema, so it is useful for exploring unknown frame types. Strings are unescaped,
    numbers keep their original formatting, and nested values are returned as compact JSON.
    """
    return fields.explode_frame_fields(read_frames(spark, folder))


def frame_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each JSON object's values as an array of strings, sorted by key.

    Frames with the same keys align regardless of their original key order. Values are formatted
    as in `frame_to_map`.
    """
    return fields.frame_value_lists(read_frames(spark, folder))


def frame_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON value types of each frame type, and when each first appeared.

    `share` is the fraction of that type's frames containing the key with that JSON type. A low
    share with a recent first_seen is an early sign of schema drift.
    """
    return fields.profile_fields(read_frames(spark, folder))


def subscription_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Expand subscription requests into (channel, product) pairs per connection.

    A channel uses its own product list if it has one, and falls back to the request's otherwise.
    """
    return subscriptions.expand_requests(read_requests(spark, folder))


def subscription_filter(
    spark: SparkSession,
    folder: str,
    channel_by_type: Mapping[str, str] = subscriptions.CHANNEL_OF_TYPE,
) -> DataFrame:
    """Return the frames that match their connection's subscriptions, on any channel.

    A feed may send unsolicited frames. By default, book snapshots and updates map to the level2
    channel, and all other frames map to the channel with the same name as their type.
    """
    frames = read_frames(spark, folder)
    requests = read_requests(spark, folder)
    return subscriptions.subscribed_frames(frames, requests, channel_by_type)


def order_book_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each connection's final order books from its latest snapshots and later updates.

    Returns one row per non-empty price level. depth_rank 1 is the best bid or ask.
    """
    return books.final_books(read_frames(spark, folder))


def trade_book_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate filling each trade against the full order book as of its arrival.

    Buys match asks in ascending price order and sells match bids in descending order, without
    modifying the book. filled_size is the matched quantity and book_price the average fill price.
    """
    return book_replay.simulate_fills(read_frames(spark, folder))


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tick latency statistics per connection, in microseconds.

    Reports the exact median, 99th percentile and maximum. Also counts ticks with latency over one
    minute and ticks with negative latency, which indicates clock drift.
    """
    return health.connection_latency(read_frames(spark, folder))


def heartbeat_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Use heartbeats to detect feed gaps and missed trades on each connection.

    Each heartbeat carries its product's latest trade id. The range of those ids gives the expected
    trade count, and the distinct ticker frames in that range give the received count.
    """
    return health.heartbeat_coverage(read_frames(spark, folder))


def distinct_trade_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct trade counts from stored daily sketches.

    Comparing the estimate with the exact frame_count shows the feed's duplicate rate without the
    shuffle required by an exact distinct count.
    """
    sketches = health.daily_trade_sketches(read_frames(spark, folder))
    stored_sketches = save(
        sketches, f"{create_scratch_folder(spark, 'trade-sketches')}/sketches"
    )
    return health.estimate_distinct_trades(stored_sketches)


def feed_store_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the feed with the tick table, counting matched, mismatched and missing trades.

    Each trade's first valid frame is compared with its stored row on price, size, side and time.
    Keys that are missing or incorrect in the table are written out for repair.
    """
    output_path = f"{create_scratch_folder(spark, 'reconcile')}/keys_to_repair"
    return reports.reconcile_feed(
        read_frames(spark, folder), read_ticks(spark, folder), output_path
    )
