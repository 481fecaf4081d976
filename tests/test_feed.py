"""Tests for subscriptions, order books, feed health and constraints on synthetic data."""

import json

from tests.builders import at, make_frames_df, make_tick, make_ticker_json, to_frame
from tests.compare import collect_sorted
from tickloom.feed import books, constraints, health
from tickloom.schemas import FRAMES_SCHEMA, REQUESTS_SCHEMA


def make_requests_df(spark, *payloads):
    return to_frame(
        spark,
        [(n, at(0), payload) for n, payload in enumerate(payloads, 1)],
        REQUESTS_SCHEMA,
    )


def make_frame_json(
    frame_type: str, product_id: str = "BTC-USD", **extra_fields
) -> str:
    return json.dumps({"type": frame_type, "product_id": product_id, **extra_fields})


def iso_timestamp(seconds: float) -> str:
    return f"{at(seconds).isoformat()}Z"


def test_final_books_apply_updates_to_latest_snapshot(spark):
    payloads = [
        make_frame_json("snapshot", bids=[["7", "1"]], asks=[]),
        make_frame_json("l2update", changes=[["sell", "8", "1"]]),
        make_frame_json(
            "snapshot",
            bids=[["1.5", "1"], ["2", "2"], ["1"]],
            asks=[["4", "4"], ["3", "3"]],
        ),
        make_frame_json(
            "l2update",
            changes=[["buy", "1.50", "9"], ["buy", "1.5", "5"], ["sell", "3", "0"]],
        ),
        make_frame_json(
            "l2update",
            changes=[["sell", "4", "abc"], ["hold", "4", "0"], ["sell", "5", "6"]],
        ),
        make_frame_json("l2update", "NO-START", changes=[["buy", "1", "1"]]),
        make_frame_json("snapshot", "EMPTIED", bids=[["1", "1"]], asks=[]),
        make_frame_json("snapshot", "EMPTIED"),
    ]
    assert collect_sorted(
        books.final_books(make_frames_df(spark, payloads)).drop("connection_id")
    ) == [
        ("BTC-USD", "buy", 1, 2.0, 2.0),
        ("BTC-USD", "buy", 2, 1.5, 5.0),
        ("BTC-USD", "sell", 1, 4.0, 4.0),
        ("BTC-USD", "sell", 2, 5.0, 6.0),
    ]


def test_latency_percentiles_are_exact_with_many_ties(spark):
    latencies = [-1] + [2] * 100 + list(range(3, 102))
    payloads = [
        make_ticker_json(time=iso_timestamp(n - latency))
        for n, latency in enumerate(latencies, 1)
    ]
    assert collect_sorted(
        health.connection_latency(make_frames_df(spark, payloads))
    ) == [(1, 200, 41, 1, 2 * 10**6, 99 * 10**6, 101 * 10**6)]


def test_heartbeat_coverage_detects_gaps_and_missed_trades(spark):
    heartbeats = [(0, 10), (1, 11), (1, 11), (1, "12"), (9, 15)]
    payloads = [
        make_frame_json("heartbeat", time=iso_timestamp(t), last_trade_id=last_id)
        for t, last_id in heartbeats
    ]
    payloads += [make_frame_json("heartbeat", time="soon", last_trade_id=13)]
    payloads += [
        make_frame_json("heartbeat", "ETH-USD", time=iso_timestamp(0), last_trade_id=3)
    ]
    payloads += [
        make_ticker_json(trade_id=trade_id, price="abc")
        for trade_id in (10, 11, "11", 15, 16)
    ]
    assert collect_sorted(
        health.heartbeat_coverage(make_frames_df(spark, payloads))
    ) == [
        (1, "BTC-USD", 3, 8 * 10**6, 5, 2, 3),
        (1, "ETH-USD", 1, None, 0, 0, 0),
    ]


def test_store_reconciliation_uses_first_valid_frame(spark):
    feed_trades = [(1, "1.0"), (1, "9"), (2, "abc"), (2, "9"), (3, "1")]
    frames_df = make_frames_df(
        spark,
        [
            make_frame_json("ticker", trade_id=n, price=price)
            for n, price in feed_trades
        ],
    )
    stored_df = to_frame(spark, [make_tick("BTC-USD", n, price=1.0) for n in (1, 2, 4)])
    assert collect_sorted(
        health.compare_with_store(frames_df, stored_df), "trade_id", "status"
    ) == [
        (1, "equal"),
        (2, "differs"),
        (3, "feed_only"),
        (4, "store_only"),
    ]


def test_constraints_count_code_points_and_report_first_violation(spark):
    valid_rows = [make_tick("😀" * 10, 1), make_tick("", 2, side="")]
    invalid_rows = [
        make_tick(None, None),
        make_tick("x" * 11, None),
        make_tick("x" * 11, 3, side="x" * 11),
    ]
    ticks_df = to_frame(
        spark, [*valid_rows, *invalid_rows, make_tick("A", 4, side="buy" + " " * 8)]
    )
    assert collect_sorted(constraints.filter_valid_rows(ticks_df), "trade_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted(
        constraints.refused(ticks_df), "trade_id", "bad_column", "reason"
    ) == [
        (3, "product_id", "too_long"),
        (4, "side", "too_long"),
        (None, "product_id", "missing_key"),
        (None, "trade_id", "missing_key"),
    ]


def test_key_conflicts_count_duplicates_and_versions_and_keep_lowest_sequence(spark):
    versions = [(None, 1.0), (5, 3.0), (5, None), (5, 2.0), (5, 2.0)]
    duplicates = [
        make_tick("A", 1, price=price, sequence=sequence)
        for sequence, price in versions
    ]
    conflicts_df = constraints.count_key_conflicts(
        to_frame(spark, [*duplicates, make_tick("A", None)])
    )
    assert collect_sorted(
        conflicts_df, "sequence", "price", "copy_count", "version_count"
    ) == [(5, 2.0, 5, 4)]


def test_downcast_returns_null_on_overflow(spark):
    ticks_df = to_frame(
        spark,
        [make_tick("A", 2**31 - 1, price=23456.78), make_tick("A", 2**31, price=1e39)],
    )
    assert collect_sorted(
        constraints.downcast_types(ticks_df), "trade_id_int", "price", "price_error"
    ) == [
        (2**31 - 1, 23456.779296875, 23456.779296875 - 23456.78),
        (None, None, None),
    ]
