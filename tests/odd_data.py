"""Synthetic test datasets: one with edge-case and corrupt rows, and one with empty tables."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    at,
    make_edge_case_ticks,
    make_tick,
    make_ticker_json,
    to_arrow,
)
from tickloom import schemas

SCHEMAS = {
    "ticks": schemas.TICKS_SCHEMA,
    "staged_ticks": schemas.STAGED_TICKS_SCHEMA,
    "feed_frames": schemas.FRAMES_SCHEMA,
    "feed_requests": schemas.REQUESTS_SCHEMA,
    "listed_products": schemas.LISTED_PRODUCTS_SCHEMA,
}

REQUESTS = (
    '{"type": "subscribe", "product_ids": ["BTC-USD", "BCH-USD", "BTC-USD", null],\n'
    ' "channels": ["level2", "heartbeat", "ticker", null, {"product_ids": ["ETH-USD"]}]}',
    '{"type": "subscribe", "product_ids": ["BTC-USD"], "channels":'
    ' [{"name": "ticker", "product_ids": ["ETH-USD", "btc-usd"]}, {"name": "level2"}]}',
    '{"type": "unsubscribe", "product_ids": ["BTC-USD"], "channels": ["ticker"]}',
    '{"type": "subscribe", "product_ids": ["BTC-',
    None,
)

MALFORMED_FRAMES = (
    "",
    "[1]",
    "null",
    "{}",
    "<html>busy</html>",
    '{"type": null}',
    '{"type": "error", "message": "é \\"x\\"", "detail": {"type": "ticker", "codes": [1, true]}}',
    make_ticker_json()[:70],
    make_ticker_json() + " and more",
    make_ticker_json(type="Ticker"),
    make_ticker_json(price="NaN"),
    make_ticker_json(time="2024-02-30T00:00:00Z"),
    make_ticker_json(trade_id=9001, time="2024-02-27T08:15:00.123456789Z"),
    make_ticker_json(trade_id=9002, time="2024-02-27T08:15-01:00"),
    make_ticker_json(trade_id="99999999999999999999"),
    make_ticker_json(without=["product_id"]),
    make_ticker_json(side="elevenchars"),
    make_ticker_json(product_id="BTC-USD "),
    make_ticker_json(product_id="a/b=c'\\%"),
    make_ticker_json(product_id=""),
)


def write_edge_case_data(output_dir: Path) -> str:
    rng = random.Random(1)
    trades = make_edge_case_ticks(700) + [
        make_tick("ZERO-USD", 1, 5, 0.0),
        make_tick("ZERO-USD", 2, 9, 2.0),
    ]
    trades += [make_tick("MUTE-USD", -3), make_tick("BCH-USD", 2**62, 70_000, 310.0)]
    pairs = ["BTC-USD", "ETH-USD", "ETH-BTC", "PEG-USD", "ZERO-USD", "FAR-OFF"]
    tables = {
        "ticks": [row for row in trades if row["trade_id"] != 1 and rng.random() < 0.9],
        "staged_ticks": _make_staged_rows(trades, rng),
        "feed_frames": _make_frame_rows(trades, rng),
        "feed_requests": [(i, at(0), payload) for i, payload in enumerate(REQUESTS, 1)],
        "listed_products": [(pair, *pair.split("-")) for pair in pairs],
    }
    return _write_tables(output_dir, tables)


def write_empty_data(output_dir: Path) -> str:
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, ()))


def _write_tables(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_staged_rows(trades: list[dict], rng: random.Random) -> list[dict]:
    """Build skewed batches: one trade is a third of the rows, and many are modified or invalid."""
    overrides = [{}] * 8 + [
        {"price": 1.5},
        {"sequence": None},
        {"sequence": -1},
        {"trade_id": None},
    ]
    overrides += [{"product_id": None}, {"product_id": "x" * 11}, {"side": "é" * 10}]
    first_trades = [row for row in trades if row["trade_id"] == 1]
    sampled_trades = rng.choices(trades, k=260) + [first_trades[0]] * 130 + first_trades
    return [
        {
            **row,
            **rng.choice(overrides),
            "batch_id": rng.randrange(0, 240, 3),
            "flushed_at": at(0),
        }
        for row in sampled_trades
    ]


def _make_frame_rows(trades: list[dict], rng: random.Random) -> list[tuple]:
    """Build frames of every type, skewed to one connection, with one heavily duplicated payload."""
    payloads = [
        _make_ticker_json(row | rng.choice([{}] * 9 + [{"price": 9.5}]))
        for row in trades[:250]
    ]
    payloads += [_make_ticker_json(row) for row in trades[:30]] + [
        _make_ticker_json(trades[0])
    ] * 150
    payloads += [_make_non_ticker_json(rng) for _ in range(150)] + list(
        MALFORMED_FRAMES
    )
    rng.shuffle(payloads)
    return [
        (
            7 * i,
            rng.choices((1, 2, 3, 9), (6, 3, 1, 1))[0],
            at(i // 50 * 15_000),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]


def _make_ticker_json(row: dict) -> str:
    string_measures = {
        name: str(row[name]) for name in schemas.MEASURES if row.get(name) is not None
    }
    timestamp = (
        row["time"] and f"{(row['time'] + timedelta(hours=2)).isoformat()}+02:00"
    )
    return json.dumps(row | string_measures | {"time": timestamp})


def _make_non_ticker_json(rng: random.Random) -> str:
    def make_level() -> list[str]:
        entry = [
            rng.choice(("1.5", "1.50", "2", "3", "4", "x")),
            rng.choice(("0", "1", "2.5")),
        ]
        return entry[: rng.choices((2, 1), (15, 1))[0]]

    timestamp = f"{at(rng.randrange(40)).isoformat()}Z"
    changes = [[rng.choice(("buy", "sell", "hold")), *make_level()] for _ in range(3)]
    messages = (
        {"type": "heartbeat", "time": timestamp, "last_trade_id": rng.randrange(200)},
        {"type": "l2update", "time": timestamp, "changes": changes},
        {
            "type": "snapshot",
            "bids": [make_level(), make_level()],
            "asks": [make_level()] * rng.randrange(2),
        },
    )
    product_id = rng.choice(("BTC-USD", "BTC-USD", "ETH-USD"))
    return json.dumps({"product_id": product_id, **rng.choices(messages, (5, 8, 1))[0]})
