"""Builders for small test inputs. All ticks and feed frames are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import FRAMES_SCHEMA, STAGED_TICKS_SCHEMA, TICKS_SCHEMA

START = datetime(2024, 2, 29)

TICKER = {
    "type": "ticker",
    "sequence": 10_000_000_001,
    "product_id": "BTC-USD",
    "price": "23456.78",
    "open_24h": "23000.00",
    "volume_24h": "1500.25",
    "low_24h": "22900.00",
    "high_24h": "23600.00",
    "volume_30d": "45000.75",
    "best_bid": "23456.77",
    "best_ask": "23456.79",
    "side": "buy",
    "time": "2024-02-29T00:00:00.123456Z",
    "trade_id": 1,
    "last_size": "0.015",
}


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after START, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_tick(product_id, trade_id, seconds=None, price=None, **extra_fields) -> dict:
    keys = {"product_id": product_id, "trade_id": trade_id}
    return {
        "type": "ticker",
        **keys,
        "time": at(seconds),
        "price": price,
        **extra_fields,
    }


def make_staged_batch(batch_id: int, *rows: dict) -> list[dict]:
    """Add batch metadata to ticks to represent one flush of an ingester's buffer."""
    return [{"batch_id": batch_id, "flushed_at": at(batch_id), **row} for row in rows]


def make_ticker_json(without: Sequence[str] = (), **overrides) -> str:
    fields = {**TICKER, **overrides}
    return json.dumps(
        {name: value for name, value in fields.items() if name not in without}
    )


def make_frame_rows(
    payloads: Iterable[str], first_id: int = 1, connection_id: int = 1
) -> list[dict]:
    """Build one feed frame row per payload, received one second apart."""
    return [
        {
            "frame_id": n,
            "connection_id": connection_id,
            "received_at": at(n),
            "value": payload,
        }
        for n, payload in enumerate(payloads, first_id)
    ]


def to_arrow(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def to_frame(
    spark: SparkSession, rows: Iterable, schema: StructType | str = TICKS_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, spark_schema), spark_schema)


def make_frames_df(
    spark: SparkSession, payloads: Iterable[str], first_id: int = 1
) -> DataFrame:
    return to_frame(spark, make_frame_rows(payloads, first_id), FRAMES_SCHEMA)


def make_staged_df(spark: SparkSession, *batches: list[dict]) -> DataFrame:
    return to_frame(
        spark, [row for batch in batches for row in batch], STAGED_TICKS_SCHEMA
    )


def make_edge_case_ticks(count: int, seed: int = 0) -> list[dict]:
    """Generate two days of bursty ticks with data skew and edge cases.

    One product accounts for a third of the ticks, as does one timestamp. Timestamps are multiples
    of 250 ms, which produces many ties, and some are out of trade order. Non-key fields may be
    null, prices may be zero, negative or outliers, and one product has a constant price.
    """
    rng = random.Random(seed)
    weights = {
        "BTC-USD": 12,
        "BCH-USD": 7,
        "ETH-USD": 6,
        "ETH-BTC": 4,
        "PEG-USD": 3,
        "btc-usd": 1,
    }
    base_prices = dict(zip(weights, (60_000.0, 300.0, 3_000.0, 0.05, 1.25, 7.0)))
    last_trade_ids = dict.fromkeys(weights, 0) | {"ETH-USD": 2**31 - 20}
    elapsed_seconds, ticks = 0.0, []
    for sequence in range(count):
        if not count // 3 <= sequence < 2 * count // 3:
            intervals = (0, 0.25, 0.5, 2, 2.25, 45, 300, round(3e6 / count))
            elapsed_seconds += rng.choices(intervals, (2, 3, 3, 2, 2, 4, 1, 1.5))[0]
        product = rng.choices(list(weights), list(weights.values()))[0]
        last_trade_ids[product] += rng.choices((1, 2, 40), (20, 2, 1))[0]
        price = base_prices[product]
        if product != "PEG-USD":
            base_prices[product] = round(price * (1 + rng.gauss(0, 0.004)), 6)
            price = (
                base_prices[product] * rng.choices((1, 1.5, 0, -1), (80, 1, 1, 1))[0]
            )
        fields = {
            "time": at(elapsed_seconds - rng.choices((0, 0.5, 4_000), (40, 1, 1))[0]),
            "sequence": sequence,
            "price": price,
            "open_24h": rng.choice((base_prices[product], 0.0)),
            "low_24h": base_prices[product] * 0.97,
            "high_24h": base_prices[product] * 1.6,
            "best_bid": base_prices[product] * rng.choice((0.999, 0.999, 1, 1.002, 0)),
            "best_ask": base_prices[product] * rng.choice((1.001, 1)),
            "side": rng.choice(("buy", "sell", "buy", "sell", "BUY", "sell ", "")),
            "last_size": rng.choice((0.0, 0.5, 1.0, round(rng.random(), 3))),
        }
        non_null_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.03
        }
        ticks.append(make_tick(product, last_trade_ids[product]) | non_null_fields)
    rng.shuffle(ticks)
    return ticks
