"""Tests for frame decoding and validation on synthetic frames, many deliberately corrupted."""

import json
import random
from datetime import datetime

import pytest

from tests.builders import (
    make_frames_df,
    make_edge_case_ticks,
    make_ticker_json,
    to_frame,
)
from tests.compare import collect_sorted
from tickloom.feed import decode, fields
from tickloom.jobs.reports import write_rejects
from tickloom.schemas import MEASURES, TICK_COLUMNS

EXPECTED_REJECT_REASONS = {
    make_ticker_json(): None,
    f"  {make_ticker_json()} ": None,
    make_ticker_json(price=1.5, trade_id="7", last_size="1e-3"): None,
    make_ticker_json(without=["last_size", "time"], side=None): None,
    make_ticker_json(extra={"price": "abc"}, Price="abc"): None,
    make_ticker_json(trade_id=2**31, product_id="1INCH-USD"): None,
    make_ticker_json(side="😀" * 10): None,
    make_ticker_json(type="heartbeat", price="abc"): None,
    make_ticker_json(type="Ticker", trade_id=None): None,
    make_ticker_json(type=7): None,
    "": "malformed",
    "null": "malformed",
    '"ticker"': "malformed",
    f"[{make_ticker_json()}]": "malformed",
    make_ticker_json()[:-1]: "malformed",
    make_ticker_json() + "}": "malformed",
    make_ticker_json() + make_ticker_json(): "malformed",
    make_ticker_json() + "," + make_ticker_json(): "malformed",
    make_ticker_json() + "]}": "malformed",
    make_ticker_json().replace('"', "'"): "malformed",
    make_ticker_json(price=float("nan")): "malformed",
    "{}": "missing_type",
    make_ticker_json(type=None): "missing_type",
    '{"inner": {"type": "ticker"}}': "missing_type",
    make_ticker_json(price=""): "bad_value",
    make_ticker_json(price="Infinity"): "bad_value",
    make_ticker_json(price=["1"]): "bad_value",
    make_ticker_json(price=True): "bad_value",
    make_ticker_json(trade_id=1.5): "bad_value",
    make_ticker_json(trade_id=2**63): "bad_value",
    make_ticker_json(product_id=7): "bad_value",
    make_ticker_json(time="2024-02-30T00:00:00Z"): "bad_value",
    make_ticker_json(price="abc", without=["trade_id"]): "bad_value",
    make_ticker_json(without=["trade_id"], side="x" * 11): "missing_key",
    make_ticker_json(product_id=None): "missing_key",
    make_ticker_json(product_id="BTC-USD    "): "too_long",
    make_ticker_json(side="x" * 11): "too_long",
}


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def to_compact_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{to_compact_json(k)}:{to_compact_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_compact_json, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else to_compact_json(value)


def random_json_object(rng: random.Random, depth: int = 0) -> str:
    """Generate the text of a random JSON object whose strings contain JSON-like syntax."""

    def random_string() -> str:
        fragments = (
            '"',
            "\\",
            " ",
            ",",
            ":",
            "}",
            "]",
            "1.50",
            "-0",
            "é",
            "😀",
            "true",
            "uD",
            "k",
        )
        text = "".join(
            rng.choices(fragments[rng.choice((0, 2, 2)) :], k=rng.randrange(4))
        )
        return json.dumps(text, ensure_ascii=rng.random() < 0.1)

    def random_value() -> str:
        options = [
            random_string(),
            random_string(),
            rng.choice(("true", "false", "null", "12", "-7")),
        ]
        options.append(
            rng.choice(("1.50", "1e3", "-0", "2E-05", "9" * 25, "17955952.02", "5"))
        )
        if depth < 2:
            options += [
                random_json_object(rng, depth + 1),
                f"[ {random_string()} , {options[3]}, [] ]",
            ]
        return rng.choice(options)

    keys = [random_string() for _ in range(rng.randrange(4))]
    if depth:
        keys = {json.loads(key): key for key in keys}.values()
    padding = rng.choice(("", " "))
    return (
        "{"
        + ",".join(f"{key}{padding}:{padding}{random_value()}{padding}" for key in keys)
        + "}"
    )


def test_validation_reports_first_reject_reason(spark):
    validated_df = decode.validate_frames(
        make_frames_df(spark, EXPECTED_REJECT_REASONS)
    )
    assert (
        dict(collect_sorted(validated_df, "value", "reason")) == EXPECTED_REJECT_REASONS
    )


def test_ticks_round_trip_through_frames(spark):
    ticks = make_edge_case_ticks(200)

    def serialize_tick(row: dict) -> str:
        string_measures = {
            name: repr(row[name]) for name in MEASURES[:4] if row.get(name) is not None
        }
        return json.dumps(
            row
            | string_measures
            | {"time": row["time"] and f"{row['time'].isoformat()}Z"}
        )

    decoded_df = decode.select_valid_ticks(
        decode.validate_frames(make_frames_df(spark, map(serialize_tick, ticks)))
    )
    assert collect_sorted(decoded_df, *TICK_COLUMNS) == collect_sorted(
        to_frame(spark, ticks)
    )


def test_invalid_fields_are_counted_without_affecting_valid_fields(spark):
    payload = make_ticker_json(
        price="abc", sequence={}, side=None, without=["best_bid"]
    )
    row = decode.decode_frames(make_frames_df(spark, [payload])).first()
    assert (row.price, row.sequence, row.side, row.best_bid) == (None, None, None, None)
    assert (row.best_ask, row.time) == (
        23456.79,
        datetime(2024, 2, 29, 0, 0, 0, 123456),
    )
    assert row.bad_field_count == 2


def test_type_tags_determine_schema(spark):
    type_tags = {"n": "int", "x": "float", "a.b c": "whatever"}
    payloads = [
        '{"n": "7", "x": 0.5, "a.b c": "hi"}',
        f'{{"n": {2**31}, "x": 1e39, "a.b c": 1}}',
    ]
    decoded_df = decode.decode_frames(make_frames_df(spark, payloads), type_tags)
    assert [decoded_df.schema[name].dataType.simpleString() for name in type_tags] == [
        "int",
        "float",
        "string",
    ]
    assert collect_sorted(decoded_df, "bad_field_count", "n", "x", "`a.b c`") == [
        (0, 7, 0.5, "hi"),
        (3, None, None, None),
    ]


def test_ticker_filter_uses_unescaped_top_level_type(spark):
    matching = ['{"type": "tick\\u0065r"}', ' {"price": "abc", "type": "ticker"} ']
    non_matching = [
        '{"type": "ticker "}',
        '{"type": "x", "y": {"type": "ticker"}}',
        '{"type": "ticker"',
    ]
    ticker_df = decode.filter_ticker_frames(
        make_frames_df(spark, matching + non_matching)
    )
    assert collect_sorted(ticker_df, "frame_id", "value") == list(
        enumerate(matching, 1)
    )


def test_strict_mode_fails_after_writing_rejects(spark, tmp_path):
    output_path = str(tmp_path / "rejects")
    with pytest.raises(decode.BadFrameError, match="malformed"):
        write_rejects(
            make_frames_df(spark, [make_ticker_json(), "{"]), output_path, strict=True
        )
    assert collect_sorted(spark.read.parquet(output_path), "frame_id", "value") == [
        (2, "{")
    ]


def test_schemaless_decoding_matches_stdlib_json(spark):
    rng = random.Random(0)
    payloads = [random_json_object(rng) for _ in range(600)]
    payloads.append(json.dumps({"lookalikes": ["\\uD", "\\😀", '\\\\uD"😀']}))
    parsed = [
        json.loads(payload, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
        for payload in payloads
    ]
    frames_df = make_frames_df(spark, payloads + [payload[:-1] for payload in payloads])

    assert collect_sorted(fields.explode_frame_fields(frames_df)) == [
        (frame_id, key, as_text(record[key]))
        for frame_id, record in enumerate(parsed, 1)
        for key in sorted(record)
    ]
    assert collect_sorted(fields.frame_value_lists(frames_df)) == [
        (frame_id, [as_text(record[key]) for key in sorted(record)], len(record))
        for frame_id, record in enumerate(parsed, 1)
    ]


def test_field_profile_distinguishes_json_types_and_keeps_last_duplicate_key(spark):
    values = ['"1"', "1", "false", "null", "[]", "{}", '"{}"', '1, "x": "again"']
    payloads = [f'{{"type": "t", "x": {value}}}' for value in values] + [
        '{"type": 1, "x": 1}'
    ]
    profile_df = fields.profile_fields(make_frames_df(spark, payloads)).filter(
        "field = 'x'"
    )
    assert dict(collect_sorted(profile_df, "json_kind", "share")) == {
        "string": 3 / 8,
        **dict.fromkeys(["number", "boolean", "null", "array", "object"], 1 / 8),
    }
