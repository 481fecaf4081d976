"""Tests for timestamp arithmetic and strict parsing."""

from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from tests.builders import to_frame
from tickloom.functions import parsing, times
from tickloom.functions.columns import pearson, stable_mean

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)

# Timestamps around the Unix epoch and the session time zone's DST gap and overlap.
BOUNDARY_TIMESTAMPS = [
    base + timedelta(seconds=seconds) + offset_us * MICROSECOND
    for base in (EPOCH, datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30))
    for seconds in (-90, -1.5, -0.5, 0, 0.5, 1.5, 2.5, 30, 1800)
    for offset_us in (-1, 0, 1)
]


def apply_parser(spark, parser, texts):
    df = to_frame(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize("seconds", [0.5, 1, 60, 3600])
def test_time_rounding_matches_exact_arithmetic(spark, seconds):
    interval_us = times.to_micros(seconds)
    functions = (times.floor_time, times.round_time, times.ceil_time)
    df = to_frame(spark, [(ts,) for ts in BOUNDARY_TIMESTAMPS], "time timestamp_ntz")
    for ts, *actual in df.select(
        "time", *(f("time", seconds) for f in functions)
    ).collect():
        steps = Fraction((ts - EPOCH) // MICROSECOND, interval_us)
        assert actual == [
            EPOCH + f(steps) * interval_us * MICROSECOND for f in (floor, round, ceil)
        ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    before = datetime(2024, 3, 10, 1)
    after = datetime(2024, 3, 10, 4)
    difference = times.micros_between(
        times.time_literal(before), times.time_literal(after)
    )
    shifted = times.plus_seconds(times.time_literal(before), 5400)
    assert tuple(spark.range(1).select(difference, shifted).first()) == (
        3 * 3600 * 10**6,
        datetime(2024, 3, 10, 2, 30),
    )


def test_parse_number_rejects_malformed_and_non_finite_values(spark):
    valid = {
        "1": 1.0,
        "-0.50": -0.5,
        "+2.": 2.0,
        ".5": 0.5,
        "1e-3": 0.001,
        "1" + "0" * 50: 1e50,
    }
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1-2",
        ".",
    ]
    assert apply_parser(
        spark, parsing.parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = ["", " 7", "7.0", "7e0", "7L", "-", "--7", str(2**63), "٧"]
    assert apply_parser(
        spark, parsing.parse_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_time_requires_valid_date_and_time_zone(spark):
    valid = {
        "2024-03-10T02:30:00.123456Z": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2020-12-20T01:02:03+02:00": datetime(2020, 12, 19, 23, 2, 3),
        "2024-02-29T23:59:59.5-05:30": datetime(2024, 3, 1, 5, 29, 59, 500000),
        "2024-02-27T08:15Z": datetime(2024, 2, 27, 8, 15),
        "2024-02-27T08:15+01": datetime(2024, 2, 27, 7, 15),
    }
    invalid = ["", "now", "2024-02-29", "2024-02-29T00:00:00", "2023-02-29T00:00:00Z"]
    invalid += ["2024-02-29T24:00:01Z", "2024-02-29T08Z"]
    truncated = {"2024-02-29T00:00:00.1234567Z": datetime(2024, 2, 29, 0, 0, 0, 123456)}
    texts = [*valid, *truncated, *invalid]
    parse_exact = partial(parsing.parse_time, exact=True)
    assert (
        apply_parser(spark, parsing.parse_time, texts)
        == dict.fromkeys(invalid) | valid | truncated
    )
    assert apply_parser(spark, parse_exact, texts) == dict.fromkeys(texts) | valid


def test_stable_mean_is_exact_for_constant_values(spark):
    df = to_frame(spark, [(0.1,)] * 3, "price double")
    builtin_avg, stable_avg = df.agg(F.avg("price"), stable_mean("price")).first()
    assert builtin_avg != 0.1
    assert stable_avg == 0.1


def test_pearson_is_clamped_and_null_for_zero_variance(spark):
    cases = [(0.0, 0.0, 4.0), (-4.000001, 4.0, 4.0), (1.0, 1.0, 4.0)]
    row = spark.range(1).select(*(pearson(*map(F.lit, case)) for case in cases)).first()
    assert tuple(row) == (None, -1.0, 0.5)
